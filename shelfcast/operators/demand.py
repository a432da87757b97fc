"""Demand driver analysis: promotions, seasonality, price and weather.

Each measure is computed within series, so that the mix of high- and low-volume series does not
bias it. Rows are first aggregated to a few sums per series, which avoids joining means back to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import is_finite
from shelfcast.operators.relational import alias_columns
from shelfcast.settings import SERIES_KEY


def _filter_valid_demand(fact: DataFrame) -> DataFrame:
    """Drop rows with negative (net returns) or null units, which carry no demand signal."""
    return fact.filter(F.col("units_sold") >= 0)


def _centred_sums(x: Column, y: Column) -> list[Column]:
    """Return ``n_rows`` and the mean-centred sums ``xx``, ``xy`` and ``yy``, which are exactly 0 for constant input."""
    n_rows = F.count("*")
    x_varies = F.max(x) > F.min(x)
    y_varies = F.max(y) > F.min(y)
    return alias_columns(
        n_rows=n_rows,
        xx=F.when(x_varies, F.var_pop(x) * n_rows).otherwise(0),
        xy=F.when(x_varies & y_varies, F.covar_pop(x, y) * n_rows).otherwise(0),
        yy=F.when(y_varies, F.var_pop(y) * n_rows).otherwise(0),
    )


def promo_lift(fact: DataFrame) -> DataFrame:
    """Compute, per category and year, the ratio of promoted units to the same series' non-promo baseline that month."""
    promo_flag = F.col("promo_flag")
    units = F.col("units_sold")
    monthly_aggs = alias_columns(
        n=F.count_if(promo_flag == 1),
        units=F.sum(F.when(promo_flag == 1, units)),
        usual=F.avg(F.when(promo_flag == 0, units)),
    )
    yearly_aggs = alias_columns(
        n_promo_rows=F.sum("n"),
        promo_units=F.sum("units"),
        baseline_units=F.sum(F.col("n") * F.col("usual")),
    )
    return (
        _filter_valid_demand(fact)
        .groupBy(*SERIES_KEY, "category", "sale_year", "sale_month")
        .agg(*monthly_aggs)
        .filter((F.col("n") > 0) & F.col("usual").isNotNull())
        .groupBy("category", "sale_year")
        .agg(*yearly_aggs)
        .withColumn("lift_ratio", F.try_divide("promo_units", "baseline_units"))
    )


def seasonal_indices(fact: DataFrame) -> DataFrame:
    """Compute weekday and month indices per category, as actual units over those expected from each series' mean."""
    series_window = Window.partitionBy(*SERIES_KEY)
    slot_by_cycle = F.create_map(
        F.lit("weekday"), "day_of_week", F.lit("month"), "sale_month"
    )
    return (
        _filter_valid_demand(fact)
        .groupBy(*SERIES_KEY, "category", "day_of_week", "sale_month")
        .agg(*alias_columns(n=F.count("*"), units=F.sum("units_sold")))
        .withColumn(
            "expected",
            F.sum("units").over(series_window)
            / F.sum("n").over(series_window)
            * F.col("n"),
        )
        .select(
            "category",
            "n",
            "units",
            "expected",
            F.explode(slot_by_cycle).alias("cycle", "slot"),
        )
        .groupBy("category", "cycle", "slot")
        .agg(
            *alias_columns(
                n_rows=F.sum("n"),
                total_units=F.sum("units"),
                expected_units=F.sum("expected"),
            )
        )
        .withColumn("seasonal_index", F.try_divide("total_units", "expected_units"))
    )


def price_elasticity(fact: DataFrame) -> DataFrame:
    """Estimate, per SKU, the within-store slope of log units on log price, along with the mean discount."""
    price = F.col("price").cast("double")
    regular_price = F.col("regular_price").cast("double")
    discount = F.when(regular_price > 0, 100 * (1 - price / regular_price))
    return (
        fact.filter((F.col("units_sold") > 0) & (F.col("price") > 0))
        .select(
            *SERIES_KEY,
            *alias_columns(x=F.log(price), y=F.log("units_sold"), discount=discount),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *_centred_sums(F.col("x"), F.col("y")), F.sum("discount").alias("discounts")
        )
        .groupBy("sku_id")
        .agg(
            *alias_columns(
                n_rows=F.sum("n_rows"),
                n_stores=F.count("*"),
                elasticity=F.try_divide(F.sum("xy"), F.sum("xx")),
                mean_discount_pct=F.sum("discounts") / F.sum("n_rows"),
            )
        )
    )


def weather_sensitivity(fact: DataFrame) -> DataFrame:
    """Estimate, per category and region, the slope of non-promo units on temperature within each series and month."""
    return (
        _filter_valid_demand(fact)
        .filter(is_finite(F.col("weather_temp_f")) & (F.col("promo_flag") == 0))
        .groupBy(*SERIES_KEY, "category", "region", "sale_year", "sale_month")
        .agg(*_centred_sums(F.col("weather_temp_f"), F.col("units_sold")))
        .groupBy("category", "region")
        .agg(
            *alias_columns(
                n_rows=F.sum("n_rows"),
                units_per_degree=F.try_divide(F.sum("xy"), F.sum("xx")),
                correlation=F.try_divide(
                    F.sum("xy"), F.sqrt(F.sum("xx") * F.sum("yy"))
                ),
            )
        )
    )
