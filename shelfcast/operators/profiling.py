"""Data profiling for the sales fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_features, explode_date_range
from shelfcast.functions.values import on_promotion, or_zero
from shelfcast.operators.curation import control_totals
from shelfcast.operators.feeds import level_name
from shelfcast.operators.relational import alias_columns
from shelfcast.settings import SERIES_KEY
from shelfcast.sources.schemas import MONEY_TOTAL

# Indexed by grouping_id over (month_start, category): a set bit means the column is rolled up.
_GRAINS = ["month_category", "month", "category", "total"]


def dataset_profile(fact: DataFrame) -> DataFrame:
    """Compute exact counts, date ranges and totals per year, plus a grand total row with a null year.

    Distinct counts run on data pre-aggregated by series and year, and both branches reuse that shuffle.
    """
    series_years = fact.groupBy("sale_year", *SERIES_KEY, "category").agg(
        *control_totals(),
        *alias_columns(first_date=F.min("sale_date"), last_date=F.max("sale_date")),
    )
    aggregates = alias_columns(
        n_rows=or_zero(F.sum("n_rows")),
        n_stores=F.count_distinct("store_id"),
        n_skus=F.count_distinct("sku_id"),
        n_series=F.count_distinct(*SERIES_KEY),
        n_categories=F.count_distinct("category"),
        first_date=F.min("first_date"),
        last_date=F.max("last_date"),
        units_sold=F.sum("units_sold"),
        net_revenue=F.sum("net_revenue").cast(MONEY_TOTAL),
    )
    per_year = series_years.groupBy("sale_year").agg(*aggregates)
    return per_year.unionByName(series_years.agg(*aggregates), allowMissingColumns=True)


def sales_calendar(fact: DataFrame) -> DataFrame:
    """Build a date spine over the fact table's date range, with calendar features and control totals."""
    totals = fact.groupBy("sale_date").agg(*control_totals())
    date_range = totals.agg(
        *alias_columns(first=F.min("sale_date"), last=F.max("sale_date"))
    )
    date_spine = date_range.select(
        explode_date_range(F.col("first"), F.col("last")).alias("sale_date")
    )
    return (
        date_spine.withColumns(calendar_features(F.col("sale_date")))
        .join(totals, "sale_date", "left")
        .fillna(0, "n_rows")
    )


def approx_series_counts(fact: DataFrame, relative_error: float = 0.015) -> DataFrame:
    """Estimate the number of series with sales by month and category, using fixed-size HyperLogLog++ sketches."""
    return (
        fact.filter(F.col("units_sold") > 0)
        .select(
            F.trunc("sale_date", "month").alias("month_start"),
            "category",
            F.xxhash64(*SERIES_KEY).alias("series"),
        )
        .cube("month_start", "category")
        .agg(
            *alias_columns(
                grain=F.lit(_GRAINS)[F.grouping_id()],
                n_rows=F.count("*"),
                approx_series=F.approx_count_distinct("series", relative_error),
            )
        )
        .select("grain", "month_start", "category", "n_rows", "approx_series")
    )


def approx_demand_quantiles(
    fact: DataFrame, levels: Sequence[float], rank_error: float = 0.002
) -> DataFrame:
    """Estimate quantiles of daily units per SKU and promotion status, using mergeable sketches."""
    quantiles = F.percentile_approx("units_sold", list(levels), round(1 / rank_error))
    return (
        fact.filter(F.col("units_sold").isNotNull())
        .groupBy("sku_id", on_promotion().alias("on_promo"))
        .agg(
            F.count("*").alias("n_rows"),
            *(quantiles[i].alias(level_name(q)) for i, q in enumerate(levels)),
        )
    )
