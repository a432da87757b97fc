"""Select the series to model, based on revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import or_zero
from shelfcast.operators.relational import (
    rank_top_n,
    join_null_safe,
    alias_columns,
    union_all,
)
from shelfcast.settings import SERIES_KEY, Period, Settings
from shelfcast.sources.schemas import MONEY_TOTAL
from shelfcast.sources.scratch import materialize


def revenue_by(fact: DataFrame, year_or_period: int | Period, *keys: str) -> DataFrame:
    """Sum revenue per key with rows in the given year or period. The sum is null if all of its revenues are null."""
    period = (
        year_or_period
        if isinstance(year_or_period, Period)
        else Period.of_year(year_or_period)
    )
    return (
        fact.filter(period.contains())
        .groupBy(*keys)
        .agg(F.sum("net_revenue").alias("revenue"))
    )


def _roll_up(revenues: DataFrame, *keys: str) -> DataFrame:
    return revenues.groupBy(*keys).agg(F.sum("revenue").alias("revenue"))


def filter_by_revenue_rank(revenues: DataFrame, max_rank: int) -> DataFrame:
    """Filter to rows with a ``revenue_rank`` of at most ``max_rank``, including all ties at the cutoff.

    Every qualifying revenue value appears in the top ``max_rank`` rows, so only those are ranked.
    The ranks are then joined back on revenue to include the remaining tied rows.
    """
    sort_order = F.desc_nulls_last("revenue")
    top_revenues = revenues.select("revenue").orderBy(sort_order).limit(max_rank)
    ranks = top_revenues.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(sort_order)).cast("long")
    ).distinct()
    return join_null_safe(revenues, F.broadcast(ranks), ["revenue"])


def top_n_by_revenue(revenues: DataFrame, key: str, n: int) -> DataFrame:
    """Return up to ``n`` top rows by revenue, with their rank in ``place``. Ties are broken by ascending key."""
    return rank_top_n(revenues, [F.desc_nulls_last("revenue"), key], n)


def top_skus(fact: DataFrame, year: int, max_rank: int) -> DataFrame:
    """Return the SKUs selected for per-series models, with ``sku_id``, ``rev_<year>`` and ``revenue_rank``."""
    ranked = filter_by_revenue_rank(revenue_by(fact, year, "sku_id"), max_rank)
    return ranked.withColumnRenamed("revenue", f"rev_{year}")


def filter_to_top_keys(
    df: DataFrame, revenues: DataFrame, key: str, n: int
) -> DataFrame:
    """Filter to rows whose key is in the top ``n`` by revenue."""
    return df.join(
        F.broadcast(top_n_by_revenue(revenues, key, n).select(key)), key, "left_semi"
    )


def top_series_per_category(fact: DataFrame, settings: Settings) -> DataFrame:
    """Select each category's top SKUs in the top stores, so that low-priced categories are still represented."""
    year = settings.ranking_year
    top_stores = top_n_by_revenue(
        revenue_by(fact, year, "store_id"), "store_id", settings.covariate_stores
    )
    # Spark optimizes a row_number filter into a per-task limit, so large categories are pruned early.
    category_window = Window.partitionBy("category").orderBy(
        F.desc_nulls_last("revenue"), "sku_id"
    )
    top_category_skus = (
        revenue_by(fact, year, "category", "sku_id")
        .withColumn("place", F.row_number().over(category_window))
        .filter(F.col("place") <= settings.skus_per_category)
    )
    revenue = F.sum(F.when(Period.of_year(year).contains(), F.col("net_revenue")))
    return (
        fact.filter(settings.training.contains())
        .join(
            F.broadcast(
                top_stores.select("store_id", F.col("place").alias("store_place"))
            ),
            "store_id",
        )
        .join(
            top_category_skus.select(
                "sku_id", F.col("place").cast("long").alias("sku_place")
            ),
            "sku_id",
        )
        .groupBy("category", *SERIES_KEY, "store_place", "sku_place")
        .agg(F.count("*").alias("n_rows"), revenue.alias(f"rev_{year}"))
    )


def selection_summary(fact: DataFrame, settings: Settings) -> DataFrame:
    """Summarize the size, revenue range and revenue share of the univariate and covariate selections."""
    series_revenue = materialize(revenue_by(fact, settings.ranking_year, *SERIES_KEY))
    sku_revenue = _roll_up(series_revenue, "sku_id")
    store_revenue = _roll_up(series_revenue, "store_id")
    top_store_series = filter_to_top_keys(
        series_revenue, store_revenue, "store_id", settings.covariate_stores
    )
    selections = {
        "univariate": series_revenue.join(
            filter_by_revenue_rank(sku_revenue, settings.univariate_skus),
            "sku_id",
            "left_semi",
        ),
        "covariate": filter_to_top_keys(
            top_store_series, sku_revenue, "sku_id", settings.covariate_skus
        ),
    }
    selected = union_all(
        df.withColumn("selection", F.lit(name)) for name, df in selections.items()
    )
    store_counts = selected.groupBy("selection").agg(
        F.count_distinct("store_id").alias("n_stores")
    )
    sku_stats = (
        selected.groupBy("selection", "sku_id")
        .agg(*alias_columns(n_series=F.count("*"), revenue=F.sum("revenue")))
        .groupBy("selection")
        .agg(
            *alias_columns(
                n_skus=F.count("*"),
                n_series=F.sum("n_series"),
                revenue=F.sum("revenue"),
                min_sku_revenue=F.min("revenue"),
                max_sku_revenue=F.max("revenue"),
            )
        )
    )
    chain_revenue = series_revenue.agg(F.sum("revenue").alias("chain_revenue"))
    return (
        chain_revenue.withColumn("selection", F.explode(F.lit(list(selections))))
        .join(store_counts.join(sku_stats, "selection"), "selection", "left")
        .select(
            "selection",
            *(
                or_zero(F.col(name)).alias(name)
                for name in ("n_stores", "n_skus", "n_series")
            ),
            *(
                F.col(name).cast(MONEY_TOTAL)
                for name in ("revenue", "min_sku_revenue", "max_sku_revenue")
            ),
            F.try_divide(F.col("revenue").cast("double"), "chain_revenue").alias(
                "revenue_share"
            ),
        )
    )
