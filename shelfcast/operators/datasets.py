"""Training sets and prediction requests, built from the fact table without leakage from after the cutoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_features, explode_date_range
from shelfcast.functions.values import on_promotion
from shelfcast.operators.curation import curate_sales
from shelfcast.operators.relational import max_per_key, alias_columns
from shelfcast.operators.selection import filter_to_top_keys, revenue_by
from shelfcast.settings import SERIES_KEY, SERIES_DAY_KEY, Period, Settings

STATIC_ATTRIBUTES = (
    "region",
    "category",
    "brand",
    "store_format",
    "regular_price",
    "lifecycle",
)


def series_id() -> Column:
    """Return the series label. It is not used as a join key, as a store or SKU id may itself contain an underscore."""
    return F.concat("store_id", F.lit("_"), "sku_id").alias("series_id")


def temporal_split(df: DataFrame, settings: Settings) -> DataFrame:
    """Keep the rows in the training window and the holdout that follows it, labelled by a ``split`` column."""
    split = F.when(settings.training.contains(), "training").otherwise("holdout")
    return df.filter(
        Period(settings.training_start, settings.holdout.last).contains()
    ).withColumn("split", split)


def univariate_training_set(
    fact: DataFrame, skus: DataFrame, training: Period
) -> DataFrame:
    """Return the unmodified daily units of the selected SKUs in all stores over the training period."""
    selected = fact.filter(training.contains()).join(
        skus.select("sku_id"), "sku_id", "left_semi"
    )
    return selected.select("sale_date", *SERIES_KEY, "units_sold")


def covariate_columns(fact: DataFrame) -> DataFrame:
    """Project fact rows to the quantile model's input schema: target, known covariates and static attributes."""
    return fact.select(
        series_id(),
        *SERIES_KEY,
        "sale_date",
        F.col("units_sold").cast("double"),
        "promo_flag",
        "price",
        "weather_temp_f",
        F.col("is_holiday").cast("long"),
        F.col("is_weekend").cast("long"),
        "day_of_week",
        "sale_month",
        *STATIC_ATTRIBUTES,
    )


def covariate_training_set(
    fact: DataFrame, settings: Settings, ranking_period: Period | None = None
) -> DataFrame:
    """Return training rows for the top stores and SKUs, ranked separately by revenue (by default in the ranking year)."""
    df = fact.filter(settings.training.contains())
    for key, n in (
        ("store_id", settings.covariate_stores),
        ("sku_id", settings.covariate_skus),
    ):
        df = filter_to_top_keys(
            df, revenue_by(fact, ranking_period or settings.ranking_year, key), key, n
        )
    return covariate_columns(df)


def select_context_window(training_set: DataFrame, settings: Settings) -> DataFrame:
    """Return the training rows in the context window, the last calendar days before the forecast."""
    return training_set.filter(settings.context.contains())


def build_future_horizon(
    fact: DataFrame, training_set: DataFrame, settings: Settings
) -> DataFrame:
    """Return the holdout rows of the series in the training set, with their covariates and a null target."""
    trained_series = training_set.select(*SERIES_KEY).distinct()
    holdout_rows = fact.filter(settings.holdout.contains()).join(
        trained_series, list(SERIES_KEY), "left_semi"
    )
    return covariate_columns(holdout_rows.withColumn("units_sold", F.lit(None)))


def prediction_request(
    fact: DataFrame, training_set: DataFrame, settings: Settings
) -> DataFrame:
    """Build the batch prediction input: each trained series' context window and forecast horizon."""
    return select_context_window(training_set, settings).unionByName(
        build_future_horizon(fact, training_set, settings)
    )


def get_effective_plan(promo_plan: DataFrame, settings: Settings) -> DataFrame:
    """Return the covariates of the latest plan as of the cutoff, for each series and day of the horizon."""
    known_plans = promo_plan.filter(
        settings.holdout.contains() & (F.to_date("planned_at") <= settings.cutoff)
    )
    return max_per_key(
        known_plans,
        SERIES_DAY_KEY,
        ["planned_at", "promo_flag", "price", "weather_temp_f"],
    )


def days_to_plan(
    recent_fact: DataFrame, promo_plan: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per active series and day of the horizon, with planned covariates where available.

    A series is active if it is in the plan, or has non-null units in ``recent_fact`` during the last horizon.
    """
    plan = get_effective_plan(promo_plan, settings)
    holdout = settings.holdout
    recent_sales = recent_fact.filter(
        settings.validation.contains() & F.col("units_sold").isNotNull()
    )
    active_series = (
        recent_sales.select(*SERIES_KEY).union(plan.select(*SERIES_KEY)).distinct()
    )
    date_spine = active_series.withColumn(
        "sale_date", explode_date_range(F.lit(holdout.first), F.lit(holdout.last))
    )
    return date_spine.join(plan, list(SERIES_DAY_KEY), "left")


def build_future_fact_rows(
    future_days: DataFrame, stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Convert future days and their covariates to fact rows with null units. Unknown stores and SKUs are dropped."""
    return curate_sales(
        future_days.withColumns(
            {"units_sold": F.lit(None), "net_revenue": F.lit(None)}
        ),
        stores,
        skus,
    )


def build_request_from_rows(
    future_fact: DataFrame, recent_fact: DataFrame
) -> DataFrame:
    """Build a prediction request from future fact rows and the recent fact rows of the same series."""
    context = recent_fact.join(
        future_fact.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
    )
    return covariate_columns(context).unionByName(covariate_columns(future_fact))


def build_revenue_panel(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, units and the share of promoted rows per store, category and day, and add calendar columns."""
    aggs = alias_columns(
        revenue=F.sum("net_revenue"),
        units=F.sum("units_sold"),
        promo_share=F.avg(on_promotion().cast("double")),
    )
    daily = fact.groupBy("store_id", "category", "region", "sale_date").agg(*aggs)
    return daily.withColumns(calendar_features(F.col("sale_date")))
