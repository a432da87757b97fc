"""Monitoring metrics for data freshness, feature drift, prediction drift and training-serving skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import finite, or_zero
from shelfcast.operators.encoding import CATEGORICAL_ATTRIBUTES, value_counts
from shelfcast.operators.relational import alias_columns, with_running_totals
from shelfcast.settings import Period
from shelfcast.sources.scratch import materialize

DRIFT_FEATURES = ("price", "weather_temp_f", "promo_flag")


def store_freshness(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute freshness and load delay per store, using dates in the data rather than wall-clock time."""
    delay_days = F.datediff(F.to_date("loaded_at"), "sale_date").cast("long")
    per_store_day = sales.groupBy("store_id", "sale_date").agg(
        *alias_columns(
            n_rows=F.count("*"),
            loaded_at=F.max("loaded_at"),
            n_late_rows=F.count_if(delay_days > 1),
        )
    )
    per_store = per_store_day.groupBy("store_id").agg(
        *alias_columns(
            n_rows=F.sum("n_rows"),
            last_sale_date=F.max("sale_date"),
            last_loaded_at=F.max("loaded_at"),
            n_late_rows=F.sum("n_late_rows"),
            max_delay_days=F.max(delay_days),
            n_silent_days=F.datediff(F.max("sale_date"), F.min("sale_date"))
            + 1
            - F.count("*"),
        )
    )
    days_behind = F.datediff(
        sales.agg(F.max("sale_date")).scalar(), "last_sale_date"
    ).cast("long")
    return (
        stores.select("store_id")
        .join(per_store, "store_id", "left")
        .fillna(0, ["n_rows", "n_late_rows", "n_silent_days"])
        .withColumn("days_behind", days_behind)
    )


def feature_drift(
    fact: DataFrame,
    baseline: Period,
    current: Period,
    features: Sequence[str] = DRIFT_FEATURES,
    n_bins: int = 10,
    min_share: float = 0.0001,
) -> DataFrame:
    """Compute the population stability index (PSI) per category and feature, using exact baseline quantile bins.

    A value's bin is derived from the share of baseline values strictly below it, so the bin edges
    are never computed and the fact table is scanned only once.
    """
    group_keys = ["category", "feature"]
    period_flags = alias_columns(
        in_baseline=baseline.contains(), in_current=current.contains()
    )
    counts = (
        fact.filter(baseline.contains() | current.contains())
        .unpivot(
            ["category", *period_flags],
            [finite(F.col(name)).alias(name) for name in features],
            "feature",
            "value",
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*group_keys, "value")
        .agg(
            *alias_columns(
                baseline=F.count_if("in_baseline"), current=F.count_if("in_current")
            )
        )
    )
    bin_index = F.expr(
        f"least({n_bins - 1}, {n_bins} * (running_baseline - baseline) div total_baseline)"
    )
    shares = (
        F.greatest(F.sum(name) / F.col(f"total_{name}"), F.lit(min_share)).alias(name)
        for name in ("baseline", "current")
    )
    return (
        with_running_totals(counts, group_keys, ["value"], ["baseline", "current"])
        .filter((F.col("total_baseline") > 0) & (F.col("total_current") > 0))
        .groupBy(*group_keys, "total_baseline", "total_current", bin_index)
        .agg(*shares)
        .groupBy(
            *group_keys,
            *alias_columns(
                n_baseline=F.col("total_baseline"), n_current=F.col("total_current")
            ),
        )
        .agg(
            F.sum(
                (F.col("current") - F.col("baseline"))
                * F.log(F.col("current") / F.col("baseline"))
            ).alias("psi")
        )
    )


def prediction_drift(forecasts: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between a model's consecutive runs, per category."""
    counts = materialize(
        forecasts.join(skus.select("sku_id", "category"), "sku_id")
        .groupBy("model_name", "run_date", "category", "predicted")
        .count()
    )
    run_window = Window.partitionBy("model_name").orderBy("run_date")
    run_pairs = (
        counts.select("model_name", "run_date")
        .distinct()
        .withColumn("previous_run_date", F.lag("run_date").over(run_window))
        .filter(F.col("previous_run_date").isNotNull())
        .withColumn("side", F.explode(F.array("run_date", "previous_run_date")))
    )
    is_current_run = (F.col("side") == F.col("run_date")).cast("long")
    group_keys = ["model_name", "run_date", "category", "previous_run_date"]
    paired_counts = (
        counts.withColumnRenamed("run_date", "side")
        # Safe to broadcast: each model has at most one run per day.
        .join(F.broadcast(run_pairs), ["model_name", "side"])
        .groupBy(*group_keys, "predicted")
        .agg(
            *alias_columns(
                new=F.sum(is_current_run * F.col("count")),
                old=F.sum((1 - is_current_run) * F.col("count")),
            )
        )
    )
    cdf_distance = F.abs(
        F.col("running_new") / F.col("total_new")
        - F.col("running_old") / F.col("total_old")
    )
    return (
        with_running_totals(paired_counts, group_keys, ["predicted"], ["new", "old"])
        .filter((F.col("total_new") > 0) & (F.col("total_old") > 0))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                n=F.sum("new"),
                n_previous=F.sum("old"),
                mean_forecast=F.sum(F.col("predicted") * F.col("new")) / F.sum("new"),
                mean_previous=F.sum(F.col("predicted") * F.col("old")) / F.sum("old"),
                ks_distance=F.max(cdf_distance),
            )
        )
    )


def training_serving_skew(
    fact: DataFrame,
    training: Period,
    serving: Period,
    features: Sequence[str] = CATEGORICAL_ATTRIBUTES,
) -> DataFrame:
    """Per feature, count the serving values unseen in training and compute the total variation distance."""
    df = fact.filter(training.contains() | serving.contains()).withColumn(
        "is_serving", serving.contains()
    )
    is_serving = F.col("is_serving")
    n_rows = F.col("n_rows")
    counts = materialize(
        value_counts(df, features, by=["is_serving"])
        .groupBy("feature", "value")
        .agg(
            *alias_columns(
                trained=or_zero(F.sum(F.when(~is_serving, n_rows))),
                served=or_zero(F.sum(F.when(is_serving, n_rows))),
            )
        )
    )
    totals = counts.groupBy("feature").agg(
        *alias_columns(all_trained=F.sum("trained"), all_served=F.sum("served"))
    )
    is_unseen = F.col("trained") == 0
    serving_share = F.col("served") / F.col("all_served")
    return (
        counts.join(
            F.broadcast(totals.filter(F.least("all_trained", "all_served") > 0)),
            "feature",
        )
        .groupBy("feature")
        .agg(
            *alias_columns(
                n_training_values=F.count_if(~is_unseen),
                n_serving_values=F.count_if(F.col("served") > 0),
                n_unseen_values=F.count_if(is_unseen),
                unseen_row_share=or_zero(F.sum(F.when(is_unseen, serving_share))),
                total_variation=F.sum(
                    F.abs(serving_share - F.col("trained") / F.col("all_trained"))
                )
                / 2,
            )
        )
    )
