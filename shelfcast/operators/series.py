"""Aggregate fact rows into daily time series, fill date gaps and profile each series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import or_zero
from shelfcast.functions.windows import date_ordered_window, day_number
from shelfcast.operators.relational import alias_columns
from shelfcast.settings import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.sources.sizes import task_count


def aggregate_daily(
    fact: DataFrame, *extra_aggs: Column, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate to one row per series and day, with mean ``units_sold`` as ``units``. Null means are dropped.

    This is the first step of all per-series processing. Duplicates are combined before the shuffle, and each
    series ends up with at most one row per calendar day. ``extra_aggs`` adds aggregates over all of a day's rows.
    """
    daily = fact.groupBy(*keys, "sale_date").agg(
        F.avg("units_sold").alias("units"), *extra_aggs
    )
    return daily.filter(F.col("units").isNotNull()).select("*", day_number())


def count_changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the series whose daily values differ between two sets of sales rows, with ``n_changed_days``."""
    old_daily, new_daily = (
        aggregate_daily(df).select(*SERIES_DAY_KEY, "units") for df in (before, after)
    )
    joined = old_daily.join(
        new_daily.withColumnRenamed("units", "new_units"), list(SERIES_DAY_KEY), "full"
    )
    changed = joined.filter(~F.col("units").eqNullSafe(F.col("new_units")))
    return changed.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_changed_days"))


def repartition_by_series(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Repartition by series key into a fixed number of partitions before expensive per-series work.

    Daily values compress to a few bytes each, so Spark's size-based partitioning would produce
    a small number of long-running tasks.
    """
    return df.repartition(task_count(df), *keys)


def aggregate_daily_by_series(
    fact: DataFrame, *extra_aggs: Column, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Repartition by series, then apply ``aggregate_daily``, so later per-series work needs no further shuffle.

    Sales have about one row per series and day, so aggregating first would shuffle nearly all rows twice.
    """
    return aggregate_daily(repartition_by_series(fact, keys), *extra_aggs, keys=keys)


def resample_daily(daily: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Resample each series to one row per day of its own date range, linearly interpolating ``units``.

    Each row is exploded into the days up to the next observation, which avoids a calendar table join.
    ``observed`` distinguishes original values from interpolated ones. Other columns are forward-filled.
    """
    gap = F.coalesce(
        F.datediff(F.lead("sale_date").over(date_ordered_window(keys)), "sale_date"),
        F.lit(1),
    )
    units_delta = or_zero(
        F.lead("units").over(date_ordered_window(keys)) - F.col("units")
    )
    offset = F.col("_offset")
    return (
        daily.withColumns({"_gap": gap, "_rise": units_delta})
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1)))
        .withColumns(
            {
                "sale_date": F.date_add("sale_date", offset),
                "day": F.col("day") + offset,
                "units": F.col("units") + F.col("_rise") * offset / F.col("_gap"),
                "observed": offset == 0,
            }
        )
        .drop("_gap", "_rise", "_offset")
    )


def summarize_lifecycle(daily: DataFrame, cutoff: date) -> DataFrame:
    """Summarize each series' date range, gaps, zero-sales days and lifecycle stage as of the cutoff."""
    gap = (
        F.datediff(
            "sale_date", F.lag("sale_date").over(date_ordered_window(SERIES_KEY))
        )
        - 1
    )
    first_date = F.min("sale_date")
    last_date = F.max("sale_date")
    agg_exprs = alias_columns(
        first_date=first_date,
        last_date=last_date,
        n_observed=F.count("*"),
        n_missing=F.sum("gap"),
        longest_gap=F.max("gap").cast("long"),
        n_zero=F.count_if(F.col("units") == 0),
        mean_units=F.avg("units"),
        stage=F.when(last_date <= cutoff, "ended")
        .when(first_date > cutoff, "new")
        .otherwise("running"),
    )
    return daily.withColumn("gap", or_zero(gap)).groupBy(*SERIES_KEY).agg(*agg_exprs)
