"""Sinks that apply each micro-batch to the warehouse tables.

Each batch is first reduced to one row per key, so that a hot key does not overload a single task. A sink that
needs history appends the batch to its history table first, then computes totals from the newly added rows
and the earlier ones. If it fails between those steps, the replayed batch skips the append and sees the
same two sets of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.operators.corrections import get_latest_changes
from shelfcast.operators.relational import max_per_key, alias_columns
from shelfcast.settings import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.sources import tables
from shelfcast.sources.schemas import MONEY_TOTAL
from shelfcast.sources.scratch import staged
from shelfcast.sources.sizes import repartition_by_date_range
from shelfcast.sources.warehouse import TableSlice, Table, Warehouse

DEMAND_GROUP_KEY = ("sale_date", "region", "category")
# The columns of one series-day version. The first three determine which version is the latest.
_VERSION_COLUMNS = ("loaded_at", "units_sold", "net_revenue", "region", "category")


def _merge_increments(
    table: Table, increments: DataFrame, keys: Sequence[str], label: str
) -> None:
    """Add increments to a table of running totals."""
    agg_exprs = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments.dtypes
        if name not in keys
    ]
    table.merge(
        increments,
        lambda existing, updates: existing.unionByName(updates)
        .groupBy(*keys)
        .agg(*agg_exprs),
        label,
    )


def read_history_for_dates(history: TableSlice, df: DataFrame) -> DataFrame:
    """Read the history rows for the sale dates present in ``df``.

    History is sorted by date, so Parquet skips the rest of each month. Only distinct dates are collected.
    """
    days = [day for (day,) in df.select("sale_date").distinct().collect()]
    return history.on_days(days).rows().filter(F.col("sale_date").isin(days))


def _append_new_keys(
    table: Table, df: DataFrame, keys: Sequence[str], label: str
) -> TableSlice:
    """Append the distinct rows whose key is not yet in the table, and return the resulting snapshot."""
    existing_df = read_history_for_dates(table.create_like(df).contents(), df)
    return table.append(
        df.distinct().join(existing_df, list(keys), "left_anti"), label
    ).contents()


def _join_on_series_day(left: TableSlice, right: TableSlice) -> DataFrame:
    """Join two table slices on series and day, scanning only their overlapping partitions."""
    return (
        left.beside(right).rows().join(right.beside(left).rows(), list(SERIES_DAY_KEY))
    )


def append_alerts(
    warehouse: Warehouse, intervals: DataFrame, batch: DataFrame, label: str
) -> None:
    """Append an alert for each value outside its day's prediction interval, skipping those already alerted on."""
    units = F.col("units_sold")
    direction = F.when(units < F.col("lower_bound"), "below").when(
        units > F.col("upper_bound"), "above"
    )
    flagged_df = (
        batch.distinct()
        .join(intervals, list(SERIES_DAY_KEY))
        .withColumn("direction", direction)
    )
    with staged(flagged_df.dropna(subset="direction")) as breaches:
        _append_new_keys(
            warehouse.table(tables.INTERVAL_ALERTS),
            breaches,
            [*SERIES_DAY_KEY, "units_sold"],
            label,
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each series-day, partitioned to match the history table."""
    return max_per_key(
        repartition_by_date_range(versions),
        ("sale_date", *SERIES_KEY),
        _VERSION_COLUMNS,
    ).select(*SERIES_DAY_KEY, *_VERSION_COLUMNS)


def update_daily_demand(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Add the latest version of each series-day to the totals and retract the version it supersedes."""
    versions_table = warehouse.table(tables.SALES_VERSIONS.in_ranges())
    history = versions_table.append(
        _get_latest_versions(batch), label, condense=_get_latest_versions
    ).contents()
    incoming_df = history.added().rows()
    previous_df = read_history_for_dates(history.earlier(), incoming_df)
    overlapping_df = read_history_for_dates(history.added(), previous_df)
    version = F.struct(*_VERSION_COLUMNS)
    sign = F.col("sign")
    # Retract whichever is older: the previously counted version or the incoming one.
    superseded_df = (
        previous_df.join(
            overlapping_df.select(*SERIES_DAY_KEY, version.alias("arrived")),
            list(SERIES_DAY_KEY),
        )
        .groupBy(*SERIES_DAY_KEY)
        .agg(F.least(F.max(version), F.max("arrived")).alias("older"))
        .select(*SERIES_DAY_KEY, "older.*")
    )
    changes = incoming_df.withColumn("sign", F.lit(1)).unionByName(
        superseded_df.withColumn("sign", F.lit(-1))
    )
    # The two non-null counts distinguish a total of zero from one whose values are all null.
    agg_exprs = alias_columns(
        n_series=F.sum(sign),
        n_with_units=F.sum(sign * F.col("units_sold").isNotNull().cast("int")),
        n_with_revenue=F.sum(sign * F.col("net_revenue").isNotNull().cast("int")),
        units_sold=F.sum(sign * F.col("units_sold")),
        net_revenue=F.sum(sign * F.col("net_revenue")).cast(MONEY_TOTAL),
    )
    with staged(changes.groupBy(*DEMAND_GROUP_KEY).agg(*agg_exprs)) as increments:
        _merge_increments(
            warehouse.table(tables.DAILY_DEMAND), increments, DEMAND_GROUP_KEY, label
        )


def upsert_weekly_totals(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert the changed totals by week and SKU.

    The write has no label because the upsert is already idempotent, and skipping a batch would leave
    the stream's state uncommitted.
    """
    with staged(batch) as changed_totals:
        warehouse.table(tables.WEEKLY_TOTALS).merge(
            changed_totals,
            lambda existing, updates: existing.join(
                updates, ["week_start", "sku_id"], "left_anti"
            ).unionByName(updates),
        )


def update_corrections(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Deduplicate changes by ID, then update each series-day's latest correction and change count."""
    seen_changes = _append_new_keys(
        warehouse.table(tables.SEEN_CORRECTIONS), batch, ["change_id"], label
    )
    warehouse.table(tables.WINNING_CORRECTIONS).merge(
        seen_changes.added().rows().withColumn("n_changes", F.lit(1).cast("long")),
        lambda existing, updates: get_latest_changes(
            existing.unionByName(updates), F.sum("n_changes").alias("n_changes")
        ),
        label,
    )


def update_accuracy(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Score the sale-forecast pairs newly matched by a mixed batch; forecast rows have a non-null ``run_date``."""
    is_forecast = F.col("run_date").isNotNull()
    forecast_key = [*SERIES_DAY_KEY, "run_date", "forecast_timestamp"]
    incoming_sales = (
        batch.filter(~is_forecast)
        .groupBy(*SERIES_DAY_KEY, "actual")
        .agg(F.count("*").alias("n_rows"))
    )
    incoming_forecasts = batch.filter(is_forecast).select(*forecast_key, "predicted")
    sales = warehouse.table(tables.SEEN_SALES).append(incoming_sales, label).contents()
    forecasts = _append_new_keys(
        warehouse.table(tables.SEEN_FORECASTS), incoming_forecasts, forecast_key, label
    )
    # Incremental join: all forecasts with new sales, plus new forecasts with earlier sales.
    pairs = _join_on_series_day(forecasts, sales.added()).unionByName(
        _join_on_series_day(forecasts.added(), sales.earlier())
    )
    group_keys = ["run_date", "sale_date"]
    agg_exprs = alias_columns(
        n=metrics.count(),
        total_actual=metrics.total_actual(),
        total_abs_error=metrics.total_abs_error(),
    )
    _merge_increments(
        warehouse.table(tables.LIVE_ACCURACY),
        pairs.groupBy(*group_keys).agg(*agg_exprs),
        group_keys,
        label,
    )


def update_context(
    warehouse: Warehouse, context_days: int, batch: DataFrame, label: str
) -> None:
    """Add sales to each series' daily totals and evict the days that have fallen out of its context window.

    Only the buckets containing the batch's series are rewritten, and their previous versions are deleted immediately.
    """
    incoming_df = batch.select(
        *SERIES_DAY_KEY,
        *alias_columns(
            units=F.col("units_sold").cast("double"), n_rows=F.lit(1).cast("long")
        ),
    )

    def merge_context(existing: DataFrame, updates: DataFrame) -> DataFrame:
        daily_df = (
            existing.unionByName(updates)
            .groupBy(*SERIES_DAY_KEY)
            .agg(*alias_columns(units=F.sum("units"), n_rows=F.sum("n_rows")))
        )
        age = F.datediff(
            F.max("sale_date").over(Window.partitionBy(*SERIES_KEY)), "sale_date"
        )
        return daily_df.withColumn("age", age).filter(F.col("age") < context_days)

    warehouse.table(tables.SERIES_CONTEXT).merge(
        incoming_df.withColumn("age", F.lit(0)), merge_context, label
    )
