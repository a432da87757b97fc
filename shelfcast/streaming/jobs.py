"""Streaming job entry points.

Each job processes the data that arrived since its last run and returns its output table; with ``trigger_seconds``
it runs continuously. Results do not depend on micro-batch boundaries or ordering.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.calendar import week_start
from shelfcast.functions.values import or_zero
from shelfcast.operators import feeds
from shelfcast.operators.curation import curate_sales
from shelfcast.operators.relational import max_per_key, alias_columns
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, SERIES_KEY, SERIES_DAY_KEY, Settings
from shelfcast.sources import tables
from shelfcast.sources.schemas import MEASURES, SALES_KEY
from shelfcast.sources.scratch import materialize
from shelfcast.streaming import sinks
from shelfcast.streaming.runner import StreamSpec, read_stream, run_streams

# Days from a week's Monday to its deadline, the start of Wednesday in the following week.
DAYS_TO_DEADLINE = 9


def _sales(workspace: Workspace) -> DataFrame:
    return read_stream(workspace, "sales_facts_raw")


def stream_curate_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Curate incoming sales and append each row to the fact table exactly once.

    Produces the same rows as ``curate_sales_fact`` without waiting for a rebuild. Other jobs read the table
    when ``fact_source`` is ``live``.
    """
    workspace = Workspace(spark, data_dir, settings, verify=True)
    fact_table = workspace.table(tables.LIVE_FACT)
    run_streams(
        workspace,
        StreamSpec(
            "curate_sales",
            _sales(workspace),
            partial(workspace.write_fact, fact_table.append),
        ),
    )
    return fact_table.read()


def stream_daily_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain daily demand per region and category, using the latest version of each series-day.

    Stores resend days with revised values, so a running sum would double count them. Instead, the most
    recently loaded version replaces the previously counted one, no matter how late it arrives.
    """
    workspace = Workspace(spark, data_dir, settings, verify=True)
    fact_df = curate_sales(
        _sales(workspace), workspace.stores, workspace.skus, "loaded_at"
    )
    demand_df = fact_df.select(
        *SERIES_DAY_KEY, "region", "category", "loaded_at", "units_sold", "net_revenue"
    )
    run_streams(
        workspace,
        StreamSpec(
            "daily_demand",
            demand_df,
            partial(sinks.update_daily_demand, workspace.warehouse),
        ),
    )
    return (
        workspace.table(tables.DAILY_DEMAND)
        .read()
        .filter(F.col("n_series") > 0)
        .select(
            *sinks.DEMAND_GROUP_KEY,
            "n_series",
            F.when(F.col("n_with_units") > 0, F.col("units_sold")).alias("units_sold"),
            F.when(F.col("n_with_revenue") > 0, F.col("net_revenue")).alias(
                "net_revenue"
            ),
        )
    )


def stream_weekly_close(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate weekly sales per SKU and route rows that miss the week's deadline to a side table.

    The weekly forecast needs stable totals. A row is late if it was loaded on or after the Wednesday
    following its week; late rows are counted separately. Lateness is derived from the row itself
    rather than from a watermark, so a replay produces the same totals.
    """
    workspace = Workspace(spark, data_dir, settings, verify=True)
    sales = _sales(workspace)
    week = week_start(F.col("sale_date"))
    is_late = F.to_date("loaded_at") >= F.date_add(week, DAYS_TO_DEADLINE)
    units = F.col("units_sold")
    totals = sales.groupBy(week.alias("week_start"), "sku_id").agg(
        *alias_columns(
            n_rows=F.count_if(~is_late),
            units_sold=or_zero(F.sum(F.when(~is_late, units))),
            n_late_rows=F.count_if(is_late),
            late_units=or_zero(F.sum(F.when(is_late, units))),
        )
    )
    run_streams(
        workspace,
        StreamSpec(
            "weekly_totals",
            totals,
            lambda batch, _: sinks.upsert_weekly_totals(workspace.warehouse, batch),
        ),
        StreamSpec(
            "late_sales",
            sales.filter(is_late),
            workspace.table(tables.LATE_SALES).append,
        ),
    )
    return workspace.table(tables.WEEKLY_TOTALS).read()


def stream_apply_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latest correction per series and day from duplicated, out-of-order changes.

    Changes are ordered by event time, not arrival time. A voided day keeps its row as a tombstone, so that a
    late-arriving older change cannot restore it. ``n_changes`` counts the day's distinct changes.
    """
    workspace = Workspace(spark, data_dir, settings, verify=True)
    changes = read_stream(workspace, "sales_corrections").drop("reason")
    run_streams(
        workspace,
        StreamSpec(
            "apply_corrections",
            changes,
            partial(sinks.update_corrections, workspace.warehouse),
        ),
    )
    latest_corrections = workspace.table(tables.WINNING_CORRECTIONS).read()
    return latest_corrections.select(
        *SALES_KEY, *MEASURES, "change_id", "changed_at", "voided", "n_changes"
    )


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the accuracy of per-series forecasts by run and day, as forecasts and sales arrive in any order.

    This exposes a bad run within its first days rather than after its full horizon. Each positive sale is
    joined to every run whose horizon covers it, regardless of which arrives first.
    """
    workspace = Workspace(spark, data_dir, settings, verify=True)
    sales = (
        _sales(workspace)
        .filter(F.col("units_sold") > 0)
        .select(*SERIES_DAY_KEY, F.col("units_sold").alias("actual"))
    )
    point_forecasts = feeds.extract_point_forecasts(
        read_stream(workspace, "arima_feed"), "forecast_timestamp"
    )
    forecasts = feeds.filter_within_horizon(
        point_forecasts.filter(F.col("predicted").isNotNull()), settings.horizon
    )
    combined_df = sales.unionByName(forecasts, allowMissingColumns=True)
    run_streams(
        workspace,
        StreamSpec(
            "forecast_accuracy",
            combined_df,
            partial(sinks.update_accuracy, workspace.warehouse),
        ),
    )
    wape = metrics.percent(F.col("total_abs_error"), F.col("total_actual"))
    return workspace.table(tables.LIVE_ACCURACY).read().withColumn("wape_pct", wape)


def stream_context_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain and summarize each series' rolling context window for prediction.

    Predictions then avoid scanning the fact table, and state is bounded by ``context_days`` per series.
    Returns one row per series with its last value, recent means, and whether it has enough context.
    """
    workspace = Workspace(spark, data_dir, settings, verify=True)
    sales = (
        curate_sales(_sales(workspace), workspace.stores, workspace.skus)
        .select(*SERIES_DAY_KEY, "units_sold")
        .dropna()
    )
    run_streams(
        workspace,
        StreamSpec(
            "context_state",
            sales,
            partial(sinks.update_context, workspace.warehouse, settings.context_days),
        ),
    )
    daily_units = F.col("units") / F.col("n_rows")
    age = F.col("age")
    means = {
        f"mean_{days}": F.avg(F.when(age < days, daily_units))
        for days in (7, 28, settings.context_days)
    }
    agg_exprs = alias_columns(
        last_date=F.max("sale_date"),
        last_units=F.max_by(daily_units, "sale_date"),
        n_context=F.count("*"),
        **means,
        is_ready=F.count("*") >= settings.min_context,
    )
    return (
        workspace.table(tables.SERIES_CONTEXT)
        .read()
        .groupBy(*SERIES_KEY)
        .agg(*agg_exprs)
    )


def stream_interval_breaches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit one alert for each incoming sales value outside the active prediction interval for its day.

    A breach is an early sign of a stock-out, a demand spike or a bad load. The active interval comes from the
    latest per-series run issued on or before that day. Duplicate values do not alert again, but revised ones may.
    Intervals are read once, at job startup.
    """
    workspace = Workspace(spark, data_dir, settings, verify=True)
    issued_intervals = feeds.prediction_intervals(workspace.arima_feed).filter(
        F.col("run_date") <= F.col("sale_date")
    )
    latest_intervals = max_per_key(
        issued_intervals,
        SERIES_DAY_KEY,
        ["run_date", "forecast_timestamp", "lower_bound", "upper_bound"],
    )
    intervals = materialize(latest_intervals.drop("forecast_timestamp"))
    min_date = intervals.agg(F.min("sale_date")).first()[0]
    sales = (
        _sales(workspace)
        .filter(F.col("sale_date") >= (min_date or date.max))
        .select(*SERIES_DAY_KEY, "units_sold")
    )
    run_streams(
        workspace,
        StreamSpec(
            "interval_breaches",
            sales,
            partial(sinks.append_alerts, workspace.warehouse, intervals),
        ),
    )
    return workspace.table(tables.INTERVAL_ALERTS).read()
