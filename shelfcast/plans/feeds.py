"""Jobs that ingest forecast feeds from external services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import feeds
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, Period, Settings
from shelfcast.sources import tables
from shelfcast.sources.catalog import table_query
from shelfcast.sources.warehouse import Table

LATEST_VIEW = "latest_predictions"


def normalize_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize both feeds into one typed table and quarantine unparseable rows.

    An invalid date or value never fails the job: the row is stored unchanged with a rejection reason for
    the provider to review. Returns one row per model, run, series and day, with duplicates averaged.
    """
    workspace = Workspace(spark, data_dir, settings, verify=True)
    outputs = {
        tables.FEED_FORECASTS: workspace.all_forecasts,
        tables.REJECTED_ARIMA_ROWS: feeds.get_invalid_rows(workspace.arima_feed),
        tables.REJECTED_TFT_ROWS: feeds.get_invalid_rows(workspace.tft_feed),
    }
    return workspace.store_all(outputs)[0]


def unpack_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode the quantile feed's parallel arrays into one row per quantile level.

    The long format makes quantiles easy to filter and join. Arrays of unequal length cannot be zipped and
    produce no rows. Values are not repaired.
    """
    return feeds.unpack_quantiles(Workspace(spark, data_dir, settings).tft_feed)


def repair_quantile_crossing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cast, sort and store the feed's quantiles, using the median as the point forecast.

    Independently estimated quantiles can cross, and sorting them never increases their loss. One row per
    run, series and day that has all quantile levels; ``was_crossed`` flags the repaired rows.
    """
    workspace = Workspace(spark, data_dir, settings)
    repaired_df = workspace.store(
        tables.REPAIRED_QUANTILES,
        feeds.repair_quantile_crossing(workspace.tft_feed, settings.quantiles),
    )
    return repaired_df.select(
        *feeds.RUN_SERIES_DAY_KEY,
        *feeds.quantile_columns(settings.quantiles),
        "was_crossed",
    )


def store_runs(table: Table, feed: DataFrame) -> Table:
    """Write each run in a feed to its own partition, overwriting any existing copy of that run.

    Rows with an unparseable date are kept, so a run containing only such rows can still be the latest run.
    """
    return table.merge(
        feeds.extract_point_forecasts(feed, "series_id").distinct(),
        lambda existing, incoming: incoming,
    )


def latest_run_query(table: Table) -> str:
    """Return SQL that selects the forecasts of the latest committed run, resolved at query time."""
    return f"""WITH runs AS ({table_query(table)})
SELECT run_date, series_id, store_id, sku_id, sale_date, predicted
FROM runs
WHERE run_date = (SELECT max(run_date) FROM runs) AND sale_date IS NOT NULL"""


def read_latest_run(table: Table) -> DataFrame:
    """Read the forecasts of the latest committed run."""
    return table.spark.sql(latest_run_query(table))


def create_latest_view(table: Table) -> None:
    """Create a temporary view of the latest run that automatically picks up newer runs."""
    table.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {LATEST_VIEW} AS {latest_run_query(table)}"
    )


def latest_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep every quantile run under its date, and show the newest as the view ``latest_predictions``.

    Readers then need no run's name. The view shows one whole run: a series that it lacks does not fall
    back to an older one, as it does in ``merge_current_forecast``. Returns the view's rows.
    """
    workspace = Workspace(spark, data_dir, settings)
    runs_table = store_runs(workspace.table(tables.PREDICTION_RUNS), workspace.tft_feed)
    create_latest_view(runs_table)
    return read_latest_run(runs_table)


def merge_run(table: Table, forecasts: DataFrame) -> Table:
    """Upsert valid forecasts, replacing an existing forecast only with one from a later run."""
    return table.merge(
        forecasts,
        lambda existing, incoming: feeds.get_latest_forecasts(
            existing.unionByName(incoming)
        ),
    )


def merge_current_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the feeds' runs one at a time into a table of the latest forecast per model, series and day.

    Use this table for replenishment: where a newer run has no valid forecast, the older one is retained.
    Merging is idempotent and order-independent. Returns the table's rows.
    """
    workspace = Workspace(spark, data_dir, settings)
    runs_table = workspace.table(tables.FEED_FORECASTS).replace(workspace.all_forecasts)
    current_table = workspace.table(tables.CURRENT_FORECAST).create_like(
        feeds.get_latest_forecasts(runs_table.read())
    )
    for run_date in runs_table.periods():
        merge_run(current_table, runs_table.read(Period(run_date, run_date)))
    return current_table.read()
