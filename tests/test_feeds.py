from datetime import date

from pyspark.sql import functions as F

from shelfcast.expected import expected_sql
from shelfcast.operators import feeds
from shelfcast.plans import feeds as jobs
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import Period
from shelfcast.sources import tables
from tests.building import stopped_at, collect_sorted_tuples
from tests.comparing import query_with_views, assert_same_rows, run_sql
from tests.odd_data import QUANTILE_LEVELS, RUN_DATES


def test_invalid_rows_are_quarantined_unchanged(spark, odd_dir, settings):
    jobs.normalize_predictions(spark, odd_dir, settings)
    workspace = Workspace(spark, odd_dir, settings)
    for model, spec in (
        ("ARIMA", tables.REJECTED_ARIMA_ROWS),
        ("TFT", tables.REJECTED_TFT_ROWS),
    ):
        rejected_df = workspace.table(spec).read()
        sql = f"""SELECT if(sale_date IS NULL, 'unreadable_date', 'unreadable_value'), count(*) FROM delivered
            WHERE model_name = '{model}' AND (sale_date IS NULL OR predicted IS NULL) GROUP BY ALL"""
        assert dict(
            collect_sorted_tuples(rejected_df.groupBy("reason").count())
        ) == dict(query_with_views(odd_dir, sql).to_numpy())
        assert rejected_df.drop("reason").exceptAll(workspace.feeds[model]).isEmpty()


def test_quantile_crossing_repair_is_idempotent(spark, odd_dir, settings, warehouse):
    assert (
        not jobs.repair_quantile_crossing(spark, odd_dir, settings)
        .filter("was_crossed")
        .isEmpty()
    )
    stored_df = warehouse.table(tables.REPAIRED_QUANTILES).read()
    rerun_df = feeds.repair_quantile_crossing(stored_df, QUANTILE_LEVELS)
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(
        stored_df.withColumn("was_crossed", F.lit(False))
    )
    assert stored_df.filter(
        "predicted_units_sold.value <> predicted_units_sold.quantile_predictions[1]"
    ).isEmpty()


def test_reads_latest_committed_run_regardless_of_write_order(spark, odd_dir, settings):
    workspace = Workspace(spark, odd_dir, settings)
    table = workspace.table(tables.PREDICTION_RUNS)
    oldest_df, middle_df, newest_df = (
        feeds.filter_by_run_date(workspace.tft_feed, run_date) for run_date in RUN_DATES
    )
    jobs.store_runs(table, middle_df)
    with stopped_at(tables.PREDICTION_RUNS, version=3):
        jobs.store_runs(table, newest_df)
    assert collect_sorted_tuples(
        jobs.read_latest_run(table).select("run_date").distinct()
    ) == [(RUN_DATES[1],)]
    for run_df in (newest_df, newest_df, oldest_df):
        jobs.store_runs(table, run_df)
    assert_same_rows(
        jobs.read_latest_run(table).toArrow(),
        run_sql(odd_dir, expected_sql()["latest_predictions"]),
    )
    assert not table.read(Period(RUN_DATES[0], RUN_DATES[0])).isEmpty()


def test_latest_run_without_valid_dates_does_not_fall_back_to_older_run(
    spark, odd_dir, settings
):
    workspace = Workspace(spark, odd_dir, settings)
    malformed_df = workspace.tft_feed.withColumns(
        {"run_date": F.lit(date(2025, 3, 1)), "sale_date": F.lit("soon")}
    )
    table = jobs.store_runs(
        workspace.table(tables.PREDICTION_RUNS), workspace.tft_feed.union(malformed_df)
    )
    assert jobs.read_latest_run(table).isEmpty()


def test_merge_run_is_order_independent_and_idempotent(spark, odd_dir, settings):
    workspace = Workspace(spark, odd_dir, settings)
    table = workspace.table(tables.CURRENT_FORECAST)
    for run_date in [*reversed(RUN_DATES), RUN_DATES[1]]:
        jobs.merge_run(
            table, feeds.filter_by_run_date(workspace.all_forecasts, run_date)
        )
    expected = run_sql(odd_dir, expected_sql()["merge_current_forecast"])
    assert_same_rows(table.read().toArrow().select(expected.column_names), expected)
