"""Tests for failure recovery, idempotent reruns and data leakage prevention in the model jobs."""

from dataclasses import replace
from datetime import date

import pyarrow.compute as pc
import pytest

from shelfcast.jobs import JOBS
from shelfcast.models.arima import training
from shelfcast.operators.series import aggregate_daily
from shelfcast.plans import daily_runs, datasets, univariate
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, SERIES_KEY, Period
from shelfcast.sources import tables
from shelfcast.sources.warehouse import TableNotFound
from tests.building import stopped_at
from tests.comparing import assert_same_rows
from tests.odd_data import END_DATE, make_edge_case_tables, write_tables


def write_tables_with_perturbed_units(data_dir, should_perturb):
    data = make_edge_case_tables()
    data["sales_facts_raw"] = [
        {**row, "units_sold": 999} if should_perturb(row) else row
        for row in reversed(data["sales_facts_raw"])
    ]
    return write_tables(data_dir, data)


@pytest.mark.parametrize(
    "job",
    ["forecast_arima", "arima_with_regressors"],
)
def test_forecast_ignores_row_order_and_units_after_cutoff(
    spark, tmp_path, job_rows, job
):
    perturbed_dir = write_tables_with_perturbed_units(
        tmp_path, lambda row: row["sale_date"] > DEFAULTS.cutoff
    )
    assert_same_rows(
        JOBS[job](spark, perturbed_dir).toArrow(), job_rows(job, "odd"), 1e-5
    )


@pytest.mark.parametrize(
    "job", [univariate.forecast_arima, univariate.arima_diagnostics]
)
def test_missing_model_table_raises(spark, odd_dir, settings, job):
    with pytest.raises(TableNotFound):
        job(spark, odd_dir, settings)


def test_stored_models_forecast_without_sales_data(
    spark, data_dirs, settings, job_rows
):
    univariate.fit_arima(spark, data_dirs["odd"], settings)
    for _ in range(2):
        forecast_df = univariate.forecast_arima(spark, data_dirs["empty"], settings)
        assert_same_rows(forecast_df.toArrow(), job_rows("forecast_arima", "odd"))


def test_refitting_corrected_series_matches_full_refit(
    spark, odd_dir, settings, warehouse
):
    datasets.univariate_training_set(spark, odd_dir, settings)
    univariate.fit_arima(spark, odd_dir, settings)
    with stopped_at(tables.CORRECTED_ARIMA_MODELS, version=1):
        univariate.refit_corrected_series(spark, odd_dir, settings)
    actions = {
        row.action
        for row in univariate.refit_corrected_series(spark, odd_dir, settings).collect()
    }
    assert {"kept", "refitted"} <= actions
    columns = [*SERIES_KEY, *training.SUMMARY_COLUMNS]
    expected = training.fit(
        aggregate_daily(warehouse.table(tables.CORRECTED_TRAINING).read())
    ).select(*columns)
    assert_same_rows(
        warehouse.table(tables.CORRECTED_ARIMA_MODELS)
        .read()
        .select(*columns)
        .toArrow(),
        expected.toArrow(),
    )


def test_cold_start_forecast_covers_full_horizon_without_actuals(spark, odd_dir):
    result = JOBS["cold_start_forecast"](
        spark, odd_dir, replace(DEFAULTS, cutoff=END_DATE, min_context=180)
    ).toPandas()
    assert len(result) and result.sale_date.min() > END_DATE
    assert (result.groupby(list(SERIES_KEY)).size() == 28).all()


def test_late_arriving_rows_do_not_affect_backtest_fold(spark, tmp_path, job_rows):
    perturbed_dir = write_tables_with_perturbed_units(
        tmp_path,
        lambda row: row["sale_date"] <= DEFAULTS.cutoff
        and row["loaded_at"].date() > DEFAULTS.run_date,
    )
    expected = job_rows("rolling_backtest", "odd").filter(
        pc.field("cutoff") == DEFAULTS.cutoff
    )
    assert_same_rows(
        JOBS["rolling_backtest"](spark, perturbed_dir, folds=1).toArrow(),
        expected,
        1e-5,
    )


def test_training_set_is_rebuilt_when_cutoff_changes(spark, odd_dir, settings):
    for cutoff in (date(2024, 12, 31), date(2025, 1, 7)):
        df = datasets.get_or_create_training_set(
            Workspace(spark, odd_dir, replace(settings, cutoff=cutoff))
        )
        assert df.agg({"sale_date": "max"}).first()[0] == cutoff


def test_daily_runs_resume_avoid_leakage_and_support_single_day_reruns(
    spark, tmp_path, settings, job_rows
):
    last_run = date(2025, 1, 8)
    data_dir = write_tables_with_perturbed_units(
        tmp_path,
        lambda row: row["sale_date"] >= last_run or row["loaded_at"].date() > last_run,
    )
    with stopped_at(tables.DAILY_FORECASTS, version=3):
        daily_runs.daily_forecast_weekly_retrain(spark, data_dir, settings)
    runs = daily_runs.DailyRuns(Workspace(spark, data_dir, settings))
    first_week_files = set(runs.forecasts.read().inputFiles())
    resumed_files = set(
        daily_runs.daily_forecast_weekly_retrain(spark, data_dir, settings).inputFiles()
    )
    assert first_week_files and first_week_files < resumed_files
    assert runs.models.periods() == [date(2025, 1, 1), last_run]

    runs.run(Period(date(2025, 1, 4), date(2025, 1, 4)))
    replaced_files = resumed_files - set(runs.forecasts.read().inputFiles())
    assert replaced_files and all(
        "period=2025-01-04" in path for path in replaced_files
    )
    assert_same_rows(
        runs.forecasts.read().toArrow(),
        job_rows("daily_forecast_weekly_retrain", "odd"),
    )
