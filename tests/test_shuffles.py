"""Tests for the number of shuffles in each job and the width of the shuffled sales rows."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.jobs import JOBS
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, Period
from shelfcast.streaming import sinks
from tests.odd_data import make_sale, write_tables

SERIES_DAY_EXCHANGE_PATTERN = (
    r"Exchange hashpartitioning\(store_id#\d+, sku_id#\d+, (region#\d+, )?sale_date"
)


class PlanCaptured(Exception):
    """Raised to abort a job at the write under test, with that write's physical plan as the message."""


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    sales = [
        make_sale("S", "K", day, 1)
        for day in Period(date(2024, 12, 29), date(2025, 1, 2)).dates()
    ]
    data = {
        "sales_facts_raw": sales,
        "stores": [{"store_id": "S"}],
        "skus": [{"sku_id": "K"}],
    }
    return write_tables(tmp_path_factory.mktemp("inputs"), data)


@pytest.fixture
def plan_of_write(spark, data_dir, monkeypatch):
    """Return a function that runs a job up to its first write containing a given column and returns that plan."""
    original_parquet = DataFrameWriter.parquet

    def capture_plan(job: str, column: str) -> str:
        def intercept_write(writer, path, **options):
            if column in writer._df.columns:
                raise PlanCaptured(get_physical_plan(writer._df))
            original_parquet(writer, path, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", intercept_write)
        with pytest.raises(PlanCaptured) as exc_info:
            JOBS[job](spark, data_dir)
        return str(exc_info.value)

    return capture_plan


def test_stored_training_set_is_partitioned_by_series_before_aggregation(plan_of_write):
    assert not re.search(
        SERIES_DAY_EXCHANGE_PATTERN, plan_of_write("refit_corrected_series", "aic")
    )


def test_published_fact_is_shuffled_and_sorted_before_dimension_joins(plan_of_write):
    plan = plan_of_write("publish_layers", "is_holiday")
    nodes = re.findall("BroadcastHashJoin|- Sort |Exchange hashpartitioning", plan)
    assert nodes[:4] == [
        "BroadcastHashJoin",
        "BroadcastHashJoin",
        "- Sort ",
        "Exchange hashpartitioning",
    ]


def test_sales_versions_batch_is_deduplicated_and_written_in_one_shuffle(
    spark, data_dir, warehouse, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def intercept_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", intercept_write)
    sinks.update_daily_demand(
        warehouse, Workspace(spark, data_dir, DEFAULTS).loaded_fact, "batch-0"
    )
    assert plans[0].count("- Exchange ") == 1


def test_accepted_rows_are_deduplicated_and_written_in_one_shuffle(plan_of_write):
    assert plan_of_write("validate_raw_sales", "n_superseded").count("- Exchange ") == 1


def test_series_validation_shuffles_once_before_dimension_joins(spark, data_dir):
    nodes = re.findall(
        "BroadcastHashJoin|- Exchange ",
        get_physical_plan(JOBS["validate_roles"](spark, data_dir)),
    )
    assert nodes == ["BroadcastHashJoin", "BroadcastHashJoin", "- Exchange "]


def test_gap_filling_uses_one_shuffle(spark, data_dir):
    assert (
        get_physical_plan(JOBS["regularize_daily"](spark, data_dir)).count(
            "- Exchange "
        )
        == 1
    )


def test_regressors_are_fitted_from_sales_in_one_shuffle(plan_of_write):
    plan = plan_of_write("arima_with_regressors", "slopes")
    assert "units_sold" in plan and plan.count("- Exchange ") == 1


def test_custom_holiday_models_avoid_shuffle_by_series_and_day(plan_of_write):
    assert not re.search(
        SERIES_DAY_EXCHANGE_PATTERN, plan_of_write("arima_with_custom_holidays", "aic")
    )


def test_rmsse_shuffles_only_holdout_by_series_and_day(spark, data_dir):
    assert (
        len(
            re.findall(
                SERIES_DAY_EXCHANGE_PATTERN,
                get_physical_plan(JOBS["rmsse_by_series"](spark, data_dir)),
            )
        )
        == 1
    )


def test_coverage_is_aggregated_only_after_shuffle_by_series(spark, data_dir):
    plan = get_physical_plan(JOBS["forecast_coverage"](spark, data_dir))
    assert not re.search(r"Exchange hashpartitioning\([^)]*sale_date", plan)


def sorts_before_joining(plan: str) -> bool:
    nodes = re.findall("BroadcastHashJoin|- Sort |Exchange hashpartitioning", plan)
    return nodes[:4] == [
        "BroadcastHashJoin",
        "BroadcastHashJoin",
        "- Sort ",
        "Exchange hashpartitioning",
    ]


def test_micro_batch_is_sorted_before_dimension_joins(spark, data_dir, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def intercept_write(writer, path):
        if "is_holiday" in writer._df.columns:
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", intercept_write)
    JOBS["stream_curate_sales"](spark, data_dir)
    assert plans and all(map(sorts_before_joining, plans))


def test_incremental_load_is_sorted_before_dimension_joins(plan_of_write):
    assert sorts_before_joining(
        plan_of_write("refresh_fact_incrementally", "is_holiday")
    )


def test_curated_fact_is_sorted_before_dimension_joins(plan_of_write):
    assert sorts_before_joining(plan_of_write("curate_sales_fact", "is_holiday"))
