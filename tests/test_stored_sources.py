"""Tests for jobs that read upstream jobs' output tables instead of the raw inputs and external feeds."""

from dataclasses import replace

import pytest

from shelfcast.expected import expected_sql
from shelfcast.jobs import JOBS
from shelfcast.plans import accuracy
from shelfcast.plans.workspace import Workspace
from shelfcast.sources.warehouse import TableNotFound
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "source, writer",
    [
        ("curated", "curate_sales_fact"),
        ("incremental", "refresh_fact_incrementally"),
        ("live", "stream_curate_sales"),
    ],
)
def test_any_stored_fact_table_can_replace_raw_inputs(
    spark, data_dirs, settings, source, writer
):
    JOBS[writer](spark, data_dirs["odd"], settings)
    source_settings = replace(settings, fact_source=source)
    request_df = JOBS["prediction_request"](spark, data_dirs["empty"], source_settings)
    assert_same_rows(
        request_df.toArrow(),
        run_sql(data_dirs["odd"], expected_sql()["prediction_request"]),
    )
    input_files = Workspace(
        spark, data_dirs["empty"], source_settings
    ).holdout_fact.inputFiles()
    assert input_files and all("period=2025-01-01" in path for path in input_files)


@pytest.mark.parametrize(
    "source", [{"fact_source": "curated"}, {"forecast_source": "models"}]
)
def test_missing_source_table_or_warehouse_dir_raises(spark, odd_dir, settings, source):
    with pytest.raises(TableNotFound):
        accuracy.compare_models(spark, odd_dir, replace(settings, **source))
    with pytest.raises(ValueError, match="needs a warehouse_dir"):
        replace(settings, warehouse_dir=None, **source)
