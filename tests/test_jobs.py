"""Check every job against its reference SQL or invariants on the provided, edge-case and empty datasets."""

import numpy as np
import pytest

from shelfcast.expected import expected_sql
from tests.comparing import assert_same_rows, run_sql
from tests.guarantees import INVARIANT_CHECKS, QUALITY_CHECKS, quality_checks_exercised

EXPECTED_SQL = expected_sql()
UNTIDY_DATASET = pytest.param("untidy", marks=pytest.mark.thorough)
parametrize_datasets = pytest.mark.parametrize(
    "data", ["odd", "sf0.01", "empty", UNTIDY_DATASET]
)


@parametrize_datasets
@pytest.mark.parametrize("job", INVARIANT_CHECKS)
def test_job_satisfies_invariants(job, data, job_rows, data_dirs):
    INVARIANT_CHECKS[job](data_dirs[data], job_rows(job, data))


@pytest.mark.thorough
@pytest.mark.parametrize("data", ["sf0.1"])
@pytest.mark.parametrize("job", QUALITY_CHECKS)
def test_job_meets_quality_thresholds(job, data, job_rows, data_dirs):
    quality_checks_exercised.clear()
    INVARIANT_CHECKS[job](data_dirs[data], job_rows(job, data))
    assert quality_checks_exercised and all(
        quality_checks_exercised.values()
    ), "there were too few rows to judge"


@parametrize_datasets
@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_expected_sql(job, data, job_rows, data_dirs):
    assert_same_rows(job_rows(job, data), run_sql(data_dirs[data], EXPECTED_SQL[job]))


@pytest.mark.parametrize(
    "job", ["top_skus_by_rank", "wape_by_category", "compare_models"]
)
def test_sorted_reports_match_expected_order(job, job_rows, odd_dir):
    expected = run_sql(odd_dir, EXPECTED_SQL[job])
    assert (
        job_rows(job, "odd").select([0, 1]).to_pylist()
        == expected.select([0, 1]).to_pylist()
    )


def test_order_search_and_diagnostics_match_fitted_models(job_rows, odd_dir):
    models = job_rows("fit_arima", "odd")
    candidates = job_rows("auto_arima_order", "odd")
    sql = "SELECT store_id, sku_id, p, d, q, aic FROM models WHERE n_observed >= 28 AND status = 'fitted'"
    fitted = run_sql(odd_dir, sql, models=models)
    assert_same_rows(
        candidates.filter(candidates["is_best"]).select(fitted.column_names), fitted
    )

    sql = """SELECT if(grouping(category) = 1, 'OVERALL', category) AS category, count(*) AS n_series,
            count(aic) AS n_fitted, avg(aic) AS mean_aic, avg(variance) FILTER (status = 'fitted') AS mean_variance,
            avg(has_drift::INT) FILTER (status = 'fitted') AS drift_share
        FROM models JOIN skus USING (sku_id) GROUP BY ROLLUP (category)"""
    assert_same_rows(
        job_rows("arima_diagnostics", "odd"), run_sql(odd_dir, sql, models=models)
    )
