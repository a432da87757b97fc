from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import context, datasets, selection
from shelfcast.operators.roles import ColumnRoles, RoleError
from shelfcast.plans.datasets import prediction_request, get_or_create_training_set
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, Period, Settings
from tests.building import make_daily_series, make_df, collect_sorted_tuples
from tests.odd_data import make_sale, write_tables


@pytest.fixture
def tied(spark):
    revenues = [("A", 2024, 100), ("B", 2024, 90), ("C", 2024, 90), ("D", 2024, 80)]
    revenues += [("D", 2023, 1000), ("E", 2024, None)]
    return make_df(
        spark,
        "sku_id sale_date net_revenue",
        [(sku, date(year, 6, 1), revenue) for sku, year, revenue in revenues],
    )


@pytest.mark.parametrize("max_rank", [2, 3])
def test_top_skus_includes_ties_at_cutoff(tied, max_rank):
    assert collect_sorted_tuples(selection.top_skus(tied, 2024, max_rank)) == [
        ("A", 100, 1),
        ("B", 90, 2),
        ("C", 90, 2),
    ]


def test_null_revenue_ranks_last(tied):
    assert collect_sorted_tuples(selection.top_skus(tied, 2024, 5))[-2:] == [
        ("D", 80, 4),
        ("E", None, 5),
    ]


def test_top_n_breaks_ties_by_id(tied):
    top_n_df = selection.top_n_by_revenue(
        selection.revenue_by(tied, 2024, "sku_id"), "sku_id", 2
    )
    assert collect_sorted_tuples(top_n_df) == [(1, "A", 100), (2, "B", 90)]


def test_prediction_request_respects_date_range_of_each_series(spark, tmp_path):
    periods_by_sku = {
        "complete": Period(date(2024, 1, 1), date(2025, 2, 28)),
        "stopped": Period(date(2024, 1, 1), date(2024, 9, 30)),
        "long gone": Period(date(2024, 1, 1), date(2024, 6, 30)),
        "new": Period(date(2025, 1, 1), date(2025, 2, 28)),
    }
    sales = [
        make_sale("S", sku, day, 1)
        for sku, period in periods_by_sku.items()
        for day in period.dates()
    ]
    data = {
        "sales_facts_raw": sales,
        "stores": [{"store_id": "S"}],
        "skus": [{"sku_id": sku} for sku in periods_by_sku],
    }
    request_df = prediction_request(spark, write_tables(tmp_path, data))
    counts_df = request_df.groupBy("sku_id").agg(F.count("*"), F.count("units_sold"))
    assert collect_sorted_tuples(counts_df) == [
        ("complete", 208, 180),
        ("stopped", 88, 88),
    ]


def test_reuses_registered_training_set(spark, data_dirs, settings):
    created_df = get_or_create_training_set(
        Workspace(spark, data_dirs["odd"], settings)
    )
    reused_df = get_or_create_training_set(
        Workspace(spark, data_dirs["empty"], settings)
    )
    assert sorted(reused_df.inputFiles()) == sorted(created_df.inputFiles()) != []


@pytest.mark.parametrize("horizon, days", [(28, 180), (7, 7), (10, 33), (30, 7)])
def test_lookback_windows_end_on_origin_date_for_any_horizon(spark, horizon, days):
    values = [None if day % 11 == 3 or 100 < day < 160 else day for day in range(300)]
    daily_df = make_daily_series(spark, date(2025, 2, 9), K=values)
    lookbacks = {
        name: context.Lookback(F.col("units"), days, name == "latest")
        for name in ("total", "latest")
    }
    observations = sorted(collect_sorted_tuples(daily_df.select("sale_date", "units")))
    for block in context.build_origin_blocks(
        daily_df, Settings(horizon=horizon), lookbacks
    ).collect():
        window_units = [
            units
            for day, units in observations
            if 0 <= (block.origin_date - day).days < days
        ]
        assert (block.total, block.latest) == (
            sum(window_units),
            window_units[-1] if window_units else None,
        )
        assert (block.origin_date - DEFAULTS.cutoff).days % horizon == 0
        assert all(
            1 <= day.step == (day.sale_date - block.origin_date).days <= horizon
            for day in block.days
        )


ROLES = ColumnRoles()
COLUMNS = [ROLES.identifier, *ROLES.known_future, *ROLES.past_only, *ROLES.static]


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"static": ("colour",)}, "missing columns"),
        ({"static": ("series_id",)}, "has another role"),
        ({"static": ("price",)}, "two roles"),
        ({"past_only": ()}, "must be past-only"),
        ({"known_future": ("price",)}, "must be known in the future"),
        ({"objective": "squared_error"}, "quantiles need"),
    ],
)
def test_rejects_invalid_column_roles(change, complaint):
    with pytest.raises(RoleError, match=complaint):
        replace(ROLES, **change).check_declaration(COLUMNS, DEFAULTS.quantiles)


def test_rejects_static_column_that_varies_within_series(spark, odd_dir):
    covariates_df = datasets.covariate_columns(Workspace(spark, odd_dir, DEFAULTS).fact)
    ROLES.check_static(covariates_df)
    with pytest.raises(RoleError, match="varies within"):
        ROLES.check_static(
            covariates_df.withColumn(
                "brand", F.when(F.col("is_weekend") == 0, F.col("brand"))
            )
        )
