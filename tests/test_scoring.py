from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import comparison, scoring
from shelfcast.operators.bootstrap import bootstrap_ratio_interval
from shelfcast.plans.accuracy import series_drilldown
from shelfcast.settings import DEFAULTS, SERIES_DAY_KEY
from tests.building import make_df, collect_sorted_tuples

HOLDOUT = DEFAULTS.holdout


@pytest.fixture
def fact(spark):
    rows = [
        ("S1", "K1", date(2025, 1, 1), "Apparel", 10, 12.0, 11.0),
        ("S1", "K1", date(2025, 1, 2), "Apparel", 0, 5.0, 1.0),
        ("S1", "K1", date(2025, 1, 28), "Apparel", 30, 24.0, 28.0),
        ("S1", "K2", date(2025, 1, 1), "Electronics", 4, -1.0, 5.0),
        ("S1", "K2", date(2025, 1, 2), "Electronics", 6, 8.0, None),
        ("S2", "K2", date(2025, 1, 1), "Electronics", 10, 11.0, None),
        ("S2", "K3", date(2024, 6, 2), "Snacks", 5, 9.0, None),
    ]
    return make_df(
        spark, "store_id sku_id sale_date category units_sold arima tft", rows
    )


def select_point_forecasts(fact, model_col):
    return fact.select(*SERIES_DAY_KEY, F.col(model_col).alias("predicted")).dropna()


def test_wape_matches_hand_computed_values(fact):
    assert scoring.wape_by_category(
        select_point_forecasts(fact, "arima"), fact, HOLDOUT
    ).collect() == [
        ("Apparel", 1, 2, 40, 20.0),
        ("OVERALL", 3, 5, 60, 26.67),
        ("Electronics", 2, 3, 20, 40.0),
    ]


def test_wape_can_include_zero_sales_days(fact):
    report = scoring.wape_by_category(
        select_point_forecasts(fact, "arima"), fact, HOLDOUT, include_zero=True
    )
    assert report.first() == ("Apparel", 1, 3, 40, 32.5)


def test_model_comparison_matches_hand_computed_values(fact):
    assert comparison.compare_models(
        select_point_forecasts(fact, "arima"),
        select_point_forecasts(fact, "tft"),
        fact,
        HOLDOUT,
    ).collect() == [
        ("ARIMA", "Apparel", 2, 8, 40, 20.0),
        ("TFT", "Apparel", 2, 3, 40, 7.5),
        ("ARIMA", "Electronics", 2, 7, 10, 70.0),
        ("TFT", "Electronics", 1, 1, 4, 25.0),
        ("ARIMA", "OVERALL", 4, 15, 50, 30.0),
        ("TFT", "OVERALL", 3, 4, 44, 9.09),
    ]


def test_many_to_many_duplicates_are_counted_without_join_explosion(fact):
    duplicates = fact.filter("units_sold = 30").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(1_000_000)))
    )
    report = scoring.wape_by_category(
        select_point_forecasts(duplicates, "arima"), duplicates, HOLDOUT
    )
    assert report.first() == ("Apparel", 1, 10**12, 30 * 10**12, 20.0)


def test_leaderboard_accepts_arbitrary_models_and_ranks_ties_equally(fact):
    models = {
        "a.1": "arima",
        "same": "arima",
        "sharp one": "tft",
        "perfect": "units_sold",
    }
    leaderboard = comparison.build_leaderboard(
        {name: select_point_forecasts(fact, column) for name, column in models.items()},
        fact,
        HOLDOUT,
    )
    overall = leaderboard.filter("category = 'OVERALL'").select(
        "model_name", "n", "place"
    )
    assert collect_sorted_tuples(overall) == [
        ("a.1", 3, 3),
        ("perfect", 3, 1),
        ("same", 3, 3),
        ("sharp one", 3, 2),
    ]


def test_drilldown_filters_to_single_series(spark, odd_dir):
    all_series = series_drilldown(spark, odd_dir)
    store, sku = min(collect_sorted_tuples(all_series.select("store_id", "sku_id")))
    expected = all_series.filter(
        (F.col("store_id") == store) & (F.col("sku_id") == sku)
    )
    assert collect_sorted_tuples(
        series_drilldown(spark, odd_dir, store_id=store, sku_id=sku)
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("n_units", [10, 12, 4000, 5000])
def test_bootstrap_matches_full_resampling_and_is_deterministic(spark, n_units):
    rng = np.random.default_rng(1)
    volume = rng.integers(1, 200, n_units)
    error_delta = (volume * rng.normal(-3, 8, n_units)).astype(int)
    rows = [
        ("g", key, *map(int, unit)) for key, unit in enumerate(zip(error_delta, volume))
    ]
    units_df = make_df(spark, "g key numerator denominator", rows)
    result = bootstrap_ratio_interval(units_df, "g", ["key"], 0.95).first()
    sample_idx = rng.integers(n_units, size=(4000, n_units))
    bounds = np.percentile(
        error_delta[sample_idx].sum(1) / volume[sample_idx].sum(1), [2.5, 97.5]
    )
    np.testing.assert_allclose(
        [result.low, result.high], bounds, atol=0.1 * np.ptp(bounds)
    )
    assert (
        bootstrap_ratio_interval(units_df.repartition(3), "g", ["key"], 0.95).first()
        == result
    )


def test_wape_delta_interval_matches_series_level_bootstrap(spark):
    rng = np.random.default_rng(2)
    actual = rng.integers(5, 50, 500)
    baseline = actual + rng.normal(0, 2, 500)
    worse = actual + rng.normal(0, 4, 500)
    rows = [
        ("S", str(i), HOLDOUT.first, int(a), b, w)
        for i, (a, b, w) in enumerate(zip(actual, baseline, worse))
    ]
    df = make_df(spark, "store_id sku_id sale_date units_sold base worse", rows)
    result = comparison.compare_to_baseline(
        df.drop("units_sold"), "base", df, HOLDOUT, 0.95
    ).collect()[1]
    sample_idx = rng.integers(500, size=(5000, 500))
    deltas = (
        100
        * (abs(worse - actual) - abs(baseline - actual))[sample_idx].sum(1)
        / actual[sample_idx].sum(1)
    )
    np.testing.assert_allclose(
        [result.delta_low, result.delta_high],
        np.percentile(deltas, [2.5, 97.5]),
        atol=0.1,
    )
