"""Tests for blending, calibration, bias and cold starts, using synthetic rows with hand-computed results."""

from datetime import date, datetime, time, timedelta

import pytest
from shelfcast.operators import scoring, track_record
from shelfcast.settings import DEFAULTS, Period
from tests.building import make_df

FIRST_RUN = date(2024, 12, 11)
SECOND_RUN = date(2025, 1, 1)
DATES_BETWEEN_RUNS = Period(FIRST_RUN, SECOND_RUN - timedelta(1)).dates()
LOADED_COLUMNS = "store_id sku_id sale_date units_sold loaded_at"
FACT_COLUMNS = "store_id sku_id category sale_date units_sold promo_flag"


def make_loaded_row(sku, day, units, delay=1):
    return "S", sku, day, units, datetime.combine(day + timedelta(delay), time(2))


def make_leakage_rows(sku):
    """Return sales that must not leak into the second run: loaded after it, or dated on its run date."""
    return [
        make_loaded_row(sku, FIRST_RUN, 900, delay=len(DATES_BETWEEN_RUNS) + 1),
        make_loaded_row(sku, SECOND_RUN, 900, delay=0),
    ] * 50


def test_blend_weights_models_by_past_accuracy_per_series(spark):
    forecasts = [
        (FIRST_RUN, "S", sku, day, 10.0, 20.0)
        for sku in ("low", "high")
        for day in DATES_BETWEEN_RUNS
    ]
    forecasts += [
        (SECOND_RUN, "S", sku, SECOND_RUN, 10.0, 20.0) for sku in ("low", "high", "new")
    ]
    forecasts += [(SECOND_RUN, "S", "lone", SECOND_RUN, None, 20.0)]
    sales = [
        make_loaded_row(sku, day, units)
        for sku, units in (("low", 10), ("high", 20))
        for day in DATES_BETWEEN_RUNS
    ]
    blended = track_record.blend(
        make_df(spark, "run_date store_id sku_id sale_date arima tft", forecasts),
        make_df(
            spark,
            LOADED_COLUMNS,
            [
                *sales,
                *make_leakage_rows("low"),
                make_loaded_row("low", FIRST_RUN, None),
            ],
        ),
    ).collect()
    assert {row.predicted for row in blended if row.run_date == FIRST_RUN} == {15.0}
    second_run_by_sku = {
        row.sku_id: row.predicted for row in blended if row.run_date == SECOND_RUN
    }
    assert second_run_by_sku == {"low": 11.25, "high": 18.75, "new": 15.0, "lone": 20.0}


def test_calibration_rescales_intervals_only_with_enough_observations(spark):
    half_widths = {"narrow": 1.0, "wide": 100.0, "strict": 1.0}
    levels = {"narrow": 0.8, "wide": 0.8, "strict": 0.99}
    run_days = [
        *((FIRST_RUN, day) for day in DATES_BETWEEN_RUNS),
        (SECOND_RUN, SECOND_RUN),
    ]
    rows = [
        (name, run, "S", "K", day, 50 - half, 50 + half)
        for name, half in half_widths.items()
        for run, day in run_days
    ]
    sales = [
        make_loaded_row("K", day, 50 + error)
        for error, day in enumerate(DATES_BETWEEN_RUNS, 1)
    ]
    calibrated = track_record.calibrate(
        make_df(
            spark,
            "model_name run_date store_id sku_id sale_date lower_bound upper_bound",
            rows,
        ),
        make_df(spark, LOADED_COLUMNS, sales + make_leakage_rows("K")),
        levels,
    ).collect()
    assert {row.stretch for row in calibrated if row.run_date == FIRST_RUN} == {None}
    # At level 0.8 the interval must cover the 18 smallest of 21 errors; level 0.99 would need 99 observations.
    second_run_by_model = {
        row.model_name: row[-3:] for row in calibrated if row.run_date == SECOND_RUN
    }
    assert second_run_by_model == {
        "narrow": (18.0, 32.0, 68.0),
        "wide": (0.18, 32.0, 68.0),
        "strict": (None, 49.0, 51.0),
    }


def test_bias_flags_systematic_errors_but_not_noise_or_outliers(spark):
    units_by_sku = {
        "slower": [8] * 28,
        "faster": [12] * 28,
        "noisy": [5, 15] * 14,
        "spike": [10] * 27 + [900],
    }
    days = DEFAULTS.holdout.dates()
    sales = [
        make_loaded_row(sku, day, units)
        for sku, values in units_by_sku.items()
        for day, units in zip(days, values)
    ]
    forecast_rows = [
        ("ARIMA", "S", sku, day, 10.2) for sku in units_by_sku for day in days
    ]
    forecasts = make_df(
        spark, "model_name store_id sku_id sale_date predicted", forecast_rows
    )
    result = {
        row.sku_id: row.bias
        for row in scoring.series_bias(
            forecasts, make_df(spark, LOADED_COLUMNS, sales)
        ).collect()
    }
    assert result == {
        "slower": "over",
        "faster": "under",
        "noisy": "none",
        "spike": "none",
    }
