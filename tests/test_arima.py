from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.models.arima import forecasting, orders, regressors, training
from shelfcast.settings import DEFAULTS, SERIES_KEY, ArimaOptions, Period
from shelfcast.sources.scratch import materialize
from tests.building import make_daily_series, make_df

PLAIN_ARIMA_OPTIONS = ArimaOptions(
    us_holidays=False, clean_spikes=False, adjust_steps=False, seasons=False
)


def simulate_arma(n, ar=0.0, ma=0.0, seed=0):
    shocks = np.random.default_rng(seed).normal(size=n + 1)
    values = np.zeros(n + 1)
    for t in range(1, n + 1):
        values[t] = ar * values[t - 1] + shocks[t] + ma * shocks[t - 1]
    return values[1:]


def compute_one_step_errors(values, ar, ma):
    errors = []
    for t, value in enumerate(values):
        predicted = sum(a * v for a, v in zip(ar, values[:t][::-1])) + sum(
            m * e for m, e in zip(ma, errors[::-1])
        )
        errors.append(value - predicted)
    return errors


def collect_sku_forecasts(forecasts_df, sku):
    return (
        forecasts_df.where(F.col("sku_id") == sku)
        .orderBy("sale_date")
        .toArrow()
        .to_pandas()
    )


@pytest.mark.parametrize(
    "order, ar, ma", [((1, 0), 0.7, 0.0), ((0, 1), 0.0, -0.8), ((1, 1), 0.6, 0.4)]
)
def test_recovers_known_coefficients(order, ar, ma):
    coefficients, _ = orders.fit_candidates(simulate_arma(1827, ar, ma), 5)
    actual = coefficients[orders.candidate_orders(5).index(order)]
    np.testing.assert_allclose(actual, [ar, 0, 0, 0, 0, ma, 0, 0, 0, 0], atol=0.05)


@pytest.mark.parametrize("n", [26, 127, 128, 400])
def test_residuals_match_reference_recursion_near_unit_root(n):
    values = simulate_arma(n, ma=-1.0)
    for coefficients, errors in zip(*orders.fit_candidates(values, 5)):
        np.testing.assert_allclose(
            errors,
            compute_one_step_errors(values, *np.split(coefficients, 2)),
            atol=1e-5,
        )


def test_search_selects_differencing_order_and_drift():
    shocks = simulate_arma(900)
    models = [
        orders.search(values, 5)
        for values in (shocks, shocks.cumsum(), (shocks + 0.5).cumsum())
    ]
    assert [(model["d"], model["has_drift"]) for model in models] == [
        (0, False),
        (1, False),
        (1, True),
    ]
    assert orders.search(shocks.cumsum().cumsum(), 5)["d"] == 2


def test_detects_drift_for_weak_trend_but_rarely_for_random_walk():
    trend_models = [
        orders.search(0.005 * np.arange(900) + simulate_arma(900, seed=seed), 5)
        for seed in range(20)
    ]
    random_walk_models = [
        orders.search(
            simulate_arma(900, seed=99 - seed).cumsum() / 10
            + simulate_arma(900, seed=seed),
            5,
        )
        for seed in range(20)
    ]
    assert sum(model["has_drift"] for model in trend_models) >= 15
    assert sum(model["has_drift"] for model in random_walk_models) <= 3


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-3, 3) | st.integers(-(2**62), 2**62),
        min_size=training.MIN_DAYS,
        max_size=60,
    )
)
def test_search_returns_finite_invertible_model_or_none(values):
    model = orders.search(np.array(values, dtype=float), 5)
    if model:
        assert all(np.isfinite(value).all() for value in model.values())
        assert np.abs(np.roots([1, *model["ma"]])).max(initial=0) < 1


def test_forecasts_and_variances_match_standard_arima_formulas(spark):
    models_df = materialize(
        training.fit(
            make_daily_series(spark, K=(simulate_arma(600, 0.5, 0.4) + 0.5).cumsum()),
            options=PLAIN_ARIMA_OPTIONS,
        )
    )
    model = models_df.first()
    actual = collect_sku_forecasts(forecasting.forecast(models_df, 28), "K")
    values = list(model.last_values)
    errors = list(model.last_errors)
    psi_weights = [1.0]
    for step in range(28):
        values.insert(
            0,
            model.intercept
            + np.dot(model.ar, values[: len(model.ar)])
            + np.dot(model.ma, errors),
        )
        errors = [0.0, *errors][: model.q]
        psi_weights.insert(
            0,
            sum(a * w for a, w in zip(model.ar, psi_weights))
            + (model.ma + [0] * 28)[step],
        )
    assert model.has_drift
    np.testing.assert_allclose(actual.forecast_value, values[27::-1])
    np.testing.assert_allclose(
        actual.model_variance, model.variance * np.cumsum(np.square(psi_weights[:0:-1]))
    )


def test_forecast_accounts_for_weekday_holiday_level_shift_and_spike(spark):
    def true_demand(day):
        return 60 + 3 * day.weekday() - 30 * ((day.month, day.day) == (1, 1))

    days = DEFAULTS.training.dates()
    values = np.array(
        [true_demand(day) - 50 * (day < date(2024, 9, 1)) for day in days]
    ) + simulate_arma(len(days))
    values[-2] += 500
    actual = collect_sku_forecasts(
        forecasting.forecast(
            materialize(training.fit(make_daily_series(spark, K=values))), 28
        ),
        "K",
    )
    np.testing.assert_allclose(
        actual.forecast_value[1:],
        [true_demand(day) for day in actual.sale_date[1:]],
        atol=2,
    )
    assert actual.holiday_effect[0] == pytest.approx(-25, abs=2)


def test_degenerate_series_fall_back_to_mean(spark):
    daily_df = make_daily_series(
        spark,
        constant=[4] * 90,
        zero=[0] * 90,
        pair=[2, 6],
        single=[4],
        ramp=[-3, *[None] * 5, 11],
    )
    forecasts = forecasting.forecast(materialize(training.fit(daily_df)), 28).collect()
    assert len(forecasts) == 5 * 28 and {row.status for row in forecasts} == {
        "fallback"
    }
    assert all(
        row.forecast_value == pytest.approx(0 if row.sku_id == "zero" else 4)
        for row in forecasts
    )


def test_state_update_changes_forecast_but_not_coefficients(spark):
    history = 20 + simulate_arma(900, ar=0.8, seed=3)
    daily_df = make_daily_series(spark, expected=history, high=history, silent=history)
    models_df = materialize(training.fit(daily_df, options=PLAIN_ARIMA_OPTIONS))
    baseline = collect_sku_forecasts(
        forecasting.forecast(models_df, 10), "expected"
    ).forecast_value
    new_sales_df = make_daily_series(
        spark,
        date(2025, 1, 3),
        expected=[baseline[0], None, baseline[2]],
        high=[baseline[2] + 2],
    )
    updated_models_df = forecasting.update_model_state(models_df, new_sales_df)
    forecasts_df = forecasting.forecast(updated_models_df, date(2025, 1, 10))
    assert updated_models_df.select(
        "ar", "ma", "intercept"
    ).distinct().collect() == models_df.select("ar", "ma", "intercept").take(1)
    np.testing.assert_allclose(
        collect_sku_forecasts(forecasts_df, "silent").forecast_value, baseline
    )
    np.testing.assert_allclose(
        collect_sku_forecasts(forecasts_df, "expected").forecast_value, baseline[3:]
    )
    assert collect_sku_forecasts(forecasts_df, "high").forecast_value[0] - baseline[
        3
    ] == pytest.approx(1.6, abs=0.2)


def test_event_effect_applies_only_to_matching_region(spark):
    events = [
        ("Fair", "North", date(year, 1, 8), date(year, 1, 12))
        for year in range(2022, 2026)
    ]
    calendar_df = make_df(spark, "holiday_name region first_date last_date", events)
    days = Period.ending(DEFAULTS.cutoff, 1200).dates()
    values = simulate_arma(1200) + [
        20 + 15 * (day.month == 1 and 8 <= day.day <= 12) for day in days
    ]
    daily_df = make_daily_series(spark, North=values, South=values).withColumn(
        "region", F.col("sku_id")
    )
    models_df = materialize(
        training.fit(daily_df, (*SERIES_KEY, "region"), calendar=calendar_df)
    )
    forecasts_df = forecasting.forecast(models_df, 28, calendar_df)
    np.testing.assert_allclose(
        collect_sku_forecasts(forecasts_df, "North").event_effect,
        np.repeat([0, 14, 0], [7, 5, 16]),
        atol=1,
    )
    assert not collect_sku_forecasts(forecasts_df, "South").event_effect.any()


def test_regressor_forecast_includes_promotion_and_weather_effects(spark):
    rng, rows = np.random.default_rng(4), []
    for i, day in enumerate(
        Period(DEFAULTS.cutoff - timedelta(600), DEFAULTS.holdout.last).dates()
    ):
        promo = int(i % 20 < 4)
        temperature = rng.uniform(20, 80)
        true_demand = 10 + 25 * promo + 0.2 * temperature
        rows.append(
            (
                "S",
                "K",
                day,
                true_demand + rng.normal(),
                true_demand,
                promo,
                2.0,
                temperature,
                False,
            )
        )
    fact_df = make_df(
        spark,
        "store_id sku_id sale_date units_sold truth promo_flag price weather_temp_f is_holiday",
        rows,
    )
    models_df = materialize(regressors.fit(fact_df.where(DEFAULTS.training.contains())))
    future_df = fact_df.where(DEFAULTS.holdout.contains()).drop("units_sold")
    actual = collect_sku_forecasts(
        regressors.forecast(models_df, future_df, DEFAULTS.holdout.last, 0.95), "K"
    )
    np.testing.assert_allclose(
        actual.forecast_value, collect_sku_forecasts(future_df, "K").truth, atol=1.5
    )


def test_selected_model_does_not_retain_residuals_of_other_candidates():
    values = simulate_arma(500, ma=0.6)
    model = orders.search(values, 5)
    base_arrays = [
        value if value.base is None else value.base
        for value in model.values()
        if isinstance(value, np.ndarray)
    ]
    assert max(array.nbytes for array in base_arrays) <= values.nbytes


def test_computes_roots_only_for_potentially_unstable_polynomials(monkeypatch):
    eigvals_calls = []
    original_eigvals = np.linalg.eigvals
    monkeypatch.setattr(
        np.linalg,
        "eigvals",
        lambda matrices: eigvals_calls.append(matrices) or original_eigvals(matrices),
    )
    shrunk = orders._shrink_to_unit_circle(
        np.array([[0.5, 0.2, 0.3, 0.0], [1.2, -0.5, 2.0, 0.0]])
    )
    np.testing.assert_allclose(
        shrunk, [[0.5, 0.2, 0.3, 0.0], [1.2, -0.5, orders.MAX_ROOT, 0.0]]
    )
    assert np.concatenate(eigvals_calls).reshape(-1, 2, 2)[:, 0].tolist() == [
        [1.2, -0.5],
        [-2.0, 0.0],
    ]
