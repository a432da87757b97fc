"""Forecast from model rows using column expressions, without shuffles, Python UDFs or training data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import us_holiday
from shelfcast.functions.values import array_sum, clamp, or_zero
from shelfcast.models.arima.training import event_effect, with_special_days
from shelfcast.operators.decomposition import weekly_season, yearly_season
from shelfcast.operators.relational import alias_columns
from shelfcast.settings import SERIES_KEY

# Clip each new observation's error to this many standard deviations, since spikes were also cleaned in training.
MAX_ERROR_SIGMAS = 3.0


def _dot(weights: str, values: Column) -> Column:
    return array_sum(
        F.transform(weights, lambda weight, lag: weight * or_zero(F.get(values, lag)))
    )


def _run_recursion(
    values: Column, errors: Column, intercept: Column, observations: Column
) -> Column:
    """Run the ARIMA recursion over consecutive days and return its ``values`` and ``errors``, newest first.

    A null observation is replaced by its expected value, so passing nulls produces a forecast.
    """
    max_error = MAX_ERROR_SIGMAS * F.sqrt("variance")

    def advance_state(state: Column, observed: Column) -> Column:
        expected = intercept + _dot("ar", state["values"]) + _dot("ma", state["errors"])
        error = F.when(observed.isNull(), 0.0).otherwise(
            clamp(observed - expected, -max_error, max_error)
        )
        latest = {"values": expected + error, "errors": error}
        return F.struct(
            *(
                F.array_prepend(state[name], value).alias(name)
                for name, value in latest.items()
            )
        )

    initial_state = F.struct(values, errors).cast(
        "struct<values: array<double>, errors: array<double>>"
    )
    return F.aggregate(observations, initial_state, advance_state)


def _run_from_last_state(observations: Column) -> Column:
    return _run_recursion(
        F.col("last_values"), F.col("last_errors"), F.col("intercept"), observations
    )


def _calendar_effects(day: Column) -> dict[str, Column]:
    holiday_effect = or_zero(F.try_element_at("holiday_effects", us_holiday(day)))
    return {
        "weekly": weekly_season(day),
        "yearly": yearly_season(day),
        "holiday_effect": holiday_effect,
    }


def update_model_state(
    models: DataFrame, daily: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Update each model's state with observations after its ``last_date``, without refitting coefficients.

    Late-arriving data for earlier days is ignored until the next training run.
    """
    new_sales = daily.groupBy(*keys).agg(
        *alias_columns(
            newest=F.max("sale_date"),
            news=F.map_from_entries(F.collect_list(F.struct("sale_date", "units"))),
        )
    )
    new_dates = F.when(
        F.col("newest") > F.col("last_date"),
        F.sequence(F.date_add("last_date", 1), "newest"),
    )
    observations = F.transform(
        new_dates,
        lambda day: F.try_element_at("news", day)
        - sum(_calendar_effects(day).values()),
    )
    state = _run_from_last_state(F.coalesce(observations, F.array()))
    updates = {
        "last_date": F.greatest("last_date", "newest"),
        "last_values": F.slice("state.values", 1, F.size("ar")),
        "last_errors": F.slice("state.errors", 1, F.size("ma")),
    }
    return (
        models.join(new_sales, list(keys), "left")
        .withColumn("state", state)
        .withColumns(updates)
        .select(*models.columns)
    )


def forecast(
    models: DataFrame, horizon: int | date | Column, calendar: DataFrame | None = None
) -> DataFrame:
    """Return one row per model and day after its ``last_date``. ``horizon`` is a day count or an inclusive end date.

    ``forecast_value`` is the sum of ``level``, ``weekly``, ``yearly``, ``holiday_effect`` and
    ``event_effect``. ``model_variance`` is its error variance on a day without a spike.
    """
    n_days = F.lit(horizon)
    if not isinstance(horizon, int):
        n_days = F.greatest(F.datediff(F.lit(horizon), "last_date"), F.lit(0))
    null_observations = F.array_repeat(F.lit(None).cast("double"), n_days)
    levels = _run_from_last_state(null_observations)["values"]
    # The impulse response gives the psi weights, which determine how forecast errors accumulate.
    impulse = F.array(F.lit(1.0))
    psi_weights = F.reverse(
        _run_recursion(impulse, impulse, F.lit(0.0), null_observations)["values"]
    )
    forecast_days = (
        models.withColumn("responses", psi_weights)
        .select(
            "*",
            F.posexplode(F.reverse(F.slice(levels, 1, n_days))).alias(
                "position", "level"
            ),
        )
        .withColumn("step", F.col("position") + 1)
        .withColumn("sale_date", F.date_add("last_date", "step"))
    )
    components = {
        **_calendar_effects(F.col("sale_date")),
        "event_effect": event_effect(F.col("events")),
    }
    variance_factor = array_sum(
        F.slice("responses", 1, "step"), lambda weight: weight * weight
    )
    return (
        with_special_days(forecast_days, calendar)
        .withColumns(
            {**components, "model_variance": F.col("variance") * variance_factor}
        )
        .withColumn("forecast_value", sum(map(F.col, components), F.col("level")))
        .drop("responses", "position")
    )


def intervals(level: float) -> dict[str, Column]:
    """Return Gaussian confidence and prediction interval columns for forecast rows.

    The confidence interval covers regular demand. The prediction interval also allows for the spikes
    and dips that were cleaned out of the training data but will happen again.
    """
    z = NormalDist().inv_cdf((1 + level) / 2)
    forecast_value = F.col("forecast_value")
    model_stddev = F.sqrt("model_variance")
    standard_error = F.sqrt(F.col("model_variance") + F.col("spike_variance"))
    return {
        "standard_error": standard_error,
        "confidence_level": F.lit(level),
        "prediction_interval_lower_bound": forecast_value - z * standard_error,
        "prediction_interval_upper_bound": forecast_value + z * standard_error,
        "confidence_interval_lower_bound": forecast_value - z * model_stddev,
        "confidence_interval_upper_bound": forecast_value + z * model_stddev,
    }


def build_forecast_table(
    models: DataFrame, horizon: int, levels: Sequence[float]
) -> DataFrame:
    """Return forecasts in the published schema: one row per series, day and confidence level."""
    intervals_by_level = F.array(
        *(F.struct(*alias_columns(**intervals(level))) for level in levels)
    )
    timestamp = F.col("sale_date").cast("timestamp_ntz").alias("forecast_timestamp")
    return forecast(models, horizon).select(
        *SERIES_KEY, timestamp, "forecast_value", F.inline(intervals_by_level)
    )
