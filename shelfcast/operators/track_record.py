"""Blend and calibrate each forecast run using the errors of earlier runs.

Each run uses only the sales loaded by its run date, so backtests are point-in-time correct and reproduce
what would have been published. The ``fact`` input must include ``loaded_at``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.values import clamp, or_zero
from shelfcast.operators.feeds import RUN_SERIES_DAY_KEY, level_name
from shelfcast.operators.relational import alias_columns, with_running_totals
from shelfcast.operators.scoring import pair_with_actuals
from shelfcast.settings import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.sources.scratch import materialize

# Each run uses the sales that became available within this many days, ending on its run date.
LOOKBACK_DAYS = 56
# Number of scored pairs at which a series' own estimate and the pooled estimate get equal weight.
POOLED_PRIOR_PAIRS = 7
# Units are integers, so even a zero-width interval covers half a unit on each side.
MIN_HALF_WIDTH = 0.5
# Assumed correlation between daily errors within a week, since they share any error in the series' level.
DAY_CORRELATION = 0.2
# Weight of the normal prior on weekly errors, as an equivalent number of observed weeks.
ASSUMED_WEEKS = 30
# Weekly errors are rounded to 0.01 and clipped at this many standard deviations to bound their histogram's size.
_MAX_SCALED_ERROR = 100


def _available_date() -> Column:
    """Return the first date on which a sales row is available to a run."""
    return F.greatest(F.date_add("sale_date", 1), F.to_date("loaded_at")).alias(
        "known_on"
    )


def _join_actuals(forecasts: DataFrame, fact: DataFrame) -> DataFrame:
    """Join forecasts to non-null actuals, adding the availability date as ``known_on``."""
    return pair_with_actuals(
        forecasts, fact.filter(F.col("units_sold").isNotNull()), _available_date()
    )


def _expand_to_run_dates(totals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Replicate each row of totals for every ``run_date`` whose lookback window contains its ``known_on`` date."""
    lookback_dates = F.sequence(F.date_sub("run_date", LOOKBACK_DAYS - 1), "run_date")
    # Safe to broadcast: there is at most one run per day, so the date range bounds the table size.
    run_calendar = (
        forecasts.select("run_date")
        .distinct()
        .withColumn("known_on", F.explode(lookback_dates))
    )
    return totals.join(F.broadcast(run_calendar), "known_on")


def _tft_weight(arima_error: Column, tft_error: Column) -> Column:
    """Compute the TFT weight by inverse squared error (Bates and Granger, 1969), or 0.5 if both errors are zero."""
    arima_squared = arima_error * arima_error
    tft_squared = tft_error * tft_error
    return F.coalesce(
        F.try_divide(arima_squared, arima_squared + tft_squared), F.lit(0.5)
    )


def blend(
    forecasts: DataFrame, fact: DataFrame, initial_weight: float = 0.5
) -> DataFrame:
    """Add ``tft_weight`` and the blended ``predicted`` to rows with ``arima`` and ``tft`` forecasts.

    ``forecasts`` has one row per run, series and day. The weight is based on each model's absolute error over
    the series' recent days that both models forecast, and shrinks toward the pooled weight when those are few.
    ``initial_weight`` is used until any series has an error history.
    """
    error_exprs = alias_columns(
        n=metrics.count(),
        **{f"{name}_error": metrics.total_abs_error(name) for name in ("arima", "tft")},
    )
    daily_errors = (
        _join_actuals(forecasts.dropna(subset=["arima", "tft"]), fact)
        .groupBy(*SERIES_KEY, "known_on")
        .agg(*error_exprs)
    )
    arima_error = F.sum("arima_error")
    tft_error = F.sum("tft_error")
    sum_exprs = alias_columns(
        n=F.sum("n"), arima_error=arima_error, tft_error=tft_error
    )
    series_errors = materialize(
        _expand_to_run_dates(daily_errors, forecasts)
        .groupBy("run_date", *SERIES_KEY)
        .agg(*sum_exprs)
    )
    pooled_weights = series_errors.groupBy("run_date").agg(
        _tft_weight(arima_error, tft_error).alias("pooled")
    )

    n = or_zero(F.col("n"))
    series_weight = _tft_weight(F.col("arima_error"), F.col("tft_error"))
    smoothed_weight = (
        n * series_weight
        + POOLED_PRIOR_PAIRS * F.coalesce("pooled", F.lit(initial_weight))
    ) / (n + POOLED_PRIOR_PAIRS)
    weight = (
        F.when(F.isnull("tft"), 0.0)
        .when(F.isnull("arima"), 1.0)
        .otherwise(smoothed_weight)
    )
    predicted = weight * or_zero(F.col("tft")) + (1 - weight) * or_zero(F.col("arima"))
    return (
        forecasts.join(series_errors, ["run_date", *SERIES_KEY], "left")
        .join(F.broadcast(pooled_weights), "run_date", "left")
        .select(
            *RUN_SERIES_DAY_KEY,
            "arima",
            "tft",
            *alias_columns(tft_weight=weight, predicted=predicted),
        )
    )


def calibrate(
    intervals: DataFrame, fact: DataFrame, levels: Mapping[str, float]
) -> DataFrame:
    """Scale each run's prediction intervals around their midpoint to reach the model's nominal coverage.

    ``levels`` maps ``model_name`` to nominal coverage. This is split conformal prediction (Lei et al.,
    2018): ``stretch`` is the smallest scale factor, in steps of 0.01, at which the model's intervals would have
    covered ``level * (n + 1)`` of its n recent actuals. If n is too small, it is null and the bounds are
    unchanged. Binning to 0.01 lets tasks pre-aggregate the counts before any shuffle or sort.
    """
    run_key = ["model_name", "run_date"]
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    scale_factor = F.col("stretch")
    midpoint = lower / 2 + upper / 2
    half_width = F.greatest(upper / 2 - lower / 2, F.lit(MIN_HALF_WIDTH))
    required_scale = (
        F.ceil(100 * F.abs(F.col("actual") - midpoint) / half_width) / 100
    ).alias("stretch")
    daily_counts = (
        _join_actuals(intervals, fact)
        .groupBy("model_name", "known_on", required_scale)
        .agg(metrics.count().alias("n"))
    )
    histogram = (
        _expand_to_run_dates(daily_counts, intervals)
        .groupBy(*run_key, "stretch")
        .agg(F.sum("n").alias("n"))
    )
    level = F.map_from_arrays(F.lit(list(levels)), F.lit(list(levels.values())))[
        F.col("model_name")
    ]
    scale_factors = (
        with_running_totals(histogram, run_key, ["stretch"], ["n"])
        .filter(F.col("running_n") >= level * (F.col("total_n") + 1))
        .groupBy(*run_key)
        .agg(F.min(scale_factor).alias("stretch"))
    )
    bounds = alias_columns(
        lower_bound=F.coalesce(midpoint - scale_factor * half_width, lower),
        upper_bound=F.coalesce(midpoint + scale_factor * half_width, upper),
    )
    # Safe to broadcast: one row per model and run.
    return intervals.join(F.broadcast(scale_factors), run_key, "left").select(
        "model_name", *RUN_SERIES_DAY_KEY, scale_factor, *bounds
    )


def weekly_quantiles(
    daily: DataFrame, fact: DataFrame, levels: Sequence[float]
) -> DataFrame:
    """Convert each run's sorted daily quantiles into quantiles of weekly totals, with one column per level.

    A week's centre is the sum of its daily medians. Its standard deviation combines the daily ones implied by
    the outermost quantiles. Each quantile's z-score comes from past weekly errors, shrunk toward a normal prior.
    """
    normal_z_scores = [NormalDist().inv_cdf(level) for level in levels]
    daily_quantiles = F.col("predicted_units_sold.quantile_predictions")
    week_key = ["run_date", *SERIES_KEY, "week_start"]
    width = F.greatest(
        F.element_at(daily_quantiles, -1) - daily_quantiles[0],
        F.lit(2 * MIN_HALF_WIDTH),
    )
    stddev = width / (normal_z_scores[-1] - normal_z_scores[0] or 1)
    variance = (1 - DAY_CORRELATION) * F.sum(stddev**2) + DAY_CORRELATION * F.sum(
        stddev
    ) ** 2
    daily_forecasts = daily.withColumn(
        "week_start", F.date_sub("sale_date", F.datediff("sale_date", "run_date") % 7)
    )
    weekly_exprs = alias_columns(
        n_days=F.count("*"),
        centre=F.sum("predicted_units_sold.value"),
        deviation=F.sqrt(variance),
    )
    weekly_forecasts = materialize(
        daily_forecasts.groupBy(*week_key).agg(*weekly_exprs)
    )

    # A late-arriving duplicate changes a day's mean, so each run averages only the rows available on its run date.
    grouped_sales = fact.filter(F.col("units_sold").isNotNull()).groupBy(
        *SERIES_DAY_KEY, _available_date()
    )
    available_sales = _expand_to_run_dates(
        grouped_sales.agg(*alias_columns(units=F.sum("units_sold"), n=F.count("*"))),
        weekly_forecasts,
    )
    actual = (F.sum("units") / F.sum("n")).alias("actual")
    actuals = available_sales.groupBy(
        F.col("run_date").alias("learner"), *SERIES_DAY_KEY
    ).agg(actual)
    grouped_pairs = daily_forecasts.join(actuals, list(SERIES_DAY_KEY)).groupBy(
        "learner", *week_key
    )
    complete_weeks = grouped_pairs.agg(
        *alias_columns(n_days=F.count("*"), actual=F.sum("actual"))
    ).join(weekly_forecasts, [*week_key, "n_days"])
    scaled_error = F.round(
        clamp(
            (F.col("actual") - F.col("centre")) / F.col("deviation"),
            -_MAX_SCALED_ERROR,
            _MAX_SCALED_ERROR,
        ),
        2,
    )
    error_exprs = alias_columns(
        n=F.count("*"), errors=F.percentile(scaled_error, list(levels))
    )
    error_quantiles = complete_weeks.groupBy(F.col("learner").alias("run_date")).agg(
        *error_exprs
    )

    def estimate_quantile(index: int) -> Column:
        weighted_empirical_z = or_zero(F.col("n") * F.col("errors")[index])
        z_score = (weighted_empirical_z + ASSUMED_WEEKS * normal_z_scores[index]) / (
            or_zero(F.col("n")) + ASSUMED_WEEKS
        )
        return F.greatest(F.col("centre") + z_score * F.col("deviation"), F.lit(0.0))

    # Safe to broadcast: one row per run.
    quantile_cols = (
        estimate_quantile(index).alias(level_name(level))
        for index, level in enumerate(levels)
    )
    return weekly_forecasts.join(
        F.broadcast(error_quantiles), "run_date", "left"
    ).select(*week_key, "n_days", *quantile_cols)
