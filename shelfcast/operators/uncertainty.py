"""Evaluate quantile forecasts and prediction intervals, and simulate the resulting inventory outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.operators import feeds
from shelfcast.operators.relational import alias_columns
from shelfcast.operators.scoring import pair_with_actuals, filter_scorable_actuals
from shelfcast.settings import Period


def _pair_within_horizon(
    forecasts: DataFrame, fact: DataFrame, horizon: int
) -> DataFrame:
    return pair_with_actuals(
        feeds.filter_within_horizon(forecasts, horizon),
        fact.filter(F.col("units_sold").isNotNull()),
    )


def quantile_loss(quantiles: DataFrame, fact: DataFrame, horizon: int) -> DataFrame:
    """Compute pinball loss per run and level. A calibrated quantile at level q has a share q of actuals at or below it."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    agg_exprs = alias_columns(
        n=metrics.count(),
        pinball_loss=metrics.mean(
            metrics.pinball(actual, predicted, F.col("quantile_level"))
        ),
        share_at_or_below=metrics.count(actual <= predicted) / metrics.count(),
    )
    return (
        _pair_within_horizon(quantiles, fact, horizon)
        .groupBy("run_date", "quantile_level")
        .agg(*agg_exprs)
    )


def interval_coverage(intervals: DataFrame, fact: DataFrame, horizon: int) -> DataFrame:
    """Compute the empirical coverage and mean width of prediction intervals per model and run."""
    actual = F.col("actual")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    agg_exprs = alias_columns(
        n=metrics.count(),
        n_below=metrics.count(actual < lower),
        n_above=metrics.count(actual > upper),
        coverage=metrics.count(actual.between(lower, upper)) / metrics.count(),
        mean_width=metrics.mean(upper - lower),
    )
    return (
        _pair_within_horizon(intervals, fact, horizon)
        .groupBy("model_name", "run_date")
        .agg(*agg_exprs)
    )


def stock_outcome(quantiles: DataFrame, fact: DataFrame, holdout: Period) -> DataFrame:
    """Compute the shortage and surplus from stocking each day to a quantile, in whole units, with no carry-over."""
    excess = F.greatest(F.ceil("predicted"), F.lit(0)) - F.col("actual")
    short_units = metrics.total(F.greatest(-excess, F.lit(0)))
    pairs = pair_with_actuals(
        quantiles, filter_scorable_actuals(fact, holdout, include_zero=True), "category"
    )
    return pairs.groupBy("category", "quantile_level").agg(
        *alias_columns(
            n=metrics.count(),
            demand_units=metrics.total_actual(),
            short_units=short_units,
            surplus_units=metrics.total(F.greatest(excess, F.lit(0))),
            fill_rate=1 - F.try_divide(short_units, metrics.total_actual()),
        )
    )
