"""Benchmarks of the library's forecasters, using identical training and evaluation rows for each.

The end-to-end benchmark leaves three questions open: whether the quantile model's advantage comes only from
its extra features, whether it holds outside the top-revenue categories, and whether it holds in other
months. Each job here answers one. All return the columns of ``operators.comparison.build_leaderboard``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.arima import forecasting, regressors
from shelfcast.models.arima import training as arima_training
from shelfcast.models.quantile import prediction
from shelfcast.models.quantile import training as quantile_training
from shelfcast.operators import comparison, datasets, feeds, selection
from shelfcast.operators.relational import union_all
from shelfcast.operators.series import aggregate_daily_by_series
from shelfcast.plans.accuracy import BASELINE, BASELINE_DAYS
from shelfcast.plans.workspace import Workspace
from shelfcast.session import run_concurrently
from shelfcast.settings import DEFAULTS, SERIES_KEY, Period, Settings
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class ForecasterInputs:
    """Inputs available to a forecaster: training set, prediction request with masked targets, and event calendar."""

    training_set: DataFrame
    request: DataFrame
    events: DataFrame
    settings: Settings


def _forecast_trailing_mean(contest: ForecasterInputs) -> DataFrame:
    lookback_period = Period.ending(contest.settings.cutoff, BASELINE_DAYS)
    return comparison.trailing_mean_forecast(
        contest.training_set, lookback_period, contest.settings.holdout
    )


def _forecast_arima(contest: ForecasterInputs) -> DataFrame:
    models = arima_training.fit(
        aggregate_daily_by_series(contest.training_set), options=contest.settings.arima
    )
    return feeds.extract_point_forecasts(
        forecasting.forecast(materialize(models), contest.settings.holdout.last)
    )


def _forecast_arima_with_events(contest: ForecasterInputs) -> DataFrame:
    models = arima_training.fit_with_events(
        contest.training_set, contest.events, contest.settings.arima
    )
    return feeds.extract_point_forecasts(
        forecasting.forecast(
            materialize(models), contest.settings.holdout.last, contest.events
        )
    )


def _forecast_arima_with_regressors(contest: ForecasterInputs) -> DataFrame:
    settings = contest.settings
    models = materialize(regressors.fit(contest.training_set, settings.arima))
    future_covariates = contest.request.filter(settings.holdout.contains())
    return feeds.extract_point_forecasts(
        regressors.forecast(
            models, future_covariates, settings.holdout.last, settings.confidence_level
        )
    )


def _forecast_quantile_model(contest: ForecasterInputs) -> DataFrame:
    model = quantile_training.fit(contest.training_set, contest.settings)
    return feeds.extract_point_forecasts(
        prediction.predict(contest.request, model, contest.settings)
    )


# Each forecaster trains on the given inputs and returns point forecasts for the holdout.
FORECASTERS: dict[str, Callable[[ForecasterInputs], DataFrame]] = {
    BASELINE: _forecast_trailing_mean,
    "ARIMA": _forecast_arima,
    "ARIMA_EVENTS": _forecast_arima_with_events,
    "ARIMA_REGRESSORS": _forecast_arima_with_regressors,
    "QUANTILE": _forecast_quantile_model,
}
MAIN_FORECASTERS = (BASELINE, "ARIMA", "QUANTILE")
RANKING_DAYS = 365


def rank_forecasters(
    workspace: Workspace, training_set: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Train the named forecasters on a covariate training set and rank them on the holdout."""
    settings = workspace.settings
    training_set = materialize(training_set)
    request = datasets.prediction_request(
        workspace.holdout_fact, training_set, settings
    )
    inputs = ForecasterInputs(
        training_set, request, workspace.custom_holidays, settings
    )
    point_forecasts = run_concurrently(
        workspace.spark, [partial(FORECASTERS[name], inputs) for name in names]
    )
    return comparison.build_leaderboard(
        dict(zip(names, point_forecasts)), workspace.holdout_fact, settings.holdout
    )


def challenger_benchmark(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the quantile model against per-series models given progressively more of its features.

    Plain ARIMA, ARIMA with the event calendar and ARIMA with regressors all train on the same series as
    the quantile model, so any remaining advantage comes from cross-series learning. One row per category
    and forecaster, plus ``OVERALL``.
    """
    workspace = Workspace(spark, data_dir, settings)
    return rank_forecasters(
        workspace,
        datasets.covariate_training_set(workspace.fact, settings),
        list(FORECASTERS),
    )


def balanced_benchmark(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and rank both models on a selection of series that covers every category.

    The series come from ``top_series_per_category``, so low-priced and weather-driven categories are also
    evaluated. One row per category and forecaster, plus ``OVERALL``.
    """
    workspace = Workspace(spark, data_dir, settings)
    selected_series = materialize(
        selection.top_series_per_category(workspace.fact, settings).select(*SERIES_KEY)
    )
    training_set = datasets.covariate_columns(
        workspace.training_fact.join(selected_series, list(SERIES_KEY), "left_semi")
    )
    return rank_forecasters(workspace, training_set, MAIN_FORECASTERS)


def rolling_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, folds: int = 3
) -> DataFrame:
    """Run a rolling-origin backtest of both models over consecutive holdouts, ending with the configured one.

    A single holdout can favour a model through its season or promotions. Each fold selects series, trains
    and forecasts using only sales loaded by the day after its ``cutoff``, and ranks revenue over the year
    ending at that cutoff. One row per cutoff, category and forecaster, plus ``OVERALL``.
    """
    if folds < 1:
        raise ValueError("a backtest needs at least one fold")

    def run_fold(fold_index: int) -> DataFrame:
        fold_settings = replace(
            settings, cutoff=settings.cutoff - timedelta(fold_index * settings.horizon)
        )
        workspace = Workspace(spark, data_dir, fold_settings)
        available_sales = workspace.loaded_fact.filter(
            F.to_date("loaded_at") <= fold_settings.run_date
        )
        training_set = datasets.covariate_training_set(
            available_sales,
            fold_settings,
            Period.ending(fold_settings.cutoff, RANKING_DAYS),
        )
        leaderboard = rank_forecasters(workspace, training_set, MAIN_FORECASTERS)
        return leaderboard.select(F.lit(fold_settings.cutoff).alias("cutoff"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(run_fold, fold_index) for fold_index in range(folds)]
        )
    )
