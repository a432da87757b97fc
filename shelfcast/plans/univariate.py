"""Training and forecasting jobs for the per-series ARIMA models.

``fit_arima`` persists the models. When ``warehouse_dir`` is set, downstream jobs read the models from the
warehouse and fail if they are missing; otherwise, they fit the models first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import or_zero
from shelfcast.models.arima import forecasting, regressors, training
from shelfcast.operators import corrections
from shelfcast.operators.relational import alias_columns, aggregate_with_overall
from shelfcast.operators.series import count_changed_days, aggregate_daily_by_series
from shelfcast.plans.datasets import (
    store_selected_skus,
    build_univariate_training_set,
    univariate_set_spec,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, SERIES_KEY, SERIES_DAY_KEY, Settings
from shelfcast.sources import tables
from shelfcast.sources.scratch import materialize

# Planners often set stock levels from a narrower interval than the published one.
PLANNING_LEVEL = 0.8


def _get_training_rows(work: Workspace) -> DataFrame:
    return work.training_fact.join(store_selected_skus(work), "sku_id", "left_semi")


def _fit_and_store(work: Workspace) -> DataFrame:
    """Fit and persist the models, using the stored training set if it matches the settings, else the fact table."""
    training_table = work.table(univariate_set_spec(work.settings))
    training_df = (
        training_table.read()
        if training_table.is_as_described()
        else build_univariate_training_set(work)
    )
    return work.store(
        tables.ARIMA_MODELS,
        training.fit(
            aggregate_daily_by_series(training_df), options=work.settings.arima
        ),
    )


def _load_or_fit_models(work: Workspace) -> DataFrame:
    return work.require(tables.ARIMA_MODELS, _fit_and_store)


def fit_arima(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and persist one auto-ARIMA model per series of the top SKUs.

    Holiday effects, spikes, level shifts and seasonality are removed from each series, and the order with
    the lowest AIC is fitted to the adjusted series. A series that is too short or constant gets the status
    ``fallback`` instead of failing the job. Uses the training set written by ``univariate_training_set``, if
    available. Returns one summary row per model.
    """
    return _fit_and_store(Workspace(spark, data_dir, settings)).select(
        *SERIES_KEY, *training.SUMMARY_COLUMNS
    )


def forecast_arima(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each stored model's forecast and intervals, starting the day after its last observation.

    Returns one row per series and day of the horizon, so a discontinued series is forecast for dates in
    the past. Forecasts are not clipped at zero. A rerun overwrites the published table.
    """
    work = Workspace(spark, data_dir, settings)
    forecasts = forecasting.build_forecast_table(
        _load_or_fit_models(work), settings.horizon, [settings.confidence_level]
    )
    return work.store(tables.ARIMA_FORECAST, forecasts)


def forecast_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stored model's forecast with intervals at both 80% and the published confidence level.

    The schema matches ``forecast_arima``, with one row per ``confidence_level``.
    """
    confidence_levels = sorted({PLANNING_LEVEL, settings.confidence_level})
    return forecasting.build_forecast_table(
        _load_or_fit_models(Workspace(spark, data_dir, settings)),
        settings.horizon,
        confidence_levels,
    )


def explain_arima_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each per-series forecast into level, weekly seasonality, yearly seasonality and holiday effect.

    The four components sum to ``forecast_value``, which lets a planner see why a day's forecast is high or low.
    """
    forecasts = forecasting.forecast(
        _load_or_fit_models(Workspace(spark, data_dir, settings)), settings.horizon
    )
    return forecasts.select(
        *SERIES_DAY_KEY,
        "forecast_value",
        "level",
        "weekly",
        "yearly",
        "holiday",
        "holiday_effect",
    )


def auto_arima_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the fit of every candidate order for each stored model with enough observations.

    Returns one row per series and (p, q), with ``is_best`` marking the selected order. All candidates for a
    series share ``d`` and are evaluated on the same days, so differences in ``aic`` show how clear the choice was.
    """
    models = _load_or_fit_models(Workspace(spark, data_dir, settings))
    return training.explode_order_candidates(
        models.filter(F.col("n_observed") >= training.MIN_DAYS)
    )


def arima_diagnostics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the stored models per category: number fitted, goodness of fit, and number with drift.

    This is a quick check on a training run, and includes an ``OVERALL`` row. The metrics are in-sample, so
    they do not replace evaluation on the holdout.
    """
    work = Workspace(spark, data_dir, settings)
    models = _load_or_fit_models(work).join(
        work.skus.select("sku_id", "category"), "sku_id"
    )
    return aggregate_with_overall(models, "category", training.diagnostics())


def arima_with_regressors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the holdout with per-series models that use promotion, price, weather and holiday regressors.

    These models use the same covariates as the quantile model, but each is still trained on a single series.
    The models are persisted. Returns a forecast and interval for every holdout day whose fact row provides
    the regressors.
    """
    work = Workspace(spark, data_dir, settings)
    models = work.store(
        tables.ARIMA_REGRESSOR_MODELS,
        regressors.fit(_get_training_rows(work), settings.arima),
    )
    future_df = work.holdout_fact.drop("units_sold")
    return regressors.forecast(
        models, future_df, settings.holdout.last, settings.confidence_level
    )


def arima_with_custom_holidays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast with per-series models that also use the chain's own event calendar.

    Without the calendar, an event is removed as an outlier and never forecast. The output covers the same
    series and days as ``forecast_arima``; ``event_effect`` is the contribution of the day's events to
    ``forecast_value``, and is 0 for an event that does not occur in the series' history.
    """
    work = Workspace(spark, data_dir, settings)
    fitted = training.fit_with_events(
        _get_training_rows(work), work.custom_holidays, settings.arima
    )
    models = work.store(tables.ARIMA_EVENT_MODELS, fitted)
    return forecasting.forecast(models, settings.horizon, work.custom_holidays).select(
        *SERIES_DAY_KEY,
        F.size("events").cast("long").alias("n_events"),
        "event_effect",
        "forecast_value",
    )


def refit_corrected_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply back-office corrections to the stored training set, and refit only the affected models.

    Each model depends only on its own series, so unaffected models are reused. The corrected training set and
    models are written to separate tables, so a rerun starts from the originals. Returns one row per series with
    observations before or after the corrections: its ``action`` (``added``, ``dropped``, ``refitted`` or
    ``kept``), the number of days whose value was inserted, deleted or updated, and its current model.
    """
    work = Workspace(spark, data_dir, settings, verify=True)
    spec = univariate_set_spec(settings)
    join_keys = list(SERIES_KEY)
    training_df = work.require(
        spec, lambda _: work.store(spec, build_univariate_training_set(work))
    )
    models = _load_or_fit_models(work)
    applicable_corrections = (
        work.corrections.filter(settings.training.contains())
        .join(work.stores, "store_id", "left_semi")
        .join(work.table(tables.TOP_SKUS).read(), "sku_id", "left_semi")
    )
    changes = materialize(corrections.get_latest_changes(applicable_corrections))
    corrected_df = work.store(
        tables.CORRECTED_TRAINING, corrections.overlay(training_df, changes)
    )
    replaced_df = training_df.join(changes, list(SERIES_DAY_KEY), "left_semi")
    changed_series = materialize(
        count_changed_days(replaced_df, changes.filter(~F.col("voided")))
    )
    refitted_models = training.fit(
        aggregate_daily_by_series(
            corrected_df.join(changed_series, join_keys, "left_semi")
        ),
        options=settings.arima,
    )
    current_models = work.store(
        tables.CORRECTED_ARIMA_MODELS,
        models.join(changed_series, join_keys, "left_anti").unionByName(
            refitted_models
        ),
    )
    action = (
        F.when(F.isnull("had_model"), "added")
        .when(F.isnull("status"), "dropped")
        .when(F.isnotnull("n_changed_days"), "refitted")
        .otherwise("kept")
    )
    count_cols = alias_columns(
        **{name: or_zero(F.col(name)) for name in ("n_changed_days", "n_observed")}
    )
    return (
        current_models.join(
            models.select(*join_keys, F.lit(True).alias("had_model")), join_keys, "full"
        )
        .join(changed_series, join_keys, "left")
        .select(
            *join_keys,
            action.alias("action"),
            *count_cols,
            "last_date",
            "status",
            "p",
            "d",
            "q",
            "aic",
        )
    )
