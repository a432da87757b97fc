"""Accuracy reports for a per-series forecast (``ARIMA``) and a quantile forecast with covariates (``TFT``).

Forecasts come from the external feeds, or from the library's own stored forecasts when ``forecast_source``
is ``models``. Holdout reports use the run issued at the start of the holdout; other reports use all runs.

The primary metric is WAPE: total absolute error as a percentage of total actuals. Unless a report states
otherwise, only rows with positive sales are scored, and unparseable forecasts are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.values import on_promotion
from shelfcast.operators import comparison, context, feeds, scoring, uncertainty
from shelfcast.operators.feeds import ARIMA, TFT
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, SERIES_DAY_KEY, Period, Settings

# Lookback window of the naive baseline forecasts, in days.
BASELINE_DAYS = 28
BASELINE = f"MEAN{BASELINE_DAYS}"


def _build_model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings
) -> comparison.PairwiseComparison:
    workspace = Workspace(spark, data_dir, settings)
    point_forecasts = workspace.holdout_points
    return comparison.PairwiseComparison(
        point_forecasts[ARIMA],
        point_forecasts[TFT],
        workspace.holdout_fact,
        settings.holdout,
    )


def _get_fact_since_first_run(workspace: Workspace) -> DataFrame:
    return scoring.filter_since_first_run(workspace.fact, *workspace.feeds.values())


def align_actuals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each holdout forecast to its positive actual, returning the pairs used to compute WAPE.

    Use these rows to audit the reported metrics. ``n_rows`` is the number of identical pairs that a row
    represents.
    """
    workspace = Workspace(spark, data_dir, settings)
    aligned_df = scoring.align_actuals(
        feeds.union_model_forecasts(workspace.holdout_points),
        workspace.holdout_fact,
        settings.holdout,
    )
    abs_error = F.abs(metrics.error()).alias("abs_error")
    return aligned_df.select(
        "model_name",
        *SERIES_DAY_KEY,
        "category",
        "predicted",
        "actual",
        abs_error,
        "n_rows",
    )


def wape_by_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute holdout WAPE for the per-series forecast, per category and overall.

    The forecast is scored without cleaning: duplicate rows each count, and a null forecast contributes its
    actual but no error. ``OVERALL`` aggregates all pairs and is sorted with the categories, lowest WAPE first.
    """
    workspace = Workspace(spark, data_dir, settings)
    return scoring.wape_by_category(
        workspace.holdout_points_of(workspace.arima_feed),
        workspace.holdout_fact,
        settings.holdout,
    )


def compare_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score both forecasts on the series covered by the quantile model, per category and overall.

    The quantile model covers fewer, higher-volume series that are easier to forecast, so the per-series
    forecast is filtered to those. Both are scored without cleaning, so ``n`` may differ between them; use
    ``wape_delta`` to compare matched rows.
    """
    workspace = Workspace(spark, data_dir, settings)
    point_forecasts = workspace.holdout_points
    return comparison.compare_models(
        point_forecasts[ARIMA],
        point_forecasts[TFT],
        workspace.holdout_fact,
        settings.holdout,
    )


def wape_delta(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report both models' WAPE and the difference between them, per category.

    Only holdout rows forecast by both models are scored. A negative ``delta_pp`` favours the quantile model.
    """
    return _build_model_comparison(spark, data_dir, settings).by_category()


def wape_by_holiday(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare both models on the fixed retail holidays and on other days.

    A higher ``improvement_pp`` on holidays means the holiday covariate explains part of the quantile
    model's advantage.
    """
    return _build_model_comparison(spark, data_dir, settings).by_day_type(
        F.col("is_holiday"), "Holiday", "Non-Holiday"
    )


def wape_by_promo(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare both models on promotion days and on other days.

    A model without covariates cannot anticipate promotions, so covariates should help most on these days.
    An unknown promotion flag is treated as no promotion.
    """
    return _build_model_comparison(spark, data_dir, settings).by_day_type(
        on_promotion(), "Promo", "Non-Promo"
    )


def wape_by_weekend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare both models on weekends and on weekdays.

    Both models account for day of week, so this is the control for the holiday and promotion breakdowns.
    """
    return _build_model_comparison(spark, data_dir, settings).by_day_type(
        F.col("is_weekend"), "Weekend", "Weekday"
    )


def wape_gap_confidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a confidence interval for the WAPE difference between the two models, per category.

    If the interval contains 0, the difference is not statistically significant. It comes from a
    deterministic bootstrap that resamples whole series, and is null for categories with fewer than ten series.
    """
    return _build_model_comparison(spark, data_dir, settings).gap_confidence(
        settings.confidence_level
    )


def most_improved_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five series where the quantile model improves most on the per-series model.

    Inspect them with ``series_drilldown`` to see the effect of the covariates.
    """
    return _build_model_comparison(spark, data_dir, settings).most_improved()


def series_drilldown(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_id: str | None = None,
    sku_id: str | None = None,
) -> DataFrame:
    """Return daily actuals and both forecasts, for all shared series or a single series.

    One row per holdout fact row, including zero-sales days, with weekday, promotion and holiday columns.
    The ``store_id`` and ``sku_id`` filters are pushed down to the scans, so single-series lookups are cheap.
    """
    return _build_model_comparison(spark, data_dir, settings).drilldown(
        store_id, sku_id
    )


def worst_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five series where the quantile model has the highest WAPE.

    Series with sales at or below ``min_volume`` are excluded, as their percentage errors are mostly noise.
    """
    workspace = Workspace(spark, data_dir, settings)
    forecasts = feeds.clean_forecasts(workspace.holdout_points_of(workspace.tft_feed))
    worst_series_df = scoring.worst_series(
        forecasts, workspace.holdout_fact, settings.holdout, settings.min_volume
    )
    return worst_series_df.withColumnRenamed("wape", "tft_wape")


def problem_skus(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify SKUs that the quantile model forecasts poorly in most of their stores.

    One poor series may be noise, but many for the same SKU suggest a systematic gap in the model. One row
    per SKU with sufficient volume; ``n_poor`` counts its stores with over 1.5 times the pooled WAPE.
    """
    workspace = Workspace(spark, data_dir, settings)
    forecasts = feeds.clean_forecasts(workspace.holdout_points_of(workspace.tft_feed))
    sku_metrics_df = scoring.problem_skus(
        forecasts, workspace.holdout_fact, settings.holdout, settings.min_volume
    )
    return sku_metrics_df.withColumnRenamed("wape", "tft_wape")


def model_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank both models and a trailing-mean baseline per category, scoring all on the same rows.

    A model that ranks below the baseline does not justify its cost. To rank other forecasts, pass them to
    ``operators.comparison.build_leaderboard``.
    """
    workspace = Workspace(spark, data_dir, settings)
    lookback_period = Period.ending(settings.cutoff, BASELINE_DAYS)
    baseline = comparison.trailing_mean_forecast(
        workspace.fact_in(lookback_period), lookback_period, settings.holdout
    )
    return comparison.build_leaderboard(
        {**workspace.holdout_points, BASELINE: baseline},
        workspace.holdout_fact,
        settings.holdout,
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest two naive baselines over the full history.

    Trailing-mean and seasonal naive (latest same weekday) forecasts are scored from origins one horizon
    apart. One row per origin, category and method, showing the baseline error and its seasonal variation.
    """
    return context.baseline_backtest(
        Workspace(spark, data_dir, settings).fact, settings, BASELINE_DAYS
    )


def accuracy_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report WAPE, MAPE, sMAPE, RMSE and bias for every model, run and category.

    The additional metrics expose what WAPE hides: errors on low-volume series, large errors and systematic
    bias. Zero-sales days are included, and a positive ``bias`` indicates over-forecasting.
    """
    workspace = Workspace(spark, data_dir, settings)
    return scoring.accuracy_metrics(
        workspace.all_forecasts, _get_fact_since_first_run(workspace), settings.horizon
    )


def wape_by_horizon_step(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's WAPE by the number of days ahead.

    One row per model and ``step``, aggregated over all runs. A steep increase suggests forecasting more often.
    """
    workspace = Workspace(spark, data_dir, settings)
    return scoring.wape_by_horizon_step(
        workspace.all_forecasts, _get_fact_since_first_run(workspace), settings.horizon
    )


def rolling_wape(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's daily and 28-day rolling WAPE.

    Each day is scored against the latest forecast issued as of that day, which is the one the business
    acted on. A rising rolling WAPE indicates that the model needs retraining.
    """
    workspace = Workspace(spark, data_dir, settings)
    return scoring.rolling_wape(
        workspace.all_forecasts, _get_fact_since_first_run(workspace)
    )


def forecast_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the forecast, scored, lost and missed series per model and run.

    Error metrics do not reflect unscored series. A series is ``lost`` if none of its forecasts matched a
    sale, and ``missed`` if it had sales but no forecast.
    """
    workspace = Workspace(spark, data_dir, settings)
    return scoring.forecast_coverage(
        workspace.all_forecasts, _get_fact_since_first_run(workspace), settings.horizon
    )


def series_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the series-level detail of ``forecast_coverage``, for investigating coverage gaps.

    One row per model, run and series with a forecast or a sale, with the day counts for each and a
    ``status`` of ``scored``, ``lost`` or ``missed``.
    """
    workspace = Workspace(spark, data_dir, settings)
    return scoring.series_coverage(
        workspace.all_forecasts, _get_fact_since_first_run(workspace), settings.horizon
    )


def rmsse_by_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each series' RMSSE: its holdout error scaled by a naive forecast's error on its training history.

    Unlike percentage errors, ``rmsse`` is comparable across high- and low-volume series and includes
    zero-sales days. A value below 1 beats the previous-day naive forecast. One row per model and series.
    """
    workspace = Workspace(spark, data_dir, settings)
    return scoring.rmsse_by_series(
        workspace.holdout_forecasts, workspace.fact, settings.training, settings.holdout
    )


def series_bias(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify series that a model consistently over- or under-forecasts.

    Biased errors accumulate into surplus or shortage and indicate that retraining is needed; WAPE cannot
    distinguish them from noise. One row per model and series, using the latest forecast issued for each
    holdout day. ``bias`` is ``over``, ``under`` or ``none``.
    """
    workspace = Workspace(spark, data_dir, settings)
    forecasts = feeds.filter_within_horizon(
        workspace.all_forecasts, settings.horizon
    ).filter(settings.holdout.contains())
    return scoring.series_bias(
        feeds.get_latest_forecasts(forecasts), workspace.holdout_fact
    )


def zero_demand_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how well each model predicts zero-sales days, which WAPE excludes.

    A forecast below 0.5 units counts as predicting no sales. One row per model and category, with the
    confusion matrix counts, precision and recall.
    """
    workspace = Workspace(spark, data_dir, settings)
    return scoring.zero_demand_accuracy(
        workspace.holdout_forecasts, workspace.holdout_fact, settings.holdout
    )


def quantile_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the forecast quantiles by pinball loss and calibration.

    One row per run and quantile level, over all known actuals. A level is calibrated well enough for
    inventory planning if ``share_at_or_below`` is close to it.
    """
    workspace = Workspace(spark, data_dir, settings)
    fact = scoring.filter_since_first_run(workspace.fact, workspace.tft_feed)
    return uncertainty.quantile_loss(
        feeds.unpack_quantiles(workspace.tft_feed), fact, settings.horizon
    )


def interval_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the empirical coverage and width of each model's prediction intervals.

    One row per model and run, over all known actuals. Nominal coverage differs by model: the confidence
    level for the per-series model, and the span between the outer quantile levels for the quantile model.
    """
    workspace = Workspace(spark, data_dir, settings)
    return uncertainty.interval_coverage(
        workspace.all_intervals, _get_fact_since_first_run(workspace), settings.horizon
    )


def quantile_stock_outcome(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate the shortage and surplus from stocking to each forecast quantile.

    This expresses the trade-off between quantile levels in units. One row per category and level, assuming
    inventory is reset to the forecast quantile on every holdout day.
    """
    workspace = Workspace(spark, data_dir, settings)
    quantiles = feeds.unpack_quantiles(
        feeds.filter_by_run_date(workspace.tft_feed, settings.run_date)
    )
    return uncertainty.stock_outcome(
        quantiles, workspace.holdout_fact, settings.holdout
    )
