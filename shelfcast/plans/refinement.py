"""Jobs that address accuracy report findings: uneven model accuracy, miscalibrated intervals and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.models import cold_start
from shelfcast.operators import feeds, scoring, track_record
from shelfcast.operators.feeds import ARIMA, RUN_SERIES_DAY_KEY, TFT
from shelfcast.operators.relational import alias_columns
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import tables
from shelfcast.sources.scratch import materialize

BLEND = "BLEND"


def _get_fact_with_load_time(work: Workspace) -> DataFrame:
    """Return the fact rows from the first forecast run onward, including ``loaded_at``."""
    return scoring.filter_since_first_run(work.loaded_fact, *work.feeds.values())


def _blend_and_store(work: Workspace) -> DataFrame:
    point_forecasts = {
        "arima": feeds.extract_point_forecasts(work.arima_feed),
        "tft": feeds.extract_point_forecasts(work.tft_feed),
    }
    pivoted = feeds.pivot_forecasts(point_forecasts, RUN_SERIES_DAY_KEY).dropna(
        how="all", subset=list(point_forecasts)
    )
    forecasts = materialize(feeds.filter_within_horizon(pivoted, work.settings.horizon))
    blended = track_record.blend(
        forecasts, _get_fact_with_load_time(work), work.settings.first_tft_weight
    )
    return work.store(tables.BLENDED_FORECASTS, blended)


def blend_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one blended forecast per run, series and day, weighting both models by their recent accuracy.

    Planners need a single order quantity, and neither model is best on every series. ``tft_weight`` is the
    quantile model's weight in ``predicted``, learned from the sales loaded by the run date. It defaults to
    ``first_tft_weight`` when there is no history. A day covered by only one model uses that model's forecast.
    """
    return _blend_and_store(Workspace(spark, data_dir, settings))


def blend_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the stored blend against its two component models.

    All three are scored on the rows with positive sales that both models cover. Each run's weights are
    learned without data from its own horizon, so the scores are out-of-sample and show whether the blend
    is worth publishing. Returns one row per run and model.
    """
    work = Workspace(spark, data_dir, settings)
    blended = work.require(tables.BLENDED_FORECASTS, _blend_and_store)
    pairs = scoring.pair_with_actuals(
        blended.dropna(),
        scoring.filter_scorable_actuals(
            scoring.filter_since_first_run(work.fact, blended)
        ),
    )
    wape_by_model = {
        ARIMA: metrics.wape("arima"),
        TFT: metrics.wape("tft"),
        BLEND: metrics.wape(),
    }
    scores = pairs.groupBy("run_date").agg(
        *alias_columns(n=metrics.count(), **wape_by_model)
    )
    return scores.unpivot(
        ["run_date", "n"], list(wape_by_model), "model_name", "wape_pct"
    )


def calibrate_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate both models' prediction intervals to their nominal coverage, and write the result.

    Safety stock is derived from the intervals, so intervals that are too narrow cause stock-outs and those
    that are too wide cause overstock. Each run is scaled by a single ``stretch`` factor, learned from the
    sales loaded by its run date; with too few sales, the factor is null and the run is unchanged. Multiple
    intervals for the same day are first merged into one that spans them. Returns one row per model, run,
    series and day.
    """
    work = Workspace(spark, data_dir, settings)
    outer_bounds = alias_columns(
        lower_bound=F.min("lower_bound"), upper_bound=F.max("upper_bound")
    )
    raw_intervals = feeds.filter_within_horizon(work.all_intervals, settings.horizon)
    intervals = materialize(
        raw_intervals.groupBy("model_name", *RUN_SERIES_DAY_KEY).agg(*outer_bounds)
    )
    nominal_coverage = {
        ARIMA: settings.confidence_level,
        TFT: settings.quantiles[-1] - settings.quantiles[0],
    }
    return work.store(
        tables.CALIBRATED_INTERVALS,
        track_record.calibrate(
            intervals, _get_fact_with_load_time(work), nominal_coverage
        ),
    )


def weekly_supply_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the daily quantile forecasts into quantiles of total weekly demand.

    Supply teams order weekly, and summing daily quantiles would greatly overstate the spread because daily
    errors partly cancel out. Each run's weeks start on its run date. The spread of weekly errors is learned
    from the weeks of earlier runs whose sales had been loaded by that date. Returns one row per run, series
    and week, where ``n_days`` is the number of days with a forecast.
    """
    work = Workspace(spark, data_dir, settings)
    daily_quantiles = feeds.filter_within_horizon(
        feeds.repair_quantile_crossing(work.tft_feed, settings.quantiles),
        settings.horizon,
    )
    fact = scoring.filter_since_first_run(work.loaded_fact, work.tft_feed)
    return track_record.weekly_quantiles(
        materialize(daily_quantiles), fact, settings.quantiles
    )


def cold_start_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write cold-start forecasts, based on similar series, for active series with insufficient history.

    These are new listings, new stores and relisted items, which still need stock. A series is active if it
    had an observation in the last horizon or is in the promotion plan; no sales after the cutoff are read.
    Returns one row per series and day of the horizon, where ``predicted`` is the daily ``level`` times the
    category's factor for that weekday and planned promotion.
    """
    work = Workspace(spark, data_dir, settings)
    future_df = materialize(work.days_to_plan(work.fact_in(settings.validation)))
    forecasts = cold_start.forecast(
        work.fact_in(settings.context), future_df, settings.min_context
    )
    return work.store(tables.COLD_START_FORECAST, forecasts)
