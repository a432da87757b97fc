"""Time-series preprocessing steps, each exposed as a standalone job over all series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, holidays, profiling, stationarity
from shelfcast.operators.decomposition import decompose
from shelfcast.operators.series import (
    aggregate_daily,
    summarize_lifecycle,
    resample_daily,
    aggregate_daily_by_series,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, SERIES_KEY, SERIES_DAY_KEY, Settings


def _load_daily_series(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return aggregate_daily_by_series(Workspace(spark, data_dir, settings).fact)


def regularize_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample every series to one row per calendar day, with both interpolated and zero-filled gaps.

    Time-series methods need equally spaced values. Use ``units_linear`` when a gap means missing data, and
    ``units_zero`` when it means no sales. No series is extended beyond its first and last observation.
    """
    zero_filled = F.when(F.col("observed"), F.col("units")).otherwise(0.0)
    return resample_daily(_load_daily_series(spark, data_dir, settings)).select(
        *SERIES_DAY_KEY,
        "observed",
        F.col("units").alias("units_linear"),
        zero_filled.alias("units_zero"),
    )


def series_lifecycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each series' date range, gaps and zero-sales days, to identify which are worth modelling.

    Returns one row per series. ``stage`` is ``ended`` if it has no observations after the cutoff, ``new``
    if it has none up to the cutoff, and ``running`` otherwise.
    """
    return summarize_lifecycle(
        _load_daily_series(spark, data_dir, settings), settings.cutoff
    )


def calendar_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every day in the fact table's date range, with calendar columns and chain-wide totals.

    This is the date dimension to join reports to. A day with ``n_rows`` of 0 indicates a missing load.
    """
    return profiling.sales_calendar(Workspace(spark, data_dir, settings).fact)


def holiday_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the US federal holidays in the years with sales, with the raw sales row count for each.

    The per-series models estimate effects for these holidays; the count shows how much data is available
    for each. The fact table's ``is_holiday`` uses a different list, of fixed retail dates.
    """
    return holidays.build_us_holiday_calendar(
        Workspace(spark, data_dir, settings).sales
    )


def holiday_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the additive effect of each US holiday on each series, in units.

    A holiday is compared with the same weekday in the two weeks on either side, which controls for level,
    seasonality and weekday. Returns one row per series and holiday, averaged across years.
    """
    return holidays.holiday_effects(Workspace(spark, data_dir, settings).fact)


def custom_holiday_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the lift of the chain's own regional, multi-day events per category.

    Event days are compared with non-event days of the same weekday in the two weeks on either side.
    Returns one row per event and category; a ``lift_ratio`` of 1 means that the event had no effect.
    """
    work = Workspace(spark, data_dir, settings)
    daily_sales = aggregate_daily(work.fact, keys=(*SERIES_KEY, "region", "category"))
    return holidays.event_effects(daily_sales, work.custom_holidays)


def clean_spikes_and_dips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag outliers relative to each series' rolling median, and replace them with that median.

    A bulk order or a stock-out does not predict future demand, but would bias a model. Returns one row per
    series and observed day, with both the original ``units`` and the ``cleaned`` value.
    """
    return cleaning.clean_spikes_and_dips(
        _load_daily_series(spark, data_dir, settings)
    ).drop("day")


def adjust_step_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect persistent level shifts, and adjust each series' history to its latest level.

    After a store remodel or a new competitor, the old level biases a model, but the old pattern is still
    useful. Returns one row per series and observed day; ``level_shift`` is 0 except on the first day of a
    new level.
    """
    return cleaning.adjust_step_changes(
        _load_daily_series(spark, data_dir, settings)
    ).drop("day")


def decompose_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose every series into trend, weekly seasonality, yearly seasonality and remainder.

    The four components sum to each day's interpolated ``units``, and show how much of a series is
    predictable from the calendar. A seasonal component is 0 unless the series spans two full cycles.
    """
    components = decompose(
        resample_daily(_load_daily_series(spark, data_dir, settings)),
        options=settings.arima,
    )
    return components.select(
        *SERIES_DAY_KEY, "units", "trend", "weekly", "yearly", "remainder"
    )


def detect_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test every series for level stationarity, and report its drift per day.

    Returns one row per series of at least four weeks. ``d`` is 1 where the KPSS test rejects stationarity,
    meaning that the series should be differenced; ``has_drift`` also requires a significant slope.
    """
    return stationarity.detect_drift(
        resample_daily(_load_daily_series(spark, data_dir, settings))
    )
