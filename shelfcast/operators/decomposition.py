"""Classical additive decomposition of gapless daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import WEEKDAYS, year_angle
from shelfcast.functions.values import or_zero
from shelfcast.functions.windows import (
    date_ordered_window,
    cumulative_window,
    full_series_window,
)
from shelfcast.settings import SERIES_KEY, ArimaOptions

MIN_DAYS_FOR_WEEKLY = 14
MIN_DAYS_FOR_YEARLY = 730
YEARLY_HARMONICS = 2
# For series with at least this many days, the trend's total variation is capped at this fraction of the series' own.
MIN_DAYS_FOR_SMOOTH_TREND = 365
MAX_TREND_MOVEMENT = 0.24


def _harmonics(day: Column) -> list[Column]:
    angle = year_angle(day)
    return [
        trig_fn(angle * k)
        for k in range(1, YEARLY_HARMONICS + 1)
        for trig_fn in (F.sin, F.cos)
    ]


def weekly_season(day: Column) -> Column:
    """Evaluate a row's ``weekly_profile`` on the given date."""
    return F.element_at("weekly_profile", F.dayofweek(day))


def yearly_season(day: Column) -> Column:
    """Evaluate a row's ``yearly_profile`` on the given date."""
    return sum(
        F.col("yearly_profile")[i] * harmonic
        for i, harmonic in enumerate(_harmonics(day))
    )


def _with_moving_average(
    daily: DataFrame, keys: Sequence[str], options: ArimaOptions
) -> DataFrame:
    """Add the moving average ``_average``. At the ends its window is clamped, not shrunk, to keep seasonality out."""
    t = F.col("_t")
    n = F.col("_n")
    cumsum = F.col("_running")
    series_window = full_series_window(keys)

    def moving_average(width: int) -> Column:
        half_width = width // 2
        window_sum = F.lead(cumsum, half_width).over(date_ordered_window(keys)) - F.lag(
            cumsum, width - half_width
        ).over(date_ordered_window(keys))
        head_mean = F.avg(F.when(t <= width, F.col("units"))).over(series_window)
        tail_mean = F.avg(F.when(t > n - width, F.col("units"))).over(series_window)
        return F.coalesce(
            window_sum / width, F.when(t <= width - half_width, head_mean), tail_mean
        )

    indexed = daily.withColumns(
        {
            "_t": F.row_number().over(date_ordered_window(keys)),
            "_n": F.count("*").over(series_window),
            "_running": F.sum("units").over(cumulative_window(keys)),
        }
    )
    long_series_average = F.when(
        n >= MIN_DAYS_FOR_YEARLY, moving_average(7 * options.seasonal_trend_weeks)
    )
    return indexed.withColumn(
        "_average",
        long_series_average.otherwise(moving_average(7 * options.trend_weeks)),
    )


def _with_seasonal_profiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the seven weekday effects and the yearly Fourier coefficients of the detrended series."""
    t = F.col("_t")
    n = F.col("_n")
    day = F.col("sale_date")
    series_window = full_series_window(keys)
    detrended = F.col("units") - F.col("_average")
    weekday = F.dayofweek(day)
    weekly_part = F.when(n >= MIN_DAYS_FOR_WEEKLY, detrended)
    # Weight each day by the inverse frequency of its day of year to keep the harmonics orthogonal.
    occurrences = F.floor(n / 365) + ((t - 1) % 365 < n % 365).cast("long")
    yearly_part = F.when(n >= MIN_DAYS_FOR_YEARLY, detrended / occurrences * 2 / 365)
    weekday_means = {
        f"_on_{dow}": or_zero(
            F.avg(F.when(weekday == dow, weekly_part)).over(series_window)
        )
        for dow in WEEKDAYS
    }
    fourier_coefs = F.array(
        *(
            or_zero(F.sum(yearly_part * harmonic).over(series_window))
            for harmonic in _harmonics(day)
        )
    )
    weekly_mean = sum(map(F.col, weekday_means)) / 7
    return df.withColumns(
        {**weekday_means, "yearly_profile": fourier_coefs}
    ).withColumn(
        "weekly_profile",
        F.array(*(F.col(name) - weekly_mean for name in weekday_means)),
    )


def with_seasonal_components(
    daily: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    options: ArimaOptions = ArimaOptions(),
) -> DataFrame:
    """Add the ``weekly`` and ``yearly`` seasonal components, and the two profiles used to extrapolate them."""
    day = F.col("sale_date")
    profiles = _with_seasonal_profiles(_with_moving_average(daily, keys, options), keys)
    return profiles.withColumns(
        {"weekly": weekly_season(day), "yearly": yearly_season(day)}
    )


def decompose(
    daily: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    options: ArimaOptions = ArimaOptions(),
) -> DataFrame:
    """Add ``trend``, ``weekly``, ``yearly`` and ``remainder``, which sum to ``units``.

    The trend is a moving average whose width is set by ``options``. In a mostly interpolated series of a year or
    more it would just follow the interpolated values, so it is damped to stay within ``MAX_TREND_MOVEMENT``.
    """
    units = F.col("units")
    average = F.col("_average")
    series_window = full_series_window(keys)
    abs_diffs = {
        "_series_move": F.abs(units - F.lag(units).over(date_ordered_window(keys))),
        "_trend_move": F.abs(average - F.lag(average).over(date_ordered_window(keys))),
    }
    max_scale = F.try_divide(
        MAX_TREND_MOVEMENT * F.sum("_series_move").over(series_window),
        F.sum("_trend_move").over(series_window),
    )
    deseasonalized = units - F.col("weekly") - F.col("yearly")
    scale = F.least(
        F.when(F.col("_n") >= MIN_DAYS_FOR_SMOOTH_TREND, max_scale), F.lit(1.0)
    )
    trend = F.avg(deseasonalized).over(series_window) + scale * (
        average - F.avg(average).over(series_window)
    )
    return (
        with_seasonal_components(daily, keys, options)
        .withColumns(abs_diffs)
        .select(*daily.columns, trend.alias("trend"), "weekly", "yearly")
        .withColumn("remainder", deseasonalized - F.col("trend"))
    )
