"""Test each series for level stationarity and estimate its drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import or_zero
from shelfcast.functions.windows import (
    date_ordered_window,
    cumulative_window,
    full_series_window,
)
from shelfcast.operators.relational import alias_columns
from shelfcast.settings import SERIES_KEY

# 5% critical values for the KPSS level test (Kwiatkowski et al., 1992) and the normal distribution.
KPSS_CRITICAL = 0.463
NORMAL_CRITICAL = 1.96


def detect_drift(resampled: DataFrame, min_days: int = 28) -> DataFrame:
    """Compute the KPSS statistic, differencing order ``d`` and daily drift for each gap-filled series.

    The Bartlett long-run variance over ``L`` lags equals the mean squared rolling sum of ``L + 1``
    consecutive deviations, divided by ``L + 1``. Each rolling sum is a difference of two cumulative sums,
    so a single ``lag`` replaces ``L`` autocovariances, even though ``L`` varies by series.
    """
    units, t, n_days, bandwidth, cumsum = (
        F.col(name) for name in ("units", "t", "n_days", "width", "walk")
    )
    partial_sums = (
        resampled.withColumns(
            {
                "t": F.row_number().over(date_ordered_window(SERIES_KEY)),
                "n_days": F.count("*").over(full_series_window(SERIES_KEY)),
                "deviation": units - F.avg(units).over(full_series_window(SERIES_KEY)),
            }
        )
        .filter(n_days >= min_days)
        .withColumns(
            {
                "walk": F.sum("deviation").over(cumulative_window(SERIES_KEY)),
                "width": F.floor(3 * F.sqrt(n_days) / 13) + 1,
            }
        )
        .withColumn(
            "stretch",
            cumsum
            - F.lag(cumsum, 1, 0.0).over(
                Window.partitionBy(*SERIES_KEY, t % bandwidth).orderBy(t)
            ),
        )
    )
    # The last rolling windows extend past the end of the series, where the cumulative sum is zero.
    tail_correction = F.when(t > n_days - bandwidth, cumsum * cumsum).otherwise(0)
    rolling_sum_squares = F.sum(F.col("stretch") * F.col("stretch") + tail_correction)
    has_variance = F.max(units) > F.min(units)
    time_sum_squares = n_days.cast("double") * (n_days * n_days - 1) / 12
    slope = F.sum((t - (n_days + 1) / 2) * F.col("deviation")) / time_sum_squares
    residual_sum_squares = F.greatest(
        F.sum(F.col("deviation") * F.col("deviation"))
        - slope * slope * time_sum_squares,
        F.lit(0),
    )
    test_stats = partial_sums.groupBy(*SERIES_KEY, "n_days", "width").agg(
        *alias_columns(
            kpss=F.when(
                has_variance,
                F.try_divide(
                    bandwidth * F.sum(cumsum * cumsum), n_days * rolling_sum_squares
                ),
            ),
            drift=or_zero(F.when(has_variance, slope)),
            drift_error=F.sqrt(
                F.try_divide(residual_sum_squares, (n_days - 2) * time_sum_squares)
            ),
        )
    )
    is_nonstationary = or_zero(F.col("kpss")) > KPSS_CRITICAL
    has_drift = is_nonstationary & (
        F.abs("drift") > NORMAL_CRITICAL * F.col("drift_error")
    )
    return test_stats.select(
        *SERIES_KEY,
        "n_days",
        "kpss",
        is_nonstationary.cast("long").alias("d"),
        "drift",
        has_drift.alias("has_drift"),
    )
