"""Outlier removal and level shift adjustment for daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import or_zero
from shelfcast.functions.windows import (
    date_ordered_window,
    date_range_window,
    cumulative_window,
    full_series_window,
)
from shelfcast.settings import SERIES_KEY

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def _median_of_sorted(values: Column) -> Column:
    size = F.size(values)
    return (values[F.shiftright(size - 1, 1)] + values[F.shiftright(size, 1)]) / 2


def clean_spikes_and_dips(
    daily: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    radius: int = 14,
    n_sigmas: float = 3.0,
    gapless: bool = False,
) -> DataFrame:
    """Apply a Hampel filter, adding ``local_median``, ``is_outlier`` and ``cleaned``.

    A day is an outlier if it lies more than ``n_sigmas`` robust standard deviations from the median of
    the values within ``radius`` calendar days. If most of those values are equal, the MAD is zero and the
    day is not flagged, which preserves the intermittent sales of slow-moving SKUs.
    """
    units = F.col("units")
    neighbors = F.col("_nearby")
    median = F.col("local_median")
    frame = date_range_window(keys, -radius, radius, gapless)

    def exceeds_threshold(deviation: Column) -> Column:
        return F.abs(units - median) > n_sigmas * MAD_TO_SIGMA * deviation

    # The distance to the nearer quartile is a lower bound on the MAD, so most days can skip computing the MAD.
    quarter = F.shiftright(F.size(neighbors), 2)
    half = F.shiftright(F.size(neighbors), 1)
    is_candidate = exceeds_threshold(
        F.least(median - neighbors[quarter], neighbors[quarter + half] - median)
    )
    abs_deviations = F.sort_array(
        F.transform(neighbors, lambda value: F.abs(value - median))
    )
    mad = or_zero(_median_of_sorted(F.col("_distances")))
    return (
        daily.withColumn("_nearby", F.sort_array(F.collect_list(units).over(frame)))
        .withColumn("local_median", _median_of_sorted(neighbors))
        .withColumn("_distances", F.when(is_candidate, abs_deviations))
        .withColumn("is_outlier", (mad > 0) & exceeds_threshold(mad))
        .withColumn("cleaned", F.when(F.col("is_outlier"), median).otherwise(units))
        .drop("_nearby", "_distances")
    )


def _with_before_after_stats(
    daily: DataFrame, keys: Sequence[str], window: int
) -> DataFrame:
    """Add the count and sum of up to ``window`` values before each day, and of up to ``window`` starting on it.

    ``_squares_around`` is the sum of squares over both sides. All sums are differences of cumulative sums,
    so the cost is independent of the window size.
    """
    units = F.col("units")
    date_window = date_ordered_window(keys)
    series_window = full_series_window(keys)
    position = F.row_number().over(date_window) - 1
    running_stats = {
        "_n_before": F.least(position, F.lit(window)),
        "_n_after": F.least(F.count("*").over(series_window) - position, F.lit(window)),
    }
    for name, value in (("_units", units), ("_squares", units * units)):
        running_stats[name] = F.sum(value).over(cumulative_window(keys)) - value
        running_stats[f"{name}_total"] = F.sum(value).over(series_window)

    def sum_before(name: str) -> Column:
        return F.col(name) - F.lag(name, window, 0).over(date_window)

    def sum_after(name: str) -> Column:
        return F.coalesce(
            F.lead(name, window).over(date_window), F.col(f"{name}_total")
        ) - F.col(name)

    window_sums = {
        "_sum_before": sum_before("_units"),
        "_sum_after": sum_after("_units"),
        "_squares_around": sum_before("_squares") + sum_after("_squares"),
    }
    return daily.withColumns(running_stats).withColumns(window_sums)


def _with_step_test(
    stats: DataFrame, min_values: int, min_ratio: float, min_score: float
) -> DataFrame:
    """Add ``_contrast``, the change-point score, and ``_step``, the difference in means if large and significant."""
    n_before = F.col("_n_before")
    n_after = F.col("_n_after")
    mean_before = F.try_divide("_sum_before", n_before)
    mean_after = F.col("_sum_after") / n_after
    step_size = F.abs(mean_after - mean_before)
    n = n_before + n_after
    contrast = F.when(
        F.least(n_before, n_after) >= min_values,
        step_size * F.sqrt(n_before * n_after / n),
    )
    variance = (
        F.col("_squares_around")
        - n_before * mean_before * mean_before
        - n_after * mean_after * mean_after
    ) / n
    is_large = step_size >= (min_ratio - 1) * F.least(
        F.abs(mean_before), F.abs(mean_after)
    )
    # Floor the variance so that rounding error in a constant series is not detected as a step.
    is_significant = contrast > min_score * F.sqrt(F.greatest(variance, F.lit(1e-12)))
    return stats.withColumns(
        {
            "_contrast": contrast,
            "_step": F.when(is_large & is_significant, mean_after - mean_before),
        }
    )


def adjust_step_changes(
    daily: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    window: int = 56,
    min_ratio: float = 2.0,
    min_score: float = 5.0,
) -> DataFrame:
    """Add ``level_shift``, the step change starting on each day, and ``adjusted``, units shifted to the latest level.

    For each day, the mean of the ``window`` preceding values is compared with the mean of the ``window``
    values starting on that day; half a window is enough near the ends of a series. The day is a change point
    if the means differ by a factor of ``min_ratio`` and by ``min_score`` standard errors, and no day within
    half a window has a higher change-point score.
    """
    half_window = window // 2
    contrast = F.col("_contrast")
    scored = _with_step_test(
        _with_before_after_stats(daily, keys, window), half_window, min_ratio, min_score
    )

    # Spark rescans a sliding frame for every row, so the maximum over a long frame is built from short blocks.
    # A day with a non-null contrast has half a window before it, so none of its blocks starts before the series.
    block_size = max(half_window // 4, 1)
    with_block_max = scored.withColumn(
        "_block_best",
        F.max(contrast).over(date_ordered_window(keys).rowsBetween(0, block_size - 1)),
    )

    def max_contrast_between(first: int, last: int) -> Column:
        offsets = [
            *range(first, last - block_size + 1, block_size),
            last - block_size + 1,
        ]
        return F.greatest(
            *(
                F.lead("_block_best", offset).over(date_ordered_window(keys))
                for offset in offsets
            ),
            F.lit(0.0),
        )

    is_peak = (contrast > max_contrast_between(-half_window, -1)) & (
        contrast >= max_contrast_between(1, half_window)
    )
    with_shifts = with_block_max.withColumn(
        "level_shift", F.coalesce(F.when(is_peak, F.col("_step")), F.lit(0.0))
    )
    later_shifts = F.sum("level_shift").over(full_series_window(keys)) - F.sum(
        "level_shift"
    ).over(cumulative_window(keys))
    return with_shifts.select(
        *daily.columns, "level_shift", (F.col("units") + later_shifts).alias("adjusted")
    )
