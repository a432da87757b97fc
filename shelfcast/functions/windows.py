"""Window specifications for daily time series.

They expect at most one row per series and day, so partition size is bounded by the date range regardless
of skew in the sales data. All windows are ordered by ``day``, the date as an integer, which allows range
frames in calendar days and lets Spark reuse one shuffle and sort for any number of window operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def day_number() -> Column:
    """Convert ``sale_date`` to days since the epoch, aliased as ``day``, the ordering column of these windows."""
    return F.unix_date("sale_date").alias("day")


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-series window ordered by day, for ``lag``, ``lead``, row numbers and sliding frames."""
    return Window.partitionBy(*keys).orderBy("day")


def cumulative_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window from the first row of the series through the current row."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over all rows of the series. Spark evaluates aggregates over it once per series."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def date_range_window(
    keys: Sequence[str], start: int, end: int, gapless: bool = False
) -> WindowSpec:
    """Return a window over calendar-day offsets ``start`` through ``end``, using a cheaper row frame if ``gapless``."""
    return (
        date_ordered_window(keys).rowsBetween(start, end)
        if gapless
        else date_ordered_window(keys).rangeBetween(start, end)
    )


def value_at_day_offset(
    value: Column, keys: Sequence[str], days: int, gapless: bool = False
) -> Column:
    """Return the series' value ``days`` calendar days later (earlier if negative), or null if that day has no row."""
    if gapless:
        return F.lead(value, days).over(date_ordered_window(keys))
    return F.max(value).over(date_range_window(keys, days, days))
