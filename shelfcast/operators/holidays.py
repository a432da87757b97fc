"""Holiday calendars and holiday effects on demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import (
    explode_date_range,
    may_be_near_us_holiday,
    us_holiday,
)
from shelfcast.functions.values import or_zero
from shelfcast.functions.windows import value_at_day_offset
from shelfcast.operators.relational import alias_columns
from shelfcast.operators.series import aggregate_daily
from shelfcast.settings import SERIES_KEY

# Day offsets for the baseline of a holiday or event. Whole weeks keep the weekday the same.
BASELINE_OFFSETS = (-14, -7, 7, 14)


def build_us_holiday_calendar(sales: DataFrame) -> DataFrame:
    """List the US federal holidays in every year the sales span, with the sales row count for each."""
    counts = sales.groupBy(F.col("sale_date").alias("holiday_date")).agg(
        F.count("*").alias("n_rows")
    )
    date_range = counts.agg(
        F.trunc(F.min("holiday_date"), "year").alias("first"),
        F.make_date(F.year(F.max("holiday_date")), F.lit(12), F.lit(31)).alias("last"),
    )
    return (
        date_range.select(
            explode_date_range(F.col("first"), F.col("last")).alias("holiday_date")
        )
        .withColumn("holiday", us_holiday(F.col("holiday_date")))
        .filter(F.col("holiday").isNotNull())
        .join(counts, "holiday_date", "left")
        .withColumn("n_rows", or_zero(F.col("n_rows")))
    )


def with_events(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``events``: the distinct event names in the chain's calendar for the row's date and ``region``.

    Date ranges are exploded to days, and chain-wide and regional events are joined separately, so
    that both joins are equi-joins with at most one match per row.
    """
    event_days = calendar.withColumn(
        "sale_date", explode_date_range(F.col("first_date"), F.col("last_date"))
    )
    event_names = F.collect_set("holiday_name")
    chain_wide = (
        event_days.filter(F.col("region").isNull())
        .groupBy("sale_date")
        .agg(event_names.alias("_everywhere"))
    )
    regional = event_days.groupBy("sale_date", "region").agg(
        event_names.alias("_regional")
    )
    all_events = F.array_union(
        *(F.coalesce(name, F.array()) for name in ("_everywhere", "_regional"))
    )
    joined = df.join(chain_wide, "sale_date", "left").join(
        regional, ["sale_date", "region"], "left"
    )
    return joined.select(*df.columns, F.sort_array(all_events).alias("events"))


def with_baseline(
    daily: DataFrame,
    is_event_day: Column,
    keys: Sequence[str] = SERIES_KEY,
    gapless: bool = False,
) -> DataFrame:
    """Add ``baseline``: the mean ``units`` on the same weekday of nearby weeks, excluding event days."""
    offset_columns = {
        f"_neighbour_{index}": value_at_day_offset(
            F.col("_ordinary"), keys, offset_days, gapless
        )
        for index, offset_days in enumerate(BASELINE_OFFSETS)
    }
    values = [F.col(name) for name in offset_columns]
    baseline = F.try_divide(
        sum(map(or_zero, values)),
        sum(value.isNotNull().cast("int") for value in values),
    )
    masked = daily.withColumn("_ordinary", F.when(~is_event_day, F.col("units")))
    return masked.withColumns(offset_columns).select(
        *daily.columns, baseline.alias("baseline")
    )


def holiday_effects(fact: DataFrame) -> DataFrame:
    """Compute the additive lift per series and US holiday, averaged across years."""
    # Filter before the shuffle: only about one day in seven can be a holiday or part of its baseline.
    daily = aggregate_daily(
        fact.filter(may_be_near_us_holiday(F.col("sale_date"), (0, *BASELINE_OFFSETS)))
    )
    is_holiday = F.col("holiday").isNotNull()
    return (
        with_baseline(
            daily.withColumn("holiday", us_holiday(F.col("sale_date"))), is_holiday
        )
        .filter(is_holiday & F.col("baseline").isNotNull())
        .groupBy(*SERIES_KEY, "holiday")
        .agg(
            *alias_columns(
                n_years=F.count("*"),
                mean_units=F.avg("units"),
                mean_baseline=F.avg("baseline"),
            )
        )
        .withColumn("lift", F.col("mean_units") - F.col("mean_baseline"))
    )


def event_effects(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the multiplicative lift per calendar event and category.

    ``daily`` must include ``region`` and ``category``. A day with overlapping events counts toward each.
    """
    total_baseline = F.sum("baseline")
    return (
        with_baseline(with_events(daily, calendar), F.size("events") > 0)
        .filter(F.col("baseline").isNotNull())
        .withColumn("holiday_name", F.explode("events"))
        .groupBy("holiday_name", "category")
        .agg(
            *alias_columns(
                n_days=F.count("*"),
                total_units=F.sum("units"),
                total_baseline=total_baseline,
                lift_ratio=F.when(total_baseline > 0, F.sum("units") / total_baseline),
            )
        )
    )
