"""Normalize forecast feeds to a common typed schema.

Per-series and quantile feeds are both accepted, either from external services (dates and values as
strings) or from this library's own models. *Point forecasts* have ``store_id``, ``sku_id``,
``sale_date`` and ``predicted``, plus ``run_date`` if the source has it. Unparseable values become null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfcast.functions.values import (
    finite,
    is_finite,
    stable_mean,
    parse_date,
    parse_number,
)
from shelfcast.operators.relational import alias_columns, union_all
from shelfcast.settings import SERIES_KEY, SERIES_DAY_KEY

ARIMA, TFT = "ARIMA", "TFT"
RUN_SERIES_DAY_KEY = ("run_date", *SERIES_DAY_KEY)

_LEVELS = "predicted_units_sold.quantile_values"
_FORECASTS = "predicted_units_sold.quantile_predictions"


def filter_by_run_date(feed: DataFrame, run_date: date) -> DataFrame:
    """Return the rows of a single forecast run."""
    return feed.filter(F.col("run_date") == run_date)


def horizon_step() -> Column:
    """Return the 1-based horizon step: 1 on the run date, 2 on the day after, and so on."""
    return F.datediff("sale_date", "run_date").cast("long") + 1


def filter_within_horizon(forecasts: DataFrame, horizon: int) -> DataFrame:
    """Keep steps 1 to ``horizon``. This also drops inactive series' forecasts, which predate their run date."""
    return forecasts.filter(horizon_step().between(1, horizon))


def _key_columns(feed: DataFrame) -> list[str]:
    return [name for name in ("run_date", *SERIES_KEY) if name in feed.columns]


def _parse_sale_date(feed: DataFrame) -> Column:
    if "forecast_timestamp" in feed.columns:
        return F.to_date("forecast_timestamp")
    is_string = isinstance(feed.schema["sale_date"].dataType, StringType)
    return parse_date(F.col("sale_date")) if is_string else F.col("sale_date")


def _parse_forecast_value(feed: DataFrame) -> Column:
    if "forecast_value" in feed.columns:
        return finite(F.col("forecast_value"))
    is_string = isinstance(
        feed.schema["predicted_units_sold"].dataType["value"].dataType, StringType
    )
    return (parse_number if is_string else finite)(F.col("predicted_units_sold.value"))


def extract_point_forecasts(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract one point forecast per row of a per-series or quantile feed, keeping any ``extra_columns``."""
    return feed.select(
        *_key_columns(feed),
        *extra_columns,
        *alias_columns(
            sale_date=_parse_sale_date(feed), predicted=_parse_forecast_value(feed)
        ),
    )


def get_invalid_rows(feed: DataFrame) -> DataFrame:
    """Return the original rows that have an invalid date or value, with a ``reason`` column."""
    reason = F.when(_parse_sale_date(feed).isNull(), "unreadable_date").when(
        _parse_forecast_value(feed).isNull(), "unreadable_value"
    )
    return feed.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def union_model_forecasts(forecasts_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the forecasts of several models, labeling each row with its ``model_name``."""
    return union_all(
        df.select(F.lit(name).alias("model_name"), "*")
        for name, df in forecasts_by_model.items()
    )


def clean_forecasts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate point forecasts by averaging, and drop those with a null date or value."""
    keys = [name for name in forecasts.columns if name != "predicted"]
    averaged = forecasts.groupBy(*keys).agg(
        stable_mean(F.col("predicted")).alias("predicted")
    )
    # Filtering before the aggregation would make Spark parse each string twice.
    return averaged.dropna(subset=["sale_date", "predicted"])


def pivot_forecasts(
    forecasts_by_column: Mapping[str, DataFrame], keys: Sequence[str] = SERIES_DAY_KEY
) -> DataFrame:
    """Pivot point forecasts to one column per model, with one row per key present in any model."""
    unioned = union_model_forecasts(
        {
            name: df.select(*keys, "predicted")
            for name, df in forecasts_by_column.items()
        }
    )
    model_columns = (
        stable_mean(F.when(F.col("model_name") == name, F.col("predicted"))).alias(name)
        for name in forecasts_by_column
    )
    return unioned.groupBy(*keys).agg(*model_columns)


def coalesce_forecasts(forecasts_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return the first non-null ``predicted`` and its ``source`` per series and day, in mapping order.

    The last source is the fallback and determines which series and days appear in the result.
    """
    *_, fallback = forecasts_by_source
    candidates = pivot_forecasts(forecasts_by_source).dropna(subset=fallback)
    source = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in forecasts_by_source)
    )
    return candidates.select(
        *SERIES_DAY_KEY,
        *alias_columns(source=source, predicted=F.coalesce(*forecasts_by_source)),
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest run's forecast per model, series and day. Expects valid forecasts only."""
    return forecasts.groupBy("model_name", *SERIES_DAY_KEY).agg(
        *alias_columns(
            run_date=F.max("run_date"), predicted=F.max_by("predicted", "run_date")
        )
    )


def _extract_quantile_arrays(feed: DataFrame) -> DataFrame:
    """Extract the ``levels`` and ``forecasts`` arrays, keeping rows with a valid date and equal array lengths."""
    parsed_columns = alias_columns(
        sale_date=_parse_sale_date(feed),
        levels=F.col(_LEVELS),
        forecasts=F.col(_FORECASTS),
    )
    lengths_match = F.array_size("levels") == F.array_size("forecasts")
    return feed.select(*_key_columns(feed), *parsed_columns).filter(
        F.col("sale_date").isNotNull() & lengths_match
    )


def unpack_quantiles(feed: DataFrame) -> DataFrame:
    """Explode the quantile arrays to one row per position, dropping non-finite levels and forecasts."""
    keys = [*_key_columns(feed), "sale_date"]
    exploded = (
        _extract_quantile_arrays(feed)
        .distinct()
        .select(*keys, F.posexplode(F.arrays_zip("levels", "forecasts")))
    )
    output_columns = alias_columns(
        array_index=F.col("pos").cast("long") + 1,
        quantile_level=F.col("col.levels"),
        predicted=F.col("col.forecasts"),
    )
    return exploded.select(*keys, *output_columns).filter(
        is_finite(F.col("quantile_level")) & is_finite(F.col("predicted"))
    )


def quantile_struct(forecasts: Column, levels: Sequence[float]) -> Column:
    """Build the ``predicted_units_sold`` struct, sorting the forecasts to fix any quantile crossing."""
    sorted_forecasts = F.sort_array(forecasts)
    fields = alias_columns(
        value=sorted_forecasts[levels.index(0.5)],
        quantile_predictions=sorted_forecasts,
        quantile_values=F.lit(list(levels)),
    )
    return F.struct(*fields).alias("predicted_units_sold")


def level_name(level: float) -> str:
    """Return the column name for a quantile level, e.g. ``p10`` for 0.1."""
    return f"p{100 * level:g}".replace(".", "_")


def quantile_columns(
    levels: Sequence[float], struct_column: str = "predicted_units_sold"
) -> list[Column]:
    """Expand a sorted quantile struct into one column per level."""
    forecasts = F.col(struct_column)["quantile_predictions"]
    return [
        forecasts[index].alias(level_name(level)) for index, level in enumerate(levels)
    ]


def _forecast_at_level(level: float) -> Column:
    return F.get("forecasts", F.array_position("levels", level).cast("int") - 1)


def repair_quantile_crossing(feed: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Parse and sort each row's quantile forecasts, flagging repaired rows with ``was_crossed``.

    ``levels`` must be ascending. Only rows with exactly these levels and finite forecasts are kept.
    """
    complete_rows = (
        _extract_quantile_arrays(feed)
        .filter(F.array_size("levels") == len(levels))
        .select(
            *_key_columns(feed),
            "sale_date",
            F.array(*(finite(_forecast_at_level(q)) for q in levels)).alias("by_level"),
        )
        .filter(F.forall("by_level", lambda forecast: forecast.isNotNull()))
        .distinct()
    )
    was_crossed = F.col("by_level") != F.sort_array("by_level")
    forecast_struct = quantile_struct(F.col("by_level"), levels)
    return complete_rows.select(
        *_key_columns(feed),
        "sale_date",
        forecast_struct,
        was_crossed.alias("was_crossed"),
    )


def _with_bounds(df: DataFrame, lower: Column, upper: Column) -> DataFrame:
    bounded = df.withColumns(
        {"lower_bound": finite(lower), "upper_bound": finite(upper)}
    )
    return bounded.filter(F.col("lower_bound") <= F.col("upper_bound"))


def prediction_intervals(feed: DataFrame) -> DataFrame:
    """Return the valid, deduplicated prediction intervals of a per-series feed."""
    bounds = F.col("prediction_interval_lower_bound"), F.col(
        "prediction_interval_upper_bound"
    )
    intervals = _with_bounds(feed, *bounds).select(
        *_key_columns(feed), "forecast_timestamp", "lower_bound", "upper_bound"
    )
    return intervals.distinct().withColumn("sale_date", _parse_sale_date(feed))


def quantile_intervals(
    feed: DataFrame, lower_level: float, upper_level: float
) -> DataFrame:
    """Return the valid, deduplicated intervals between two levels of a quantile feed."""
    intervals = _with_bounds(
        _extract_quantile_arrays(feed),
        _forecast_at_level(lower_level),
        _forecast_at_level(upper_level),
    )
    return intervals.drop("levels", "forecasts").distinct()
