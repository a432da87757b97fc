"""Point-in-time features of each series as of a forecast origin, free of look-ahead leakage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.calendar import WEEKDAYS
from shelfcast.functions.values import on_promotion, or_zero
from shelfcast.operators.relational import alias_columns
from shelfcast.operators.series import aggregate_daily, repartition_by_series
from shelfcast.settings import SERIES_KEY, SERIES_DAY_KEY, Period, Settings


@dataclass(frozen=True)
class Lookback:
    """The sum or latest non-null value of a column over a window of calendar days ending on a forecast origin."""

    value: Column
    days: int
    latest: bool = False

    def _in_block(self, value: Column) -> Column:
        return (
            F.max_by(value, F.when(value.isNotNull(), F.col("step")))
            if self.latest
            else F.sum(value)
        )

    def over_blocks(self, block_window: WindowSpec, horizon: int) -> Column:
        """Aggregate each block, then combine the full blocks in the lookback with the tail of the block before them."""
        n_full_blocks, extra_days = divmod(self.days, horizon)
        segments = [(self.value, -n_full_blocks, -1)] if n_full_blocks else []
        if extra_days:
            segments.append(
                (
                    F.when(F.col("step") > horizon - extra_days, self.value),
                    -n_full_blocks - 1,
                    -n_full_blocks - 1,
                )
            )
        combine = partial(F.last, ignorenulls=True) if self.latest else F.sum
        segment_aggs = [
            combine(self._in_block(value)).over(block_window.rangeBetween(*bounds))
            for value, *bounds in segments
        ]
        return (
            F.coalesce(*segment_aggs)
            if self.latest
            else reduce(add, map(or_zero, segment_aggs))
        )


def build_origin_blocks(
    daily: DataFrame,
    settings: Settings,
    lookbacks: Mapping[str, Lookback],
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return one row per series and ``origin_date``, with the lookbacks and the ``days`` forecast from that origin.

    Origins are one horizon apart and include the cutoff, so every day belongs to exactly one origin, ``step``
    days earlier. Window frames cover earlier blocks only, which prevents look-ahead leakage, and process one
    row per horizon instead of one per day. Use ``inline(days)`` to expand back to daily rows.
    """
    day_offset = F.datediff("sale_date", F.lit(settings.run_date))
    block_window = Window.partitionBy(*keys).orderBy("block")
    day_struct = F.struct("step", *(name for name in daily.columns if name not in keys))
    return (
        repartition_by_series(daily, keys)
        .withColumns(
            {
                "block": F.floor(day_offset / settings.horizon),
                "step": F.pmod(day_offset, settings.horizon) + 1,
            }
        )
        .groupBy(*keys, "block")
        .agg(
            F.date_add(
                F.lit(settings.cutoff), (F.col("block") * settings.horizon).cast("int")
            ).alias("origin_date"),
            F.collect_list(day_struct).alias("days"),
            *(
                lookback.over_blocks(block_window, settings.horizon).alias(name)
                for name, lookback in lookbacks.items()
            ),
        )
    )


def _sums(*window_sizes: int) -> dict[str, Lookback]:
    summands = {"sum": F.col("units"), "n": F.lit(1)}
    return {
        f"{prefix}_{days}": Lookback(value, days)
        for days in window_sizes
        for prefix, value in summands.items()
    }


def _trailing_mean(days: int) -> Column:
    return F.try_divide(f"sum_{days}", f"n_{days}")


def _latest_by_weekday(days: int) -> dict[str, Lookback]:
    weekday = F.dayofweek("sale_date")
    return {
        f"on_{dow}": Lookback(F.when(weekday == dow, F.col("units")), days, latest=True)
        for dow in WEEKDAYS
    }


def _same_weekday_value() -> Column:
    return F.element_at(
        F.array(*(f"on_{dow}" for dow in WEEKDAYS)), F.dayofweek("sale_date")
    )


def context_features(fact: DataFrame, settings: Settings) -> DataFrame:
    """Build one training example per series and day, with its target and the lookback features as of its origin."""
    window_sizes = (7, 28, settings.context_days)
    daily = aggregate_daily(fact, F.bool_or(on_promotion()).alias("on_promo")).drop(
        "day"
    )
    return (
        build_origin_blocks(
            daily, settings, {**_sums(*window_sizes), **_latest_by_weekday(7)}
        )
        .select("*", F.inline("days"))
        .select(
            *SERIES_DAY_KEY,
            "origin_date",
            *alias_columns(
                step=F.col("step").cast("long"),
                target=F.col("units"),
                on_promo=F.col("on_promo"),
            ),
            *alias_columns(
                **{f"mean_{days}": _trailing_mean(days) for days in window_sizes}
            ),
            *alias_columns(
                n_context=F.col(f"n_{settings.context_days}"),
                same_weekday=_same_weekday_value(),
            ),
        )
    )


def baseline_backtest(fact: DataFrame, settings: Settings, days: int = 28) -> DataFrame:
    """Compute the WAPE of the trailing-mean and seasonal naive baselines at every origin, to benchmark models."""
    units = F.col("units")
    keys = (*SERIES_KEY, "category")
    models = {
        f"MEAN{days}": _trailing_mean(days),
        "SEASONAL_NAIVE": _same_weekday_value(),
    }
    wapes = {
        name: metrics.percent(F.sum(F.abs(F.col(name) - units)), F.sum(units))
        for name in models
    }
    daily = aggregate_daily(fact, keys=keys).drop("day")
    return (
        build_origin_blocks(
            daily, settings, {**_sums(days), **_latest_by_weekday(days)}, keys
        )
        .select("*", F.inline("days"))
        .withColumns(models)
        .filter(units > 0)
        .dropna(subset=list(models))
        .groupBy("origin_date", "category")
        .agg(*alias_columns(n=F.count("*"), total_actual=F.sum(units), **wapes))
        .unpivot(
            ["origin_date", "category", "n", "total_actual"],
            list(models),
            "model_name",
            "wape_pct",
        )
        .select(
            "origin_date", "category", "model_name", "n", "total_actual", "wape_pct"
        )
    )


def prediction_status(df: DataFrame, settings: Settings) -> DataFrame:
    """Return a status per series in a fact table or request: ``ok`` if it can be forecast, otherwise the reason."""
    has_context = F.bool_or(
        settings.context.contains() & F.col("units_sold").isNotNull()
    )
    status = (
        F.when(F.col("n_horizon_days") == 0, "no_horizon")
        .when(F.col("n_context_days") < settings.min_context, "short_context")
        .otherwise("ok")
    )
    # Days before the context window only show that the series exists, so collapse them to one row before the shuffle.
    recent_day = F.when(
        F.col("sale_date") >= settings.context.first, F.col("sale_date")
    )
    return (
        df.filter(Period(settings.training_start, settings.holdout.last).contains())
        .groupBy(*SERIES_KEY, recent_day.alias("day"))
        .agg(has_context.alias("has_context"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count_if("has_context").alias("n_context_days"),
            F.count_if(settings.holdout.contains("day")).alias("n_horizon_days"),
        )
        .withColumn("status", status)
    )
