"""Train ARIMA models on daily series, producing one self-contained model row per series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import us_holiday
from shelfcast.functions.values import array_sum, or_zero
from shelfcast.functions.windows import day_number
from shelfcast.models.arima.orders import candidate_orders, search
from shelfcast.operators.cleaning import adjust_step_changes, clean_spikes_and_dips
from shelfcast.operators.decomposition import YEARLY_HARMONICS, with_seasonal_components
from shelfcast.operators.holidays import with_baseline, with_events
from shelfcast.operators.relational import alias_columns
from shelfcast.operators.series import (
    resample_daily,
    aggregate_daily_by_series,
    repartition_by_series,
)
from shelfcast.settings import MAX_ARIMA_ORDER, SERIES_KEY, ArimaOptions
from shelfcast.sources.shipping import ship_package

FITTED, FALLBACK = "fitted", "fallback"
# Minimum series length for an ARIMA fit, and the trailing window for the fallback mean forecast.
MIN_DAYS = 28

SUMMARY_COLUMNS = (
    "first_date",
    "last_date",
    "n_observed",
    "status",
    "p",
    "d",
    "q",
    "has_drift",
    "aic",
    "variance",
)

_SEARCH_RESULT_FIELDS = {
    "p": "long",
    "d": "long",
    "q": "long",
    "has_drift": "boolean",
    "aic": "double",
    "variance": "double",
    "log_likelihoods": "array<double>",
    "intercept": "double",
    "ar": "array<double>",
    "ma": "array<double>",
    "last_values": "array<double>",
    "last_errors": "array<double>",
}


def with_special_days(days: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Add each day's US ``holiday`` and, given the chain's calendar and a ``region`` column, its ``events``."""
    days = days.withColumn("holiday", us_holiday(F.col("sale_date")))
    if calendar is None:
        return days.withColumn("events", F.array().cast("array<string>"))
    return with_events(days, calendar)


def event_effect(events: Column) -> Column:
    """Sum a model row's learned effects for the given events; unknown events contribute 0."""
    return array_sum(
        events, lambda name: or_zero(F.try_element_at("event_effects", name))
    )


def _preprocess_series(
    daily: DataFrame,
    keys: Sequence[str],
    options: ArimaOptions,
    calendar: DataFrame | None,
) -> DataFrame:
    """Adjust ``units`` for ARIMA fitting. Holiday effects are removed first so they are not mistaken for spikes."""
    units = F.col("units")
    partitioned = repartition_by_series(
        daily.select(*keys, "sale_date", "units"), keys
    ).select("*", day_number())
    days = with_special_days(resample_daily(partitioned, keys), calendar)
    if not options.us_holidays:
        days = days.withColumn("holiday", F.lit(None).cast("string"))
    is_special = F.col("holiday").isNotNull() | (F.size("events") > 0)
    lift = F.when(is_special, units - F.col("baseline"))
    special_day = F.when(
        F.col("observed") & F.col("lift").isNotNull(),
        F.struct("day", "holiday", "events", "lift"),
    )
    days = with_baseline(days, is_special, keys, gapless=True).withColumn("lift", lift)
    days = days.withColumns(
        {
            "special_day": special_day,
            "units": units - or_zero(F.col("lift")),
            "spike": F.lit(0.0),
        }
    )
    if options.clean_spikes:
        days = clean_spikes_and_dips(days, keys, gapless=True)
        days = days.withColumns(
            {"spike": units - F.col("cleaned"), "units": F.col("cleaned")}
        )
    if options.adjust_steps:
        days = adjust_step_changes(days, keys).withColumn("units", F.col("adjusted"))
    if options.seasons:
        return with_seasonal_components(days, keys, options).withColumn(
            "units", units - F.col("weekly") - F.col("yearly")
        )
    return days.withColumns(
        {
            "weekly_profile": F.lit([0.0] * 7),
            "yearly_profile": F.lit([0.0] * 2 * YEARLY_HARMONICS),
        }
    )


def _estimate_special_day_effects(series: DataFrame) -> DataFrame:
    """Convert each series' ``special_days`` into maps from event and holiday names to their effects.

    A day's lift is split equally among its events. A holiday gets the residual lift after event effects. Each
    mean is shrunk by one pseudo-observation with zero lift, since a holiday is observed only once a year.
    """

    def build_effect_map(
        days: Column,
        get_names: Callable[[Column], Column],
        get_lift: Callable[[Column], Column],
    ) -> Column:
        def estimate_effect(name: Column) -> Column:
            matching_days = F.filter(
                days, lambda day: F.array_contains(get_names(day), name)
            )
            return array_sum(matching_days, get_lift) / (F.size(matching_days) + 1)

        names = F.array_distinct(F.flatten(F.transform(days, get_names)))
        return F.map_from_arrays(names, F.transform(names, estimate_effect))

    non_holidays = F.filter("special_days", lambda day: day["holiday"].isNull())
    holidays = F.filter("special_days", lambda day: day["holiday"].isNotNull())
    event_effects = build_effect_map(
        non_holidays,
        lambda day: day["events"],
        lambda day: day["lift"] / F.size(day["events"]),
    )
    holiday_effects = build_effect_map(
        holidays,
        lambda day: F.array(day["holiday"]),
        lambda day: day["lift"] - event_effect(day["events"]),
    )
    return series.withColumn("event_effects", event_effects).withColumn(
        "holiday_effects", holiday_effects
    )


def _search_orders(values_col: str, max_order: int, keep_errors: bool) -> Column:
    result_fields = _SEARCH_RESULT_FIELDS | (
        {"errors": "array<double>"} if keep_errors else {}
    )
    columns = list(result_fields)
    null_row = dict.fromkeys(result_fields)

    @F.pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in result_fields.items())
    )
    def search_orders(batch: pd.Series) -> pd.DataFrame:
        models = (
            search(series, max_order) if len(series) >= MIN_DAYS else None
            for series in batch
        )
        return pd.DataFrame([model or null_row for model in models], columns=columns)

    return search_orders(values_col)


def fit(
    daily: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    options: ArimaOptions = ArimaOptions(),
    calendar: DataFrame | None = None,
    keep_errors: bool = False,
) -> DataFrame:
    """Fit a model per series, returning one row each with everything needed to forecast.

    ``daily`` has one value of ``units`` per key and ``sale_date``. All steps share one shuffle by
    series. With the chain's event ``calendar``, the keys must include ``region``. A series that is
    too short or has no variance gets the status ``fallback`` and uses its recent mean. With ``keep_errors``,
    each row also includes all its one-step ``errors``, newest first and null on interpolated days.
    """
    ship_package(daily.sparkSession)
    series = (
        _preprocess_series(daily, keys, options, calendar)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                first_date=F.min("sale_date"),
                last_date=F.max("sale_date"),
                n_observed=F.count_if("observed"),
                values=F.sort_array(F.collect_list(F.struct("day", "units")))["units"],
                were_observed=F.sort_array(
                    F.collect_list(F.struct("day", "observed")), asc=False
                )["observed"],
                special_days=F.sort_array(F.collect_list("special_day")),
                spike_variance=F.avg(F.col("spike") * F.col("spike")),
                weekly_profile=F.first("weekly_profile"),
                yearly_profile=F.first("yearly_profile"),
            )
        )
        .withColumn("found", _search_orders("values", options.max_order, keep_errors))
        .withColumn("recent", F.slice(F.reverse("values"), 1, MIN_DAYS))
        .withColumn("level", array_sum(F.col("recent")) / F.size("recent"))
    )
    fallback = {
        "has_drift": F.lit(False),
        "variance": array_sum(
            F.col("recent"), lambda value: F.pow(value - F.col("level"), 2)
        )
        / F.size("recent"),
        "intercept": F.col("level"),
        **dict.fromkeys(("ar", "ma", "last_values", "last_errors"), F.array()),
    }
    errors = F.coalesce(
        "found.errors",
        F.transform(F.reverse("values"), lambda value: value - F.col("level")),
    )
    observed_errors = F.zip_with(
        errors, "were_observed", lambda error, was_observed: F.when(was_observed, error)
    )
    return _estimate_special_day_effects(series).select(
        *keys,
        "first_date",
        "last_date",
        "n_observed",
        F.when(F.col("found.aic").isNotNull(), FITTED)
        .otherwise(FALLBACK)
        .alias("status"),
        *(
            F.coalesce(F.col("found")[name], fallback.get(name, F.lit(None))).alias(
                name
            )
            for name in _SEARCH_RESULT_FIELDS
        ),
        F.lit(options.max_order).alias("max_order"),
        "spike_variance",
        "weekly_profile",
        "yearly_profile",
        "holiday_effects",
        "event_effects",
        *([observed_errors.alias("errors")] if keep_errors else []),
    )


def fit_with_events(
    fact: DataFrame, calendar: DataFrame, options: ArimaOptions = ArimaOptions()
) -> DataFrame:
    """Fit a model per series in ``fact``, with an effect for each event in its ``region``."""
    keys = (*SERIES_KEY, "region")
    return fit(aggregate_daily_by_series(fact, keys=keys), keys, options, calendar)


def explode_order_candidates(
    models: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return one row per model and candidate order searched. Fit statistics are null for fallback models."""
    # Candidates are sorted simplest first, so each model's candidates are a prefix of this list.
    orders = F.lit([list(order) for order in candidate_orders(MAX_ARIMA_ORDER)])
    p = F.col("candidate")[0].cast("long")
    q = F.col("candidate")[1].cast("long")
    d = or_zero(F.col("d"))
    n_parameters = p + q + 1 + ((d == 0) | F.col("has_drift")).cast("long")
    log_likelihood = F.col("log_likelihoods")[F.col("position")]
    is_best = p.eqNullSafe(F.col("p")) & q.eqNullSafe(F.col("q"))
    candidates = models.select("*", F.posexplode(orders).alias("position", "candidate"))
    return candidates.where(p + q <= F.col("max_order")).select(
        *keys,
        *alias_columns(
            p=p, q=q, d=d, n_parameters=n_parameters, log_likelihood=log_likelihood
        ),
        *alias_columns(aic=2 * n_parameters - 2 * log_likelihood, is_best=is_best),
    )


def diagnostics() -> list[Column]:
    """Return aggregate expressions for in-sample metrics over model rows."""
    is_fitted = F.col("status") == FITTED
    return alias_columns(
        n_series=F.count("*"),
        n_fitted=F.count_if(is_fitted),
        mean_aic=F.avg("aic"),
        mean_variance=F.avg(F.when(is_fitted, F.col("variance"))),
        drift_share=F.avg(F.when(is_fitted, F.col("has_drift").cast("double"))),
    )
