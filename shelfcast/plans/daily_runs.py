"""Scheduled runs of the per-series models: weekly retraining and daily forecasting."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import explode_date_range
from shelfcast.models.arima import forecasting, training
from shelfcast.operators.series import aggregate_daily, aggregate_daily_by_series
from shelfcast.plans.datasets import store_selected_skus
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, SERIES_KEY, SERIES_DAY_KEY, Period, Settings
from shelfcast.sources import tables

RETRAIN_DAYS = 7
# A series with no observations in this many days before training is treated as discontinued.
ACTIVE_DAYS = 28


def _is_available_on(run_date: Column) -> Column:
    """Return a predicate for sales rows that are available as of the run date."""
    return (F.col("sale_date") < run_date) & (F.to_date("loaded_at") <= run_date)


class DailyRuns:
    """Manage daily forecast runs from ``settings.run_date`` onward, storing models and forecasts by date."""

    def __init__(self, workspace: Workspace):
        self.work = workspace
        self.settings = workspace.settings
        self.models = workspace.table(tables.WEEKLY_ARIMA_MODELS)
        self.forecasts = workspace.table(tables.DAILY_FORECASTS)

    @cached_property
    def _sales(self) -> DataFrame:
        selected_sales = self.work.loaded_fact.join(
            store_selected_skus(self.work), "sku_id", "left_semi"
        )
        return selected_sales.filter(F.col("sale_date") >= self.settings.training_start)

    def model_date(self, run_date: date) -> date:
        """Return the latest training date on or before the run date."""
        return run_date - timedelta(
            (run_date - self.settings.run_date).days % RETRAIN_DAYS
        )

    def _models_of(self, model_date: date) -> DataFrame:
        """Load the active series' models for a training date, training and storing them first if needed."""
        model_period = Period(model_date, model_date)
        if not self.models.has_write(str(model_date)):
            available_sales = self._sales.filter(
                _is_available_on(F.lit(model_date)) & F.col("units_sold").isNotNull()
            )
            active_series = (
                available_sales.filter(
                    F.col("sale_date") >= model_date - timedelta(ACTIVE_DAYS)
                )
                .select(*SERIES_KEY)
                .distinct()
            )
            history = aggregate_daily_by_series(available_sales).join(
                active_series, list(SERIES_KEY), "left_semi"
            )
            fitted_models = training.fit(history, options=self.settings.arima)
            self.models.replace_period(
                fitted_models.withColumn("model_date", F.lit(model_date)),
                model_period,
                str(model_date),
            )
        return self.models.read(model_period)

    def run(self, run_dates: Period) -> None:
        """Forecast the given run dates, overwriting stored runs. Runs that share models are batched into one job."""
        batch_start = run_dates.first
        while batch_start <= run_dates.last:
            batch_end = min(
                self.model_date(batch_start) + timedelta(RETRAIN_DAYS - 1),
                run_dates.last,
            )
            self.forecasts.replace_period(
                self._forecast(Period(batch_start, batch_end)),
                Period(batch_start, batch_end),
                f"{batch_start}/{batch_end}",
            )
            batch_start = batch_end + timedelta(1)

    def _forecast(self, run_dates: Period) -> DataFrame:
        model_date = self.model_date(run_dates.first)
        keys = ("run_date", *SERIES_KEY)
        run_date_col = explode_date_range(F.lit(run_dates.first), F.lit(run_dates.last))
        recent_sales = self._sales.filter(
            Period(model_date - timedelta(ACTIVE_DAYS), run_dates.last).contains()
        )
        observations = aggregate_daily(
            recent_sales.withColumn("run_date", run_date_col).filter(
                _is_available_on(F.col("run_date"))
            ),
            keys=keys,
        )
        models = forecasting.update_model_state(
            self._models_of(model_date).withColumn("run_date", run_date_col),
            observations,
            keys,
        )
        return (
            forecasting.forecast(
                models, F.date_add("run_date", self.settings.horizon - 1)
            )
            .filter(F.col("sale_date") >= F.col("run_date"))
            .select(
                "run_date",
                *SERIES_DAY_KEY,
                "model_date",
                F.col("last_date").alias("last_seen_date"),
                "forecast_value",
            )
        )

    def catch_up(self, end_date: date) -> None:
        """Backfill all runs from the first incomplete one through ``end_date``, inclusive."""
        completed_ranges = (
            version.label.split("/")
            for version in self.forecasts.history()
            if version.label
        )
        completed_dates = {
            day
            for date_range in completed_ranges
            for day in Period(*map(date.fromisoformat, date_range)).dates()
        }
        pending_dates = [
            day
            for day in Period(self.settings.run_date, end_date).dates()
            if day not in completed_dates
        ]
        if pending_dates:
            self.run(Period(pending_dates[0], end_date))


def daily_forecast_weekly_retrain(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: int = RETRAIN_DAYS + 1,
) -> DataFrame:
    """Run daily forecasts using the sales available as of each run date, retraining weekly.

    Training is expensive, so between retrains the models keep their coefficients and only update their state
    with new sales. Completed runs are skipped, so a scheduler can call this daily, incrementing ``days``
    each time. One row per run, active series of the top SKUs and day in the run's horizon.
    """
    runs = DailyRuns(Workspace(spark, data_dir, settings))
    run_dates = Period.starting(settings.run_date, days)
    runs.catch_up(run_dates.last)
    return runs.forecasts.read(run_dates)
