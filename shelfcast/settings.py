"""Shared job configuration: date ranges, model parameters and storage locations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A series is one SKU in one store.
SERIES_KEY = ("store_id", "sku_id")
SERIES_DAY_KEY = (*SERIES_KEY, "sale_date")

# The shortest modeled series is four weeks long, which cannot support more coefficients.
MAX_ARIMA_ORDER = 7

# Allowed values of the enumerated settings.
CHOICES = {
    "date_grain": ("month", "day"),
    "fact_source": ("inputs", "curated", "incremental", "live"),
    "forecast_source": ("feeds", "models"),
    "quantile_model": ("fitted", "searched"),
}


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def starting(cls, first: date, days: int) -> Period:
        return cls(first, first + timedelta(days - 1))

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        return cls(last - timedelta(days - 1), last)

    @classmethod
    def of_year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def dates(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(self.days)]

    def contains(self, column: Column | str = "sale_date") -> Column:
        """Return a simple range predicate that Spark can push down to the Parquet scan."""
        return (F.col(column) if isinstance(column, str) else column).between(
            self.first, self.last
        )


@dataclass(frozen=True)
class ArimaOptions:
    """Options for fitting the per-series ARIMA models.

    Attributes:
        max_order: Upper bound on p + q in the order search.
        us_holidays: Estimate an effect for each US federal holiday.
        clean_spikes: Replace outliers (isolated spikes and dips) before fitting.
        adjust_steps: Adjust the history before a persistent level shift to the latest level.
        seasons: Estimate weekly seasonality, and yearly seasonality given two years of history.
        trend_weeks: Moving average window for the trend of a series without yearly seasonality.
        seasonal_trend_weeks: Trend window for a series with yearly seasonality. It should span a year, or the
            trend would absorb that seasonality. Set both windows equal to use one for every series length.
    """

    max_order: int = 5
    us_holidays: bool = True
    clean_spikes: bool = True
    adjust_steps: bool = True
    seasons: bool = True
    trend_weeks: int = 5
    seasonal_trend_weeks: int = 52

    def __post_init__(self) -> None:
        if min(self.trend_weeks, self.seasonal_trend_weeks) < 1:
            raise ValueError("a trend must span at least a week")
        if not 1 <= self.max_order <= MAX_ARIMA_ORDER:
            raise ValueError(f"max_order must lie between 1 and {MAX_ARIMA_ORDER}")


@dataclass(frozen=True)
class Budget:
    """Training limits for a quantile model. Training stops at either limit and keeps the best model so far.

    Attributes:
        max_passes: Maximum passes over the training examples, excluding the initialization pass.
        max_seconds: Wall-clock time after which no further pass is started.
    """

    max_passes: int = 4
    max_seconds: float = float("inf")

    def __post_init__(self) -> None:
        if self.max_passes < 1:
            raise ValueError("the budget must allow at least one pass")


@dataclass(frozen=True)
class Settings:
    """Configuration of a forecasting run. All periods are derived from the cutoff and shift with it.

    Attributes:
        cutoff: Last date of the training data.
        training_start: First date of the training data.
        horizon: Days to forecast, which is also the length of the holdout.
        context_days: Length of the quantile model's context window, in calendar days.
        min_context: Minimum days with a value in the context window for a series to be forecast.
        univariate_skus: Maximum revenue rank of the SKUs that get per-series models.
        covariate_stores: Number of stores selected for the quantile model.
        covariate_skus: Number of SKUs selected for the quantile model.
        skus_per_category: SKUs per category in the balanced selection.
        confidence_level: Coverage of the per-series prediction intervals.
        quantiles: Quantile levels to forecast, in ascending order. Must include the median.
        min_volume: Units sold above which a series is included in the reports on poor forecasts.
        first_tft_weight: Initial blend weight of the quantile model, used until there is accuracy history.
            The default is high because that model accounts for promotions.
        arima: Options for the per-series models.
        budget: Training limits for the quantile model.
        warehouse_dir: Root directory of the stored tables. If unset, each job call gets a new directory
            under ``spark.checkpoint.dir``.
        date_grain: Whether stored tables are partitioned by ``month`` or by ``day``.
        run_id: ID of an end-to-end or prediction run. Rerunning with the same ID resumes it.
        fact_source: Source of the sales fact: rebuilt by joining the ``inputs``, or read from the
            warehouse's ``curated``, ``incremental`` or ``live`` fact table.
        forecast_source: Forecasts that reports evaluate: the external ``feeds``, or those that this
            library's ``models`` stored in the warehouse.
        quantile_model: Stored quantile model used for predictions and explanations: ``fitted`` (default
            configuration) or ``searched`` (best model found by ``model_search``).
        trigger_seconds: Streaming trigger interval. With 0, a stream processes the available files and stops.
    """

    cutoff: date = date(2024, 12, 31)
    training_start: date = date(2020, 1, 1)
    horizon: int = 28
    context_days: int = 180
    min_context: int = 28
    univariate_skus: int = 200
    covariate_stores: int = 30
    covariate_skus: int = 100
    skus_per_category: int = 15
    confidence_level: float = 0.95
    quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)
    min_volume: int = 50
    first_tft_weight: float = 0.9
    arima: ArimaOptions = ArimaOptions()
    budget: Budget = Budget()
    warehouse_dir: str | None = None
    date_grain: str = "month"
    run_id: str | None = None
    fact_source: str = "inputs"
    forecast_source: str = "feeds"
    quantile_model: str = "fitted"
    trigger_seconds: int = 0

    def __post_init__(self) -> None:
        if self.training_start > self.cutoff:
            raise ValueError("training_start lies after the cutoff")
        if min(self.horizon, self.context_days) < 7:
            raise ValueError("horizon and context_days must each cover at least a week")
        if not all(0 < level < 1 for level in (self.confidence_level, *self.quantiles)):
            raise ValueError(
                "confidence_level and quantiles must lie strictly between 0 and 1"
            )
        if 0.5 not in self.quantiles or list(self.quantiles) != sorted(
            set(self.quantiles)
        ):
            raise ValueError("quantiles must ascend and include 0.5")
        if not 0 <= self.first_tft_weight <= 1:
            raise ValueError("first_tft_weight must lie between 0 and 1")
        if self.trigger_seconds < 0:
            raise ValueError("trigger_seconds must not be negative")
        for name, choices in CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(f"{name} must be one of {', '.join(choices)}")
        if not self.warehouse_dir and (self.fact_source, self.forecast_source) != (
            "inputs",
            "feeds",
        ):
            raise ValueError(
                "reading a stored fact or stored forecasts needs a warehouse_dir"
            )
        if not self.warehouse_dir and self.quantile_model == "searched":
            raise ValueError("using the winner of a search needs a warehouse_dir")

    @property
    def run_date(self) -> date:
        """The first forecast date."""
        return self.cutoff + timedelta(1)

    @property
    def ranking_year(self) -> int:
        """The last complete year as of the cutoff, whose revenue is used to select the series to model."""
        return self.run_date.year - 1

    @property
    def training(self) -> Period:
        """The training period."""
        return Period(self.training_start, self.cutoff)

    @property
    def context(self) -> Period:
        """The quantile model's context window for forecasting the holdout."""
        return Period.ending(self.cutoff, self.context_days)

    @property
    def validation(self) -> Period:
        """The validation period: the last ``horizon`` days of the training period."""
        return Period.ending(self.cutoff, self.horizon)

    @property
    def holdout(self) -> Period:
        """The holdout period after the cutoff, on which forecasts are evaluated."""
        return Period.starting(self.run_date, self.horizon)


DEFAULTS = Settings()
