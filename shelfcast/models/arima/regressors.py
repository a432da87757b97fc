"""Regression with ARIMA errors: per-series models with promotion, price, weather and holiday covariates.

The covariate effects are estimated and subtracted first, so that a promotion is not removed
as a spike. The standard per-series model is then fitted to the residuals.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import finite, on_promotion, or_zero
from shelfcast.models.arima import forecasting, training
from shelfcast.operators.relational import alias_columns
from shelfcast.operators.series import aggregate_daily_by_series, repartition_by_series
from shelfcast.settings import SERIES_KEY, SERIES_DAY_KEY, ArimaOptions
from shelfcast.sources.scratch import materialize

# Ridge penalty per regressor: roughly (daily noise / plausible effect per unit of the regressor) squared.
PENALTIES = {"promo": 0.2, "log_price": 0.6, "temperature": 1600.0, "holiday_flag": 2.0}


def _daily_regressors() -> list[Column]:
    """Return aggregate expressions for the daily regressors; conflicting rows are averaged."""
    return alias_columns(
        promo=F.avg(on_promotion().cast("double")),
        log_price=F.avg(F.when(F.col("price") > 0, F.log("price"))),
        temperature=F.avg(finite(F.col("weather_temp_f"))),
        holiday_flag=F.avg(F.col("is_holiday").cast("double")),
    )


def _regressor_effect() -> Column:
    """Return a row's total regressor effect relative to the series' average day; missing regressors contribute 0."""
    terms = (
        F.col("slopes")[i] * (F.col(name) - F.col("centres")[i])
        for i, name in enumerate(PENALTIES)
    )
    return sum(or_zero(finite(term)) for term in terms)


def _fit_slopes(daily: DataFrame) -> DataFrame:
    """Fit each series' ``slopes`` on within-month variation, so that level and seasonality do not confound them."""
    penalty = np.diag(list(PENALTIES.values()))
    n_regressors = len(penalty)

    @F.pandas_udf("array<double>")
    def solve_ridge(moments: pd.Series) -> pd.Series:
        systems = np.nan_to_num(np.stack(moments), posinf=0.0, neginf=0.0).reshape(
            -1, n_regressors, n_regressors + 1
        )
        return pd.Series(
            list(
                (
                    np.linalg.pinv(systems[..., :n_regressors] + penalty)
                    @ systems[..., n_regressors:]
                )[..., 0]
            )
        )

    month_window = Window.partitionBy(*SERIES_KEY, F.trunc("sale_date", "month"))
    variables = [*PENALTIES, "units"]
    deviations = {
        f"_{name}": or_zero(F.col(name) - F.avg(name).over(month_window))
        for name in variables
    }
    moments = F.array(
        *(
            F.sum(F.col(f"_{row}") * F.col(f"_{column}"))
            for row in PENALTIES
            for column in variables
        )
    )
    return (
        repartition_by_series(daily)
        .withColumns(deviations)
        .groupBy(*SERIES_KEY)
        .agg(*alias_columns(moments=moments, centres=F.array(*map(F.avg, PENALTIES))))
        .select(*SERIES_KEY, solve_ridge("moments").alias("slopes"), "centres")
    )


def fit(fact: DataFrame, options: ArimaOptions = ArimaOptions()) -> DataFrame:
    """Fit a model per series in ``fact``, returning one row each with its ``slopes`` and ``centres``."""
    daily = aggregate_daily_by_series(fact, *_daily_regressors())
    coefficients = materialize(_fit_slopes(daily))
    residuals = daily.join(coefficients, list(SERIES_KEY)).withColumn(
        "units", F.col("units") - _regressor_effect()
    )
    return training.fit(residuals, options=options).join(coefficients, list(SERIES_KEY))


def forecast(
    models: DataFrame, future: DataFrame, end_date: date, level: float
) -> DataFrame:
    """Forecast the series-days of the ``future`` fact rows, which supply regressors but no units."""
    future_regressors = future.groupBy(*SERIES_DAY_KEY).agg(*_daily_regressors())
    matched_models = models.join(future_regressors, list(SERIES_KEY), "left_semi")
    bounds = forecasting.intervals(level)
    return (
        forecasting.forecast(matched_models, end_date)
        .join(future_regressors, list(SERIES_DAY_KEY))
        .withColumn("forecast_value", F.col("forecast_value") + _regressor_effect())
        .select(
            *SERIES_DAY_KEY,
            "forecast_value",
            bounds["prediction_interval_lower_bound"].alias("lower_bound"),
            bounds["prediction_interval_upper_bound"].alias("upper_bound"),
        )
    )
