"""Error metrics as aggregate expressions.

The metrics aggregate actual/forecast *pairs*: rows with an ``actual``, one or more forecasts, and a
weight ``n_rows``, the number of identical pairs that the row represents. Using a count instead of
duplicate rows keeps a day that was delivered a million times from becoming a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import or_zero


def count(condition: Column | None = None) -> Column:
    """Count the pairs, optionally only those that match ``condition``."""
    if condition is None:
        return F.sum("n_rows")
    return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))


def total(value: Column) -> Column:
    """Sum ``value``, weighted by ``n_rows``."""
    return F.sum(value * F.col("n_rows"))


def mean(value: Column) -> Column:
    """Compute the mean of ``value``, weighted by ``n_rows`` and ignoring nulls."""
    return F.try_divide(total(value), count(value.isNotNull()))


def total_actual() -> Column:
    """Sum the actual units sold, which is the WAPE denominator."""
    return total(F.col("actual"))


def error(forecast: str = "predicted") -> Column:
    """Compute the signed error of a single pair; positive means over-forecasting."""
    return F.col(forecast) - F.col("actual")


def total_abs_error(forecast: str = "predicted") -> Column:
    """Sum the absolute errors, ignoring null forecasts."""
    return total(F.abs(error(forecast)))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return F.try_divide(100 * numerator, denominator)


def wape(forecast: str = "predicted") -> Column:
    """Compute the weighted absolute percentage error: total absolute error divided by total actuals."""
    return percent(total_abs_error(forecast), total_actual())


def mape(forecast: str = "predicted") -> Column:
    """Compute the mean absolute percentage error over pairs with positive actuals."""
    return 100 * mean(
        F.when(F.col("actual") > 0, F.abs(error(forecast)) / F.col("actual"))
    )


def smape(forecast: str = "predicted") -> Column:
    """Compute the symmetric mean absolute percentage error; a correct forecast of zero counts as zero error."""
    denominator = F.abs("actual") + F.abs(forecast)
    return 100 * mean(or_zero(F.try_divide(2 * F.abs(error(forecast)), denominator)))


def rmse(forecast: str = "predicted") -> Column:
    """Compute the root mean squared error, in units."""
    return F.sqrt(mean(error(forecast) * error(forecast)))


def bias(forecast: str = "predicted") -> Column:
    """Compute the mean error, in units; positive means over-forecasting."""
    return mean(error(forecast))


def pinball(actual: Column, forecast: Column, quantile: Column | float) -> Column:
    """Compute the pinball (quantile) loss of a single pair."""
    residual = actual - forecast
    return F.greatest(residual * quantile, residual * (quantile - 1))


def two_decimals(value: Column) -> Column:
    """Round half up to two decimals, removing floating-point noise first so summation order cannot affect ties."""
    return F.round(F.round(value, 9), 2)


def round_for_comparison(value: Column) -> Column:
    """Round a metric to the precision that reports use to detect ties."""
    return F.round(value, 6)
