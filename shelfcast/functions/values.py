"""Strict parsers for untrusted values. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(value: Column) -> Column:
    """Return whether the value is finite, or null for null input. NaN is false, as Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    """Cast the value to double, returning null if it is not finite."""
    number = value.cast("double")
    return F.when(is_finite(number), number)


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. A plain cast would also accept ``2025-1-2T03``."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``1d`` and ``0x1p3``."""
    return F.when(text.rlike(_DECIMAL_NUMBER), finite(text.try_cast("double")))


def on_promotion() -> Column:
    """Return whether a sales row is on promotion, treating a null flag as false."""
    return F.col("promo_flag").eqNullSafe(1)


def stable_mean(value: Column) -> Column:
    """Compute the mean, avoiding floating-point error when all values are identical."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def or_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def array_sum(
    values: Column, transform: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum the elements of an array, optionally applying ``transform`` to each one first."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + transform(value))


def array_literal(values: np.ndarray) -> Column:
    """Build a nested array of doubles from a single literal instead of one expression per element."""
    return F.from_json(
        F.lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )
