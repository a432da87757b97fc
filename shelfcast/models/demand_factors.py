"""Model demand as a product of store, SKU, weekday, month and promotion multipliers.

The multipliers are estimated by iterative proportional fitting, which gives the Poisson maximum-likelihood solution:
each factor in turn is scaled until its members' fitted units match their actual units. The fact table is scanned
once. Store and SKU multipliers stay distributed; only the 168 calendar cells are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import (
    array_literal,
    array_sum,
    clamp,
    on_promotion,
    or_zero,
)
from shelfcast.operators.relational import alias_columns
from shelfcast.settings import SERIES_KEY
from shelfcast.sources.scratch import IterationState, cached, materialize

# Calendar factors as (number of members, first member's label). A calendar cell combines one member of each.
CALENDAR_FACTORS = {"weekday": (7, 1), "month": (12, 1), "promo": (2, 0)}
_CALENDAR_SHAPE = tuple(size for size, _ in CALENDAR_FACTORS.values())
# Most stores list few SKUs, so alternating store and SKU updates converge slowly. Over-relaxing by this power of
# the update ratio, clamped to [0.5, 2], needs a third of the sweeps and still increases the likelihood.
OVER_RELAXATION = 0.6
SWEEPS_PER_ITERATION = 4
# Sweeps over the calendar factors, which run on the driver without scanning the data.
CALENDAR_SWEEPS = 1000


def _lookup_calendar_cell(cell_values: np.ndarray, cell_index: Column) -> Column:
    """Look up a calendar cell's value in an array indexed by weekday, month and promotion."""
    return array_literal(cell_values.ravel())[cell_index]


def _calendar_product(factors: list[np.ndarray]) -> np.ndarray:
    """Return the outer product of the three calendar factors, with one multiplier per calendar cell."""
    return np.einsum("i,j,k->ijk", *factors)


def _aggregate_series_cells(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per series, with its total ``units`` and its row count and units per calendar cell."""
    cell_index = (
        (F.col("day_of_week") - 1) * 12 + F.col("sale_month") - 1
    ) * 2 + on_promotion().cast("int")
    return (
        fact.filter(F.col("units_sold") >= 0)
        .groupBy(*SERIES_KEY, cell_index.cast("int").alias("kind"))
        .agg(*alias_columns(n_rows=F.count("*"), actual=F.sum("units_sold")))
        .groupBy(*SERIES_KEY)
        .agg(
            *alias_columns(
                units=F.sum("actual"),
                cells=F.collect_list(F.struct("kind", "n_rows", "actual")),
            )
        )
    )


def _exposure(factors: list[np.ndarray]) -> Column:
    """Return a series' expected units with its store and SKU multipliers set to 1."""
    cell_multipliers = _calendar_product(factors)
    return array_sum(
        F.col("cells"),
        lambda cell: cell["n_rows"]
        * _lookup_calendar_cell(cell_multipliers, cell["kind"]),
    )


def _fitted_units() -> Column:
    return F.sum(F.col("store") * F.col("sku") * F.col("exposure"))


def _rescale_multipliers(exposures: DataFrame, factor: str) -> DataFrame:
    """Rescale a factor's multipliers by each member's ratio of actual to fitted units, with over-relaxation."""
    ratio = or_zero(F.try_divide(F.sum("units"), _fitted_units()))
    step = ratio * F.pow(clamp(ratio, 0.5, 2.0), OVER_RELAXATION)
    return exposures.groupBy(f"{factor}_id").agg((F.max(factor) * step).alias(factor))


class _Multipliers:
    """Holds the store and SKU multipliers as two small DataFrames that are replaced on each sweep."""

    def __init__(self) -> None:
        self._scratch = {"sku": IterationState(), "store": IterationState()}
        self._tables: dict[str, DataFrame] = {}

    def added_to(self, series: DataFrame) -> DataFrame:
        for factor in self._scratch:
            table = self._tables.get(factor)
            series = (
                series.withColumn(factor, F.lit(1.0))
                if table is None
                else series.join(table, f"{factor}_id")
            )
        return series

    def sweep(self, exposures: DataFrame) -> None:
        for factor, state in self._scratch.items():
            self._tables[factor] = state.advance(
                _rescale_multipliers(self.added_to(exposures), factor)
            )


def _max_relative_error(exposures: DataFrame) -> float:
    """Return the maximum relative error between fitted and actual units over all stores and SKUs."""
    members = exposures.groupingSets([["store_id"], ["sku_id"]], *SERIES_KEY)
    relative_errors = members.agg(
        F.abs(F.try_divide(_fitted_units(), F.sum("units")) - 1).alias("mismatch")
    )
    return relative_errors.agg(or_zero(F.max("mismatch"))).first()[0]


def _fit_calendar(series: DataFrame) -> list[np.ndarray]:
    """Fit the calendar multipliers, holding the store and SKU multipliers fixed."""
    by_cell = series.select("*", F.inline("cells")).groupBy("kind")
    sums = np.zeros((2, np.prod(_CALENDAR_SHAPE)))
    for cell_index, *totals in by_cell.agg(
        F.sum(F.col("n_rows") * F.col("store") * F.col("sku")), F.sum("actual")
    ).collect():
        sums[:, cell_index] = totals
    exposure, actual = sums.reshape(2, *_CALENDAR_SHAPE)
    factors = [np.ones(size) for size in _CALENDAR_SHAPE]
    axes = range(len(_CALENDAR_SHAPE))
    for axis in [*axes] * CALENDAR_SWEEPS:
        other_axes = tuple(other for other in axes if other != axis)
        fitted = (exposure * _calendar_product(factors)).sum(axis=other_axes)
        factors[axis] = (
            factors[axis]
            * actual.sum(axis=other_axes)
            / np.where(fitted > 0, fitted, np.inf)
        )
    return factors


def demand_factors(
    fact: DataFrame, tolerance: float = 0.019, max_iterations: int = 100
) -> DataFrame:
    """Fit the model and return one row per factor and member, with its multiplier and its actual and fitted units.

    The fit converges once every member's fitted units are within a relative ``tolerance`` of its actual units.
    """
    cells = materialize(_aggregate_series_cells(fact))
    multipliers = _Multipliers()
    for _ in range(max_iterations):
        factors = _fit_calendar(multipliers.added_to(cells))
        with cached(
            cells.select(*SERIES_KEY, "units", _exposure(factors).alias("exposure"))
        ) as exposures:
            if _max_relative_error(multipliers.added_to(exposures)) <= tolerance:
                return _aggregate_factor_members(multipliers.added_to(cells), factors)
            for _ in range(SWEEPS_PER_ITERATION):
                multipliers.sweep(exposures)
    raise RuntimeError(
        f"demand factors did not converge within {max_iterations} iterations"
    )


def _aggregate_factor_members(
    series: DataFrame, factors: list[np.ndarray]
) -> DataFrame:
    """Aggregate the cells' row counts and units by member, for each of the five factors."""
    cell_index = F.col("kind")
    members = {
        "store": (F.col("store_id"), F.col("store")),
        "sku": (F.col("sku_id"), F.col("sku")),
    }
    for (name, (_, first_label)), positions, multipliers in zip(
        CALENDAR_FACTORS.items(), np.indices(_CALENDAR_SHAPE), factors
    ):
        member = (
            _lookup_calendar_cell(positions + first_label, cell_index)
            .cast("int")
            .cast("string")
        )
        members[name] = (
            member,
            _lookup_calendar_cell(multipliers[positions], cell_index),
        )
    entries = (
        F.struct(
            *alias_columns(factor=F.lit(name), member=member, multiplier=multiplier)
        )
        for name, (member, multiplier) in members.items()
    )
    fitted = (
        F.col("n_rows")
        * F.col("store")
        * F.col("sku")
        * _lookup_calendar_cell(_calendar_product(factors), cell_index)
    )
    return (
        series.select("*", F.inline("cells"))
        .select("n_rows", "actual", fitted.alias("fitted"), F.inline(F.array(*entries)))
        .groupBy("factor", "member")
        .agg(
            *alias_columns(
                n_rows=F.sum("n_rows"),
                actual_units=F.sum("actual"),
                fitted_units=F.sum("fitted"),
                multiplier=F.max("multiplier"),
            )
        )
    )
