"""Merge-on-read application of back-office corrections to daily sales.

Corrections are few but touch nearly every date, so copy-on-write would rewrite the whole sales table. Instead,
the latest change per series and day is kept in a small table, which is merged with the sales at read time and
periodically compacted into them.

A corrected row records the change that set it, and a voided row is kept as a tombstone. A stale change that
arrives late is therefore ignored, which makes applying changes idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.relational import max_per_key
from shelfcast.sources.schemas import CORRECTIONS, MEASURES, SALES_KEY

# The first two columns determine which change is the latest; the rest are payload.
CHANGE_COLUMNS = ("changed_at", "change_id", "voided", *MEASURES)


def get_latest_changes(corrections: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the latest change for each series and day."""
    return max_per_key(corrections, SALES_KEY, CHANGE_COLUMNS, *extra_cols)


def to_merge_schema(sales: DataFrame) -> DataFrame:
    """Convert sales rows to the schema that corrections are merged into."""
    null_change_cols = (
        F.lit(None).cast(CORRECTIONS[name].dataType).alias(name)
        for name in ("changed_at", "change_id")
    )
    return sales.select(
        *SALES_KEY, *null_change_cols, F.lit(False).alias("voided"), *MEASURES
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes, replacing all rows of each changed series and day unless a later change is already stored."""
    is_original = F.col("change_id").isNull()
    unchanged = stored.filter(is_original).join(changes, list(SALES_KEY), "left_anti")
    return unchanged.unionByName(
        get_latest_changes(stored.filter(~is_original).unionByName(changes))
    )


def overlay(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the latest changes into ``sales``, which may be a projection of the sales columns, dropping voided rows."""
    replacements = changes.filter(~F.col("voided")).select(*sales.columns)
    return replacements.unionByName(sales.join(changes, list(SALES_KEY), "left_anti"))


def current_sales(stored: DataFrame) -> DataFrame:
    """Return the corrected sales without tombstones; ``change_id`` is null on rows that were never corrected."""
    return stored.filter(~F.col("voided")).select(*SALES_KEY, *MEASURES, "change_id")
