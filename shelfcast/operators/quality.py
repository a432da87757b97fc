"""Validate sales, deduplicate them to one row per series and day, and track every rejected row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.relational import max_per_key, repeat_rows
from shelfcast.sources.schemas import MEASURES, SALES, SALES_KEY
from shelfcast.sources.scratch import materialize
from shelfcast.sources.sizes import repartition_by_date_range

# Deduplication keeps the row that sorts highest by these columns, compared in order.
DEDUP_ORDER = ("loaded_at", *MEASURES)


def with_validation_outcome(
    sales: DataFrame, stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Add ``outcome``: the first row-level check that fails, or null if the row is valid."""
    known_stores = stores.select("store_id", F.lit(True).alias("known_store"))
    known_skus = skus.select("sku_id", F.lit(True).alias("known_sku"))
    outcome = (
        F.when(F.col("known_store").isNull(), "unknown_store")
        .when(F.col("known_sku").isNull(), "unknown_sku")
        .when(F.col("units_sold").isNull(), "missing_units")
    )
    joined = sales.join(known_stores, "store_id", "left").join(
        known_skus, "sku_id", "left"
    )
    return joined.select(*SALES.names, outcome.alias("outcome"))


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Deduplicate valid rows by series and day, counting the dropped duplicates in ``n_superseded``."""
    valid_rows = repartition_by_date_range(validated.filter(F.col("outcome").isNull()))
    deduplicated = max_per_key(
        valid_rows, SALES_KEY, DEDUP_ORDER, (F.count("*") - 1).alias("n_superseded")
    )
    return deduplicated.select(*SALES.names, "n_superseded")


def get_rejected_rows(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the invalid and superseded rows, unchanged, with their ``outcome``.

    Only the few keys with duplicates are joined back. Exact duplicates of an accepted row are
    indistinguishable from it, so they are counted and all but one are emitted as superseded.
    """
    version = F.struct(*DEDUP_ORDER)
    duplicate_keys = accepted.filter(F.col("n_superseded") > 0).select(
        *SALES_KEY, version.alias("winner")
    )
    superseded_counts = (
        validated.filter(F.col("outcome").isNull())
        .join(materialize(duplicate_keys), list(SALES_KEY))
        .groupBy(*SALES.names)
        .agg(
            (F.count("*") - F.bool_or(version == F.col("winner")).cast("long")).alias(
                "n_copies"
            )
        )
    )
    superseded = repeat_rows(superseded_counts, "n_copies").withColumn(
        "outcome", F.lit("superseded")
    )
    return validated.filter(F.col("outcome").isNotNull()).unionByName(superseded)
