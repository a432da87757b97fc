"""Deterministic, bounded-size sampling for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def sample_keys(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct non-null values of a column, deterministically by hash."""
    keys = df.select(key).dropna().distinct()
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    # Pre-filter by hash so that each task does not send its own top ``limit`` rows to the final task.
    threshold = min(
        _HASH_RANGE * (2 * limit + 100) // max(keys.count(), 1), _HASH_RANGE
    )
    return keys.filter(key_hash < threshold).orderBy(key_hash, key).limit(limit)
