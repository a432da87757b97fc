"""Deterministic bootstrap confidence interval for a ratio of sums, whose shuffle size does not grow with the data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.relational import alias_columns
from shelfcast.operators.series import repartition_by_series

_HASH_RANGE = 1 << 32
# The Poisson(1) CDF scaled to the hash range, truncated where a 32-bit draw can no longer distinguish it from 1.
_POISSON_CDF_THRESHOLDS = [
    round(_HASH_RANGE * prob)
    for prob in accumulate(1 / (math.e * math.factorial(k)) for k in range(12))
]


def _poisson_weight(*seed_cols: str) -> Column:
    draw = F.pmod(F.xxhash64(*seed_cols), F.lit(_HASH_RANGE))
    weight = F
    for k, threshold in enumerate(_POISSON_CDF_THRESHOLDS):
        weight = weight.when(draw < threshold, k)
    return weight.otherwise(len(_POISSON_CDF_THRESHOLDS))


def bootstrap_ratio_interval(
    df: DataFrame,
    group_col: str,
    keys: Sequence[str],
    level: float,
    replicates: int = 4000,
) -> DataFrame:
    """Return ``ratio`` = sum(numerator) / sum(denominator), its ``low`` and ``high`` bounds, and ``n_units`` per group.

    ``df`` has one row (sampling unit) per group and key. Each replicate gives every unit a Poisson weight
    (Hanley and MacGibbon, 2006). Weights are independent of other units, so tasks pre-aggregate their replicates
    before the shuffle. They are derived from hashes, so reruns and task retries give the same result.
    """
    is_original = F.col("replicate") == 0
    tail_prob = (1 - level) / 2
    resampled_ratio = F.when(~is_original, F.col("ratio"))
    ratio = F.try_divide(
        F.sum(F.col("times") * F.col("numerator")),
        F.sum(F.col("times") * F.col("denominator")),
    )
    return (
        repartition_by_series(df, keys)
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
        .withColumn(
            "times",
            F.when(is_original, 1).otherwise(_poisson_weight(*keys, "replicate")),
        )
        .groupBy(group_col, "replicate")
        .agg(*alias_columns(n_units=F.count("*"), ratio=ratio))
        .groupBy(group_col, "n_units")
        .agg(
            F.max(F.when(is_original, F.col("ratio"))).alias("ratio"),
            *alias_columns(
                low=F.percentile(resampled_ratio, tail_prob),
                high=F.percentile(resampled_ratio, 1 - tail_prob),
            ),
        )
    )
