"""Generic DataFrame operations that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

OVERALL = "OVERALL"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``agg`` and ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns for large, frequently referenced expressions without letting the optimizer inline them.

    Predicate pushdown through ``withColumn`` copies the expression into every reference, and a few such
    layers make the plan too large to optimize. Filters on a generator's output are not pushed below it.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null join keys as equal."""
    right_key_names = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_names), conditions, how).drop(
        *right_key_names.values()
    )


def max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *extra_aggregates: Column,
) -> DataFrame:
    """Return the lexicographic maximum of the ``order_by`` columns per key, with nulls sorting lowest.

    Unlike a ranking window, an aggregate reduces a hot key map-side, before the shuffle.
    """
    aggregated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_best"), *extra_aggregates
    )
    return aggregated.select(*keys, "_best.*", *aggregated.columns[len(keys) + 1 :])


def aggregate_with_overall(
    df: DataFrame, column: str, aggregates: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by ``column`` and, in the same pass, add a rollup of all its values labeled ``OVERALL``."""
    grouped = df.groupingSets([[*within, column], [*within]], *within, column)
    totals = grouped.agg(F.grouping(column).alias("_pooled"), *aggregates)
    label = F.when(F.col("_pooled") == 1, OVERALL).otherwise(F.col(column))
    return totals.withColumn(column, label).drop("_pooled")


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank. Each task keeps only its local top ``n``."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(rank.alias(rank_column), "*")


def repeat_rows(df: DataFrame, count_column: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_column`` times. Large counts are split into chunks and distributed across tasks."""
    n_copies = F.col(count_column)
    chunks = df.filter(n_copies > 0).withColumn(
        "_start", F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(chunk)))
    )
    repartitioned = chunks.repartition(*chunks.columns)
    copies = F.array_repeat(
        F.lit(True), F.least(n_copies - F.col("_start"), F.lit(chunk)).cast("int")
    )
    return repartitioned.withColumn("_copy", F.explode(copies)).drop(
        count_column, "_start", "_copy"
    )


def with_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group total ``total_<column>``.

    A window over the group would sort the whole group in one task. Instead, the rows are
    range-partitioned, each partition is summed independently, and only the subtotals are combined.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        partitioned.groupBy(*group_keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *group_keys,
            "_range",
            *(
                (F.sum(name).over(group_window.orderBy("_range")) - F.col(name)).alias(
                    f"running_{name}"
                )
                for name in columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in columns
            ),
        )
    )
    running_window = (
        Window.partitionBy(*group_keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(running_window)
        for name in columns
    }
    return (
        join_null_safe(partitioned, offsets, [*group_keys, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )
