"""Small DataFrame builders and helpers for operator unit tests."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.operators.series import aggregate_daily
from shelfcast.settings import DEFAULTS, Period
from shelfcast.sources.files import Folder
from shelfcast.sources.schemas import SCHEMAS_BY_TABLE
from shelfcast.sources.warehouse import TableSpec


def make_df(spark: SparkSession, columns: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from space-separated column names and row tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    )


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS_BY_TABLE[table_name])),
        SCHEMAS_BY_TABLE[table_name],
    )


def make_daily_series(
    spark: SparkSession,
    end_date: date = DEFAULTS.cutoff,
    **values_by_sku: Sequence[float | None],
) -> DataFrame:
    """Build one daily series ending on ``end_date`` per keyword, using the keyword as the SKU. None leaves a gap."""
    rows = [
        ("S", sku, day, None if value is None else float(value))
        for sku, series in values_by_sku.items()
        for day, value in zip(Period.ending(end_date, len(series)).dates(), series)
    ]
    return aggregate_daily(make_df(spark, "store_id sku_id sale_date units_sold", rows))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def count_scanned_partitions(df: DataFrame) -> int:
    """Count the partitions read by the Parquet scans of a DataFrame that has already been collected."""
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numPartitions").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


@contextmanager
def stopped_at(
    spec: TableSpec, version: int, after_marker: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a version's commit file is written, and expect the block to raise it."""
    original_write_text = Folder.write_text

    def failing_write_text(folder: Folder, name: str, text: str) -> None:
        should_fail = (
            folder.path.endswith(f"/warehouse/{spec.name}/commits")
            and name == f"{version}.json"
        )
        if after_marker or not should_fail:
            original_write_text(folder, name, text)
        if should_fail:
            raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Folder, "write_text", failing_write_text)
        yield
