"""Check that a task that fails midway, as on executor loss, leaves no partial output once Spark retries it."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize
from shelfcast.sources.warehouse import TableSpec

N_ROWS = 40_000


def dying_once(rows):
    """Add the task ``attempt`` number as a column, and fail each task's first attempt after it emits its rows."""

    def fail_first_attempt(batches):
        attempt = TaskContext.get().attemptNumber()
        for batch in batches:
            yield batch.assign(attempt=attempt)
        if attempt == 0:
            raise OSError("simulated loss of a task")

    return rows.mapInPandas(
        fail_first_attempt, rows.withColumn("attempt", F.lit(0)).schema
    )


@pytest.fixture
def sales(spark):
    return spark.range(N_ROWS, numPartitions=2).withColumn(
        "day", F.lit(date(2025, 1, 31)) + F.expr("int(id % 2)")
    )


def assert_exactly_once_after_retry(rows):
    assert rows.agg(F.count("*"), F.count_distinct("id"), F.min("attempt")).first() == (
        N_ROWS,
        N_ROWS,
        1,
    )


def test_table_write_discards_output_of_failed_attempts(warehouse, sales):
    table = warehouse.table(
        TableSpec("sales", "Sales by day", partition_by="day", keeps_repeats=True)
    )
    assert_exactly_once_after_retry(table.replace(sales, widen=dying_once).read())


def test_materialize_discards_output_of_failed_attempts(sales):
    assert_exactly_once_after_retry(materialize(dying_once(sales)))
