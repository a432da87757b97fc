"""Check that streaming jobs produce the same tables regardless of input batching, ordering or interruptions."""

import random
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shelfcast.settings import DEFAULTS, SERIES_KEY, Period
from shelfcast.sources import tables
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import jobs, sinks
from tests.building import make_df, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_sql
from tests.odd_data import make_edge_case_tables, write_table

N_FILES = 4
SALES_TABLES = ["sales_facts_raw"]


def write_stream_files(data_dir, streaming_tables, file_indices):
    """Split each streaming table's shuffled rows into files and write the given ones; write static tables in full."""
    for name, rows in make_edge_case_tables().items():
        path = data_dir / f"{name}.parquet"
        if name not in streaming_tables:
            write_table(path, name, rows)
            continue
        random.Random(0).shuffle(rows)
        path.mkdir(exist_ok=True)
        for index in file_indices:
            write_table(path / f"{index}.parquet", name, rows[index::N_FILES])


def test_late_rows_are_written_to_late_sales_table_exactly_once(
    spark, odd_dir, settings, warehouse
):
    for _ in range(2):
        jobs.stream_weekly_close(spark, odd_dir, settings)
    expected = run_sql(
        odd_dir,
        "FROM sales_facts_raw WHERE loaded_at >= date_trunc('week', sale_date) + INTERVAL 9 DAY",
    )
    assert_same_rows(warehouse.table(tables.LATE_SALES).read().toArrow(), expected)


def test_single_file_is_split_into_micro_batches_and_state_stays_within_context_window(
    spark, odd_dir, settings, warehouse
):
    jobs.stream_context_state(spark, odd_dir, settings)
    state = warehouse.table(tables.SERIES_CONTEXT)
    assert state.version().label != "batch-0"
    stored_df = spark.read.parquet(state.data_path)
    assert stored_df.groupBy(*SERIES_KEY).count().agg(F.max("count")).first()[0] <= 180


def test_single_series_batch_rewrites_one_bucket_and_keeps_state_size_stable(
    spark, warehouse
):
    columns = "store_id sku_id sale_date units_sold"
    days = Period.ending(DEFAULTS.cutoff, 37).dates()
    first_batch = make_df(
        spark,
        columns,
        [("S", f"K{sku}", day, 1) for sku in range(40) for day in days[:7]],
    )
    sinks.update_context(warehouse, 7, first_batch, "first")
    state = warehouse.table(tables.SERIES_CONTEXT)
    initial_files = set(state.read().inputFiles())
    state_sizes = []
    for day in days[7:]:
        sinks.update_context(
            warehouse, 7, make_df(spark, columns, [("S", "K0", day, 1)]), str(day)
        )
        state_sizes.append(
            sum(
                path.stat().st_size
                for path in Path(state.path).rglob("*")
                if path.is_file()
            )
        )
    assert len(initial_files - set(state.read().inputFiles())) == 1 < len(initial_files)
    assert max(state_sizes) < 1.01 * min(state_sizes)


@pytest.mark.parametrize("date_grain", ["month", "day"])
def test_history_lookup_for_late_row_reads_only_its_sale_date(
    spark, settings, date_grain
):
    days = Period.ending(DEFAULTS.cutoff, 40).dates()
    sales = make_df(
        spark,
        "store_id sku_id sale_date",
        [("S", sku, day) for sku in "AB" for day in days],
    )
    table = Warehouse.open(spark, replace(settings, date_grain=date_grain)).table(
        tables.SALES_VERSIONS
    )
    history = table.append(sales).contents()
    result = sinks.read_history_for_dates(
        history, make_df(spark, "sale_date", [(days[3],)])
    )
    assert collect_sorted_tuples(result) == [("S", "A", days[3]), ("S", "B", days[3])]
    [input_file] = result.inputFiles()
    stored_days = [row.sale_date for row in spark.read.parquet(input_file).collect()]
    assert stored_days == sorted(stored_days)
    assert sinks.read_history_for_dates(history, sales.limit(0)).collect() == []
