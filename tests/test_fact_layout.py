"""Tests for the file layout of large monthly partitions of the fact table. All stores and sales are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.plans import ingestion
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import Period
from shelfcast.sources import placement, sizes, tables
from tests.odd_data import make_sale, write_tables

STORES = [f"S{i:03}" for i in range(200)]
DAYS = list(Period(date(2025, 1, 1), date(2025, 1, 30)).dates())


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write one month of sales in arrival order, with one row group per day."""
    data = {
        "sales_facts_raw": [
            make_sale(store, sku, day, 1)
            for day in DAYS
            for store in STORES
            for sku in "AB"
        ],
        "stores": [{"store_id": store, "city": f"City {store}"} for store in STORES],
        "skus": [{"sku_id": sku} for sku in "AB"],
    }
    path = Path(
        write_tables(tmp_path_factory.mktemp("inputs"), data), "sales_facts_raw.parquet"
    )
    pq.write_table(pq.read_table(path), path, row_group_size=2 * len(STORES))
    return str(path.parent)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with lowered size thresholds, so the small input is read and written by multiple tasks."""
    monkeypatch.setattr(sizes, "MIN_BYTES_PER_SALT", 1)
    monkeypatch.setattr(placement, "MAX_ROWS_PER_TASK", 3000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    return session


def count_stores_per_file(table) -> list[int]:
    files = (
        path
        for folder in table.version().folders
        for path in Path(table.data_path, folder).glob("*.parquet")
    )
    return [
        len(pq.ParquetFile(path).read(["store_id"])["store_id"].unique())
        for path in files
    ]


def test_large_incremental_load_is_range_partitioned_by_store(
    session, data_dir, settings, warehouse
):
    totals = ingestion.refresh_fact_incrementally(session, data_dir, settings).collect()
    assert sorted(totals) == [(day, 400, 400, 400, 800) for day in DAYS]
    stores_per_file = count_stores_per_file(warehouse.table(tables.INCREMENTAL_FACT))
    # Only a store on a range boundary may span two files.
    assert sum(stores_per_file) < len(STORES) + len(stores_per_file)
    assert len(stores_per_file) == 4


def test_range_partitioning_spreads_duplicate_rows_across_tasks(session):
    df = session.range(24000, numPartitions=32).select(
        F.lit(DAYS[0]).alias("period"), F.lit("S").alias("store_id")
    )
    repartitioned_df = placement.repartition_by_sort_range(df, "period", "store_id")
    rows_per_task = dict(
        repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        sum(rows_per_task.values()) == 24000
        and max(rows_per_task.values()) < 2 * placement.MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    "stores_fit", [True, False], ids=["stores broadcast", "stores shuffled"]
)
def test_large_curated_fact_month_is_range_partitioned_by_store(
    session, data_dir, settings, warehouse, stores_fit
):
    if not stores_fit:
        session.conf.set(
            "spark.sql.autoBroadcastJoinThreshold",
            Path(data_dir, "stores.parquet").stat().st_size - 1,
        )
    stored_rows = ingestion.curate_sales_fact(session, data_dir, settings).collect()
    assert Counter(stored_rows) == Counter(
        Workspace(session, data_dir, settings).fact.collect()
    )
    stores_per_file = count_stores_per_file(warehouse.table(tables.SALES_FACT))
    assert sum(stores_per_file) < len(STORES) + len(stores_per_file)
    assert len(stores_per_file) == 4
