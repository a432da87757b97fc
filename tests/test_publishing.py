"""Tests for published catalog entries, as queried from a Spark session that does not use the library."""

from datetime import date
from pathlib import Path

from shelfcast.plans import publishing
from shelfcast.sources import tables
from shelfcast.sources.catalog import Catalog, table_query
from shelfcast.sources.warehouse import TableSpec
from tests.building import (
    make_df,
    count_scanned_partitions,
    stopped_at,
    collect_sorted_tuples,
)
from tests.odd_data import make_sale, write_tables

SPEC = TableSpec("area/sales", "Sales by day", partition_by="day")
ROWS = [(date(2025, month, 5), "first") for month in (1, 2, 3)]


def test_view_registered_via_sql_reads_latest_commit_and_prunes_partitions(
    spark, warehouse
):
    table = warehouse.table(SPEC).replace(make_df(spark, "day key", ROWS))
    Catalog(warehouse).publish("shop.sales", table_query(table))
    reader_session = spark.newSession()
    for statement in (
        Path(warehouse.root, "catalog/shop.sales.sql").read_text().split(";\n")
    ):
        reader_session.sql(statement)
    march_df = reader_session.sql("SELECT * FROM shop.sales WHERE day > '2025-03-02'")
    assert (
        collect_sorted_tuples(march_df) == ROWS[2:]
        and count_scanned_partitions(march_df) == 1
    )

    new_rows = [(date(2025, 1, 9), "second")]
    with stopped_at(SPEC, version=2):
        table.replace(make_df(spark, "day key", new_rows))
    assert collect_sorted_tuples(reader_session.table("shop.sales")) == ROWS
    table.replace(make_df(spark, "day key", new_rows)).retire(kept_versions=1)
    assert collect_sorted_tuples(reader_session.table("shop.sales")) == new_rows
    table.replace(table.read().limit(0)).retire(kept_versions=1)
    assert collect_sorted_tuples(reader_session.table("shop.sales")) == []


def test_publishing_is_idempotent_and_retains_only_latest_version(
    spark, tmp_path, settings, warehouse
):
    sales = [
        make_sale("S", "K", day, 1) for day in (date(2024, 12, 1), date(2025, 1, 20))
    ]
    data = {
        "sales_facts_raw": sales,
        "stores": [{"store_id": "S"}],
        "skus": [{"sku_id": "K"}],
    }
    data_dir = write_tables(tmp_path / "inputs", data)
    report = collect_sorted_tuples(publishing.publish_layers(spark, data_dir, settings))
    files_before = set(Path(warehouse.root).rglob("*"))
    assert (
        collect_sorted_tuples(publishing.publish_layers(spark, data_dir, settings))
        == report
    )
    assert set(Path(warehouse.root).rglob("*")) == files_before
    assert [
        path.name
        for path in Path(warehouse.table(tables.SALES_FACT).data_path).iterdir()
    ] == ["version=2"]
