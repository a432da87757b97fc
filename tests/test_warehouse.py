from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from shelfcast.settings import Period
from shelfcast.sources import files, scratch, sizes
from shelfcast.sources.schemas import SchemaError
from shelfcast.sources.warehouse import TableNotFound, TableSpec, Warehouse
from tests.building import (
    make_df,
    count_scanned_partitions,
    stopped_at,
    collect_sorted_tuples,
)

SPEC = TableSpec("area/sales", "Sales by day", partition_by="day", cluster_by=("key",))
JAN = date(2025, 1, 5)
LATE_JAN = date(2025, 1, 30)
FEB = date(2025, 2, 5)
ROWS = [(JAN, "b"), (LATE_JAN, "a"), (FEB, "c")]


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table(SPEC).replace(make_df(spark, "day key", ROWS), label="first")


def test_write_applies_partitioning_clustering_and_description(table):
    assert collect_sorted_tuples(table.read()) == sorted(ROWS, key=repr)
    assert table.periods() == [date(2025, 1, 1), date(2025, 2, 1)]
    assert table.version().description == "Sales by day"
    [january_file] = Path(table.path).glob("data/*/period=2025-01-01/*.parquet")
    assert pq.ParquetFile(january_file).read()["key"].to_pylist() == ["a", "b"]


def test_period_read_scans_only_matching_partitions(table):
    df = table.read(Period(date(2025, 1, 10), date(2025, 1, 31)))
    assert collect_sorted_tuples(df) == [(LATE_JAN, "a")]
    assert len(df.inputFiles()) == 1


@pytest.mark.parametrize(
    "condition", ["day = '2025-02-05'", "day > '2025-01-31'", "month(day) = 2"]
)
def test_downstream_date_filter_prunes_partitions(table, condition):
    df = table.read().filter(condition)
    assert (
        collect_sorted_tuples(df) == [(FEB, "c")] and count_scanned_partitions(df) == 1
    )


def test_old_versions_are_deleted_unless_written_by_another_application(
    table, monkeypatch
):
    monkeypatch.setattr(files, "_own_entries", defaultdict(set))
    for _ in range(4):
        table.replace(table.read())
    assert sorted(path.name for path in Path(table.data_path).iterdir()) == [
        "version=1",
        "version=4",
        "version=5",
    ]
    assert [version.number for version in table.history()] == [5, 4, 1]


def test_repeated_appends_keep_commit_marker_and_directory_count_bounded(
    spark, warehouse
):
    table = warehouse.table(replace(SPEC, max_pieces=3))
    for batch_id in range(9):
        snapshot = table.append(
            make_df(spark, "day key", [(JAN, str(batch_id))]), f"batch-{batch_id}"
        ).contents()
        assert (
            collect_sorted_tuples(snapshot.added().rows()) == [(JAN, str(batch_id))]
            and len(snapshot.folders) <= 3
        )
    assert table.read().count() == 9 and len(list(Path(table.data_path).iterdir())) <= 4


def test_table_keeps_original_partition_grain(spark, tmp_path):
    Warehouse(spark, tmp_path, "day").table(SPEC).replace(
        make_df(spark, "day key", ROWS[:2])
    )
    appended = (
        Warehouse(spark, tmp_path, "month")
        .table(SPEC)
        .append(make_df(spark, "day key", ROWS[2:]))
    )
    assert appended.periods() == [JAN, LATE_JAN, FEB]


def test_replace_keeps_previous_versions_readable(table):
    table.replace(table.read().filter("key = 'a'"), label="second")
    assert (table.read().count(), table.read(label="first").count()) == (1, 3)


def test_empty_table_preserves_schema(table):
    empty_df = table.replace(table.read().limit(0)).read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("day", "date"), ("key", "string")],
        0,
    )


def test_interrupted_append_is_atomic_and_retry_is_idempotent(spark, table):
    new_df = make_df(spark, "key day", [("d", JAN)])
    with stopped_at(SPEC, version=2):
        table.append(new_df, label="more")
    assert table.read().count() == 3
    table.append(new_df, label="more").append(new_df, label="more")
    assert collect_sorted_tuples(table.read()) == sorted([*ROWS, (JAN, "d")], key=repr)


def test_merge_rewrites_only_affected_partitions_and_can_empty_one(spark, table):
    january_files = set(table.read(Period(JAN, JAN)).inputFiles())
    table.merge(
        make_df(spark, "day key", [(FEB, "c")]),
        lambda target, deletes: target.exceptAll(deletes),
    )
    assert set(table.read().inputFiles()) == january_files


def test_snapshot_separates_appended_from_existing_rows_in_overlapping_partitions(
    spark, tmp_path, table
):
    snapshot = table.append(make_df(spark, "day key", [(FEB, "d")])).contents()
    assert collect_sorted_tuples(snapshot.added().rows()) == [(FEB, "d")]
    assert collect_sorted_tuples(
        snapshot.earlier().beside(snapshot.added()).rows()
    ) == [(FEB, "c")]
    daily_snapshot = (
        Warehouse(spark, tmp_path, "day")
        .table(SPEC)
        .replace(make_df(spark, "day key", ROWS))
        .contents()
    )
    assert collect_sorted_tuples(daily_snapshot.beside(snapshot.added()).rows()) == [
        (FEB, "c")
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows_and_labels(
    spark, table
):
    late_df = make_df(spark, "day key", [(JAN, "b")])
    february_files = (
        table.append(late_df, label="late").read(Period(FEB, FEB)).inputFiles()
    )
    compacted_version = table.compact().version()
    assert (
        len(compacted_version.folders) == 2
        and table.read(Period(FEB, FEB)).inputFiles() == february_files
    )
    assert collect_sorted_tuples(table.append(late_df, label="late").read()) == sorted(
        [*ROWS, (JAN, "b")], key=repr
    )
    assert table.compact().version() == compacted_version


def test_duplicate_rows_are_salted_across_write_tasks(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sizes, "MIN_BYTES_PER_SALT", 1024)
    duplicates = spark.range(3_000_000, numPartitions=12).selectExpr(
        "DATE '2025-01-05' AS day", "'a' AS key"
    )
    stored_df = (
        warehouse.table(replace(SPEC, keeps_repeats=True)).replace(duplicates).read()
    )
    rows_per_file = [
        row["count"]
        for row in stored_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 3_000_000 and max(rows_per_file) <= 2_000_000


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(SchemaError, match="key should be string but is bigint"):
        table.append(make_df(spark, "day key", [(JAN, 1)]))


def test_missing_table_or_label_raises(warehouse, table):
    with pytest.raises(TableNotFound):
        warehouse.table(TableSpec("other", "")).read()
    with pytest.raises(TableNotFound):
        table.read(label="never")


def test_materialize_writes_to_checkpoint_dir(spark):
    [path] = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
