from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.expected import expected_sql
from shelfcast.plans import ingestion
from shelfcast.plans.workspace import Workspace
from shelfcast.sources import tables
from shelfcast.sources.inputs import Inputs, read_by_year, write_by_year
from shelfcast.sources.schemas import SchemaError
from tests.building import stopped_at
from tests.comparing import assert_same_rows, run_sql
from tests.odd_data import make_edge_case_tables, make_sale, write_tables


def assert_matches_expected_sql(df, data_dir, job):
    assert_same_rows(df.toArrow(), run_sql(data_dir, expected_sql()[job]))


def test_sales_round_trip_when_partitioned_by_year(spark, odd_dir, tmp_path):
    sales = Inputs(spark, odd_dir).sales
    landing_dir = tmp_path / "landing"
    write_by_year(sales, str(landing_dir))
    assert {path.name for path in landing_dir.glob("year=*")} == {
        f"year={year}" for year in range(2019, 2026)
    }
    assert (
        pq.read_metadata(next(landing_dir.glob("*/*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )
    assert_same_rows(read_by_year(spark, str(landing_dir)).toArrow(), sales.toArrow())


@pytest.mark.parametrize(
    "job",
    [
        ingestion.load_raw_layer,
        ingestion.validate_raw_sales,
        ingestion.curate_sales_fact,
    ],
)
def test_schema_mismatch_fails_before_any_write(spark, tmp_path, settings, job):
    data_dir = write_tables(
        tmp_path, {"sales_facts_raw": [make_sale("S", "K", date(2024, 1, 1), 1)]}
    )
    path = tmp_path / "sales_facts_raw.parquet"
    invalid = (
        pq.read_table(path)
        .drop_columns(["price", "units_sold"])
        .append_column("units_sold", pa.array(["1"]))
    )
    pq.write_table(invalid, path)
    with pytest.raises(
        SchemaError,
        match="units_sold should be bigint but is string; price .* is missing",
    ):
        job(spark, data_dir, settings)
    assert not (tmp_path / "warehouse").exists()


def test_curation_works_with_broadcast_joins_disabled(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_expected_sql(
        ingestion.curate_sales_fact(session, odd_dir), odd_dir, "curate_sales_fact"
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, odd_dir, settings, warehouse
):
    for _ in range(2):
        ingestion.validate_raw_sales(spark, odd_dir, settings)
    accepted_df = warehouse.table(tables.ACCEPTED_SALES).read().drop("n_superseded")
    quarantined_df = warehouse.table(tables.QUARANTINED_SALES).read().drop("outcome")
    assert_same_rows(
        accepted_df.union(quarantined_df).toArrow(),
        Inputs(spark, odd_dir).sales.toArrow(),
    )


def test_corrections_handle_out_of_order_duplicate_and_interrupted_merges(
    spark, odd_dir, settings
):
    workspace = Workspace(spark, odd_dir, settings)
    sales = ingestion.CorrectedSales(workspace)
    sales.load(workspace.sales)
    is_recent = F.dayofmonth("changed_at") > 2
    with stopped_at(tables.PENDING_CHANGES, version=2):
        sales.merge(workspace.corrections)
    sales.merge(workspace.corrections.filter(is_recent))
    with stopped_at(tables.CORRECTED_SALES, version=2, after_marker=True):
        sales.fold()
    sales.fold()
    for _ in range(2):
        sales.merge(workspace.corrections.filter(~is_recent))
    assert_matches_expected_sql(sales.read(), odd_dir, "merge_sales_corrections")


def test_sparse_corrections_do_not_rewrite_sales_table(
    spark, odd_dir, settings, warehouse
):
    for _ in range(2):
        ingestion.merge_sales_corrections(spark, odd_dir, settings)
    assert warehouse.table(tables.CORRECTED_SALES).version().number == 1


def test_refresh_loses_no_rows_when_load_arrives_in_two_parts(
    spark, tmp_path, settings
):
    data = make_edge_case_tables()
    last_load = [
        make_sale("S00", sku, date(2025, 6, 1), 5)
        for sku in ("K000", "K000", "K001", "unknown")
    ]
    for n_arrived in (1, 4, 4):
        sales = data["sales_facts_raw"][-500:] + last_load[:n_arrived]
        data_dir = write_tables(
            tmp_path / str(n_arrived), {**data, "sales_facts_raw": sales}
        )
        refreshed_df = ingestion.refresh_fact_incrementally(spark, data_dir, settings)
        assert_matches_expected_sql(
            refreshed_df, data_dir, "refresh_fact_incrementally"
        )


def test_refresh_resumes_without_rewriting_existing_files(
    spark, odd_dir, settings, warehouse
):
    with stopped_at(tables.INCREMENTAL_FACT, version=3):
        ingestion.refresh_fact_incrementally(spark, odd_dir, settings)
    table = warehouse.table(tables.INCREMENTAL_FACT)
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        refreshed_df = ingestion.refresh_fact_incrementally(spark, odd_dir, settings)
        assert_matches_expected_sql(refreshed_df, odd_dir, "refresh_fact_incrementally")
    assert files_before and files_before < set(table.read().inputFiles())


def test_refresh_picks_up_loads_that_arrive_between_runs(
    spark, odd_dir, tmp_path, settings
):
    initial = make_edge_case_tables()
    initial["sales_facts_raw"] = [
        row
        for row in initial["sales_facts_raw"]
        if row["loaded_at"] < datetime(2024, 11, 9)
    ]
    ingestion.refresh_fact_incrementally(
        spark, write_tables(tmp_path / "early", initial), settings
    )
    refreshed_df = ingestion.refresh_fact_incrementally(spark, odd_dir, settings)
    assert_matches_expected_sql(refreshed_df, odd_dir, "refresh_fact_incrementally")
