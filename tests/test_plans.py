"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import JOBS
from shelfcast.models.arima import forecasting, training
from shelfcast.operators.series import aggregate_daily
from shelfcast.plans import accuracy, demand, monitoring, series
from shelfcast.plans.workspace import Workspace
from shelfcast.session import REQUIRED_CONF
from shelfcast.settings import DEFAULTS
from tests.odd_data import write_tables

REPORT_MODULES = {module.__name__ for module in (accuracy, demand, monitoring, series)}
REPORT_JOBS = [name for name, job in JOBS.items() if job.__module__ in REPORT_MODULES]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(
    spark, odd_dir, plan_of, job
):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop",
        plan_of(JOBS[job](spark, odd_dir)),
    )


def test_holdout_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, plan_of
):
    plan = plan_of(accuracy.wape_by_category(spark, odd_dir), "formatted")
    assert (
        "GreaterThanOrEqual(sale_date,2025-01-01)" in plan
        and "EqualTo(run_date,2025-01-01)" in plan
    )
    assert (
        "ReadSchema: struct<sale_date:date,store_id:string,sku_id:string,units_sold:bigint>"
        in plan
    )


def test_fitting_uses_two_shuffles_and_one_python_udf(spark, odd_dir, plan_of):
    plan = plan_of(
        training.fit(aggregate_daily(Workspace(spark, odd_dir, DEFAULTS).fact))
    )
    assert [
        plan.count(node)
        for node in ("Exchange hashpartitioning", "- Sort ", "ArrowEvalPython")
    ] == [2, 2, 1]


def test_forecasting_uses_no_shuffle_or_python_udf(spark, odd_dir, plan_of):
    schema = training.fit(
        aggregate_daily(Workspace(spark, odd_dir, DEFAULTS).fact)
    ).schema
    plan = plan_of(
        forecasting.build_forecast_table(spark.createDataFrame([], schema), 28, [0.95])
    )
    assert not re.search("Exchange|Python", plan)


def test_dimension_joins_respect_broadcast_threshold(spark, odd_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in plan_of(
        Workspace(session, odd_dir, DEFAULTS).fact.agg(F.max("category"))
    )


def test_skewed_store_partition_is_split_when_stores_cannot_be_broadcast(
    spark, tmp_path, plan_of
):
    stores = [{"store_id": f"S{i}"} for i in range(200)]
    data_dir = write_tables(tmp_path, {"stores": stores, "skus": [{"sku_id": "K"}]})
    session = spark.newSession()
    for name in REQUIRED_CONF:
        session.conf.unset(name)
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    workspace = Workspace(session, data_dir, DEFAULTS)
    sales = session.range(60_000, numPartitions=6).selectExpr(
        "'S' || if(id % 3 = 0, 0, id % 200) AS store_id", "id"
    )
    totals = (
        sales.join(workspace.stores, "store_id").groupBy("store_id").agg(F.sum("id"))
    )
    assert len(totals.collect()) == 200
    assert "skew=true" in plan_of(totals)


def test_workspace_preserves_explicit_session_conf(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    Workspace(session, odd_dir, DEFAULTS)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_initial_partition_count_grows_for_large_input_and_resets_for_small(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.session.INPUT_BYTES_PER_PARTITION", 256)
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    Workspace(session, odd_dir, DEFAULTS)
    assert int(session.conf.get(conf_key)) > int(
        session.conf.get("spark.sql.shuffle.partitions")
    )
    Workspace(session, tmp_path, DEFAULTS)
    assert (
        session.conf.get(conf_key, None) is None
        and session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    )


def test_large_rows_are_sent_to_python_in_small_arrow_batches(spark, odd_dir):
    session = Workspace(spark.newSession(), odd_dir, DEFAULTS).spark
    df = session.range(200, numPartitions=1).select("id", F.array_repeat("id", 10_000))
    assert (
        df.mapInArrow(
            lambda batches: (batch.select(["id"])[:1] for batch in batches), "id long"
        ).count()
        >= 7
    )
