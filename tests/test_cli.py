import pyarrow.parquet as pq
import pytest

from shelfcast import cli
from shelfcast.jobs import JOBS
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_spark", lambda: spark)


def test_jobs_lists_every_job_with_summary(capsys):
    cli.main(["jobs"])
    assert list(
        dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    ) == list(JOBS)


def test_describe_prints_details_for_every_job(capsys):
    for name in JOBS:
        cli.main(["describe", name])
        assert len(capsys.readouterr().out.splitlines()) > 2, name


def test_run_with_setting_overrides_writes_listable_and_queryable_table(
    odd_dir, tmp_path, capsys
):
    output_dir = str(tmp_path / "output")
    warehouse_dir = str(tmp_path / "warehouse")
    options = [
        "--cutoff",
        "2023-12-31",
        "--univariate-skus",
        "1",
        "--warehouse-dir",
        warehouse_dir,
        "--output",
        output_dir,
    ]
    cli.main(["run", "top_skus_by_rank", odd_dir, *options])
    result = pq.read_table(output_dir)
    assert (result.column_names, result.num_rows) == (
        ["sku_id", "rev_2023", "revenue_rank"],
        1,
    )
    cli.main(["tables", warehouse_dir])
    assert capsys.readouterr().out.startswith("training_top_skus")
    cli.main(["sql", warehouse_dir, "SELECT sku_id FROM training_top_skus"])
    assert result["sku_id"][0].as_py() in capsys.readouterr().out


def test_sql_queries_latest_run_through_view(spark, odd_dir, tmp_path, capsys):
    cli.main(["run", "latest_predictions", odd_dir, "--warehouse-dir", str(tmp_path)])
    spark.catalog.dropTempView("latest_predictions")
    capsys.readouterr()
    cli.main(["sql", str(tmp_path), "SELECT min(run_date) FROM latest_predictions"])
    assert "2025-01-15" in capsys.readouterr().out


def test_refresh_after_compaction_returns_same_totals(odd_dir, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    refresh_args = [
        "run",
        "refresh_fact_incrementally",
        odd_dir,
        "--warehouse-dir",
        warehouse_dir,
        "--output",
    ]
    cli.main([*refresh_args, str(tmp_path / "before")])
    cli.main(["compact", warehouse_dir])
    table_name, count_before, *_, count_after = capsys.readouterr().out.split()
    assert table_name == "curated_incremental_fact" and int(count_after) < int(
        count_before
    )
    cli.main([*refresh_args, str(tmp_path / "after")])
    assert_same_rows(
        pq.read_table(tmp_path / "after"), pq.read_table(tmp_path / "before")
    )


def test_model_options_are_passed_to_models(odd_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    cli.main(
        [
            "run",
            "auto_arima_order",
            odd_dir,
            "--max-order",
            "1",
            "--no-seasons",
            "--output",
            output_dir,
        ]
    )
    candidates = pq.read_table(output_dir).to_pandas()
    assert set(zip(candidates.p, candidates.q)) == {(0, 0), (0, 1), (1, 0)}


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["--trials", "2"], "does not take --trials"),
        (["--horizon", "1"], "at least a week"),
        ([], "nothing is stored"),
    ],
)
def test_invalid_usage_exits_with_error_message(
    odd_dir, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "forecast_arima",
                odd_dir,
                "--warehouse-dir",
                str(tmp_path),
                *arguments,
            ]
        )
    assert complaint in capsys.readouterr().err
