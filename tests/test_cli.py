"""Test the CLI using the shared test SparkSession."""

from __future__ import annotations

import json
from uuid import uuid4

import pytest

from tallyhouse import cli
from tallyhouse.schemas import SALES_EXTRACTED
from tests.rows import CSV_HEADER, create_df, sale, values, write_rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def place(tmp_path):
    root_args = [
        f"--{zone}-root={tmp_path}/{zone}"
        for zone in ("data", "processed", "warehouse")
    ]
    database = f"cli_{uuid4().hex}"
    return [
        "--database",
        database,
        *root_args,
        "--environment=dev",
        "--run-time=2024-01-02",
    ]


def test_failed_quality_check_returns_exit_code_one(run, place, tmp_path, small_dir):
    (tmp_path / "empty.csv").write_text(CSV_HEADER)
    input_args = [
        "--csv",
        tmp_path / "empty.csv",
        "--lookup",
        f"{small_dir}/product_lookup.parquet",
    ]
    assert run("nightly", *place, *input_args) == (1, None)


def test_stream_processes_available_files_in_landing_directory(
    spark, run, small_dir, tmp_path
):
    write_rows(
        tmp_path / "sales_extracted" / "1.parquet", [sale(), sale()], SALES_EXTRACTED
    )
    command = ["stream", "facts", tmp_path, tmp_path / "warehouse"]
    with pytest.raises(ValueError, match="needs a product lookup"):
        run(*command)
    assert run(*command, "--lookup", f"{small_dir}/product_lookup.parquet") == (0, None)
    assert spark.read.parquet(f"{tmp_path}/warehouse/sales_fact").count() == 1


def test_query_writes_output_in_requested_format(run, small_dir, tmp_path):
    output_args = ["--output", tmp_path / "top", "--format", "csv"]
    assert run("query", "reports.top_products", small_dir, *output_args) == (
        0,
        {"rows_written": 100},
    )
    with pytest.raises(SystemExit):
        run("query", "reports.absent", small_dir)


def test_health_reports_failed_run_and_quality_check(run, place, tmp_path, capsys):
    (tmp_path / "empty.csv").write_text(CSV_HEADER)
    common_args = [*place, f"--logs-root={tmp_path}/logs"]
    assert run("extract", *common_args, "--csv", tmp_path / "empty.csv")[0] == 1
    assert cli.main(["health", *common_args]) == 0
    output_rows = map(json.loads, capsys.readouterr().out.splitlines())
    failures = {row["subject"]: row["failed_count"] for row in output_rows}
    assert failures == {"extract-sales-data": 1, "sales_extracted": 1}


def test_corrupt_warehouse_fails_integrity_check_until_repaired(
    spark, run, small_dir, tmp_path
):
    assert run("check", tmp_path)[0] == 1
    assert run("check", small_dir, "--faults", tmp_path / "faults")[0] == 1
    assert not spark.read.parquet(f"{tmp_path}/faults").isEmpty()
    assert run("repair", small_dir, tmp_path / "sound")[1]["stored_sales_fact"] > 0
    assert run("check", tmp_path / "sound")[0] == 0
