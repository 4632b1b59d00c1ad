"""End-to-end CLI tests, from initial load to published export."""

import json

import pyarrow.parquet as pq
import pytest

from pricelake import cli, schemas
from pricelake.queries.sql import load_statement
from pricelake.sources.day_table import price_store
from tests.builders import TODAY, make_arrow_table, at, collect_sorted_rows, write
from tests.comparison import assert_same_rows, data_folder, run_sql


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a function that runs a CLI command in the test session and parses its JSON output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    return run_command


def test_query_command_writes_results_to_parquet(spark, run, tmp_path):
    folder = data_folder("sf0.001")
    expected = run_sql(folder, load_statement("price_gaps"))
    report = run("query", "price_gaps", "--tables", folder, "--out", tmp_path)
    assert report == {"rows": len(expected)}
    assert_same_rows(spark.read.parquet(str(tmp_path / "price_gaps")), expected)


def test_price_from_response_file_round_trips_through_export_and_restore(
    spark, run, tmp_path
):
    response_path = (
        tmp_path / "landing" / "feed_id=7" / "run_ts=20250314T100030" / "response.json"
    )
    response_path.parent.mkdir(parents=True)
    response_path.write_text('{"last": 8.5}', encoding="utf-8-sig")
    feed = (7, "quote", None, "Index", "EUR", "a")
    rows_by_table = {"security_master": [(1, None, "Index")], "feeds": [feed]}
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            tmp_path / f"{name}.parquet",
        )
    audit_args = ["--audit", tmp_path / "audit"]
    archive_dir = tmp_path / "responses"
    common_args = [
        "--tables",
        tmp_path,
        "--store",
        tmp_path / "store",
        "--as-of",
        at(0.5).isoformat(),
    ]

    run(
        "load-responses",
        "--landing",
        tmp_path / "landing",
        "--out",
        archive_dir,
        *audit_args,
    )
    run("collect-documents", *common_args, *audit_args, "--responses", archive_dir)
    run("export", *common_args, "--out", tmp_path / "out")
    export_arg = f"{TODAY}={tmp_path / 'out' / 'prices'}"
    assert run("restore", "--store", tmp_path / "restored", "--export", export_arg) == {
        "rows": 1
    }
    restored_store = price_store(spark, str(tmp_path / "restored"))
    assert collect_sorted_rows(restored_store.read()) == [(1, at(0), 8.5, "EUR", "a")]


def test_stream_processes_backlog_only_once(run, tmp_path):
    (tmp_path / "in").mkdir()
    observations = make_arrow_table(schemas.OBSERVATIONS, [write(1, at(), 1.0)])
    pq.write_table(observations, tmp_path / "in" / "1.parquet")
    command = [
        "stream",
        "jumps",
        "--landing",
        tmp_path / "in",
        "--out",
        tmp_path / "job",
    ]
    assert [run(*command), run(*command)] == [{"batches": 1}, {"batches": 0}]


def test_ticker_stream_accepts_source_option(spark, run, tmp_path):
    rows_by_table = {
        "security_master": [(1,)],
        "security_parameter_log": [(1, 20, "desk"), (1, 21, "S")],
    }
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            tmp_path / f"{name}.parquet",
        )
    (tmp_path / "in").mkdir()
    bars = make_arrow_table(schemas.BARS, [(1, at(), "S", "1m", at(), 1.0)])
    pq.write_table(bars, tmp_path / "in" / "1.parquet")
    path_args = [
        "--landing",
        tmp_path / "in",
        "--out",
        tmp_path / "job",
        "--store",
        tmp_path / "s",
    ]
    run("stream", "tickers", "--tables", tmp_path, *path_args, "--source", "desk")
    assert collect_sorted_rows(price_store(spark, str(tmp_path / "s")).read()) == [
        (1, at(), 1.0, None, "desk")
    ]
