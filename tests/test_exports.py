"""Tests for the JSON exports as read by downstream consumers."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pytest

from pricelake.plans import archives, export
from pricelake.session import session_settings
from pricelake.sources.day_table import price_store
from pricelake.sources.json_files import JsonFormat, read_json_in_order
from tests.builders import TODAY, at, day, make_price_df, collect_sorted_rows, tables


def read_output_text(output_dir):
    return "".join(
        path.read_text(encoding="utf-8") for path in sorted(output_dir.glob("part-*"))
    )


def read_json_lines(output_dir):
    return [
        json.loads(line) for line in read_output_text(output_dir).split("\n") if line
    ]


def test_values_are_serialized_losslessly(spark, tmp_path):
    comment = 'Börse "📈"\r\n  \\ '
    inputs = tables(
        spark,
        security_master=[
            (1, "", "b ", True, None, comment),
            (2, None, None, True),
            (3, "x", "a"),
        ],
        security_prices=[
            (1, at(), 0.1 + 0.2),
            (1, at() + timedelta(milliseconds=500), 1e-7),
        ],
        security_distributions=[
            (1, 1, None, None, Decimal(0)),
            (2, 1, TODAY, None, Decimal("-.25")),
        ],
        security_values=[(1, day(-1), 30, Decimal("1234567890123456789012.000001"))]
        * 2,
    )
    counts = export.export_snapshot(inputs, str(tmp_path), at())
    assert list(counts.values()) == [2, 2, 1, 2, 2, 0]

    assert [list(row.values()) for row in read_json_lines(tmp_path / "securities")] == [
        [2, None, None, True, None, None],
        [1, "", "b ", True, None, comment],
    ]
    assert 'Börse \\"📈' in read_output_text(tmp_path / "securities")
    assert [
        (row["value_date"], row["price_lc"])
        for row in read_json_lines(tmp_path / "prices")
    ] == [
        ("2025-03-14T10:00:00", 0.1 + 0.2),
        ("2025-03-14T10:00:00.500000", 1e-7),
    ]
    assert [
        (row["ex_date"], row["amount"])
        for row in read_json_lines(tmp_path / "distributions")
    ] == [
        ("2025-03-14", "-0.250000"),
        (None, "0.000000"),
    ]
    assert (
        read_json_lines(tmp_path / "values")[1]["metric_value"]
        == "1234567890123456789012.000001"
    )
    summary_rows = collect_sorted_rows(
        export.describe_snapshot(inputs, str(tmp_path), at())
    )
    assert {("parameter_log", 0, 0, 0), ("securities", 2, 2, 5)} <= set(summary_rows)


def test_export_overwrites_partial_output(spark, tmp_path):
    (tmp_path / "latest_prices").mkdir()
    # Simulate a truncated part file left by an interrupted export.
    (tmp_path / "latest_prices" / "part-99999.json").write_text(
        '{"security_id": 9, "val'
    )
    dataset = export.latest_prices(tables(spark, security_prices=[(1, at(), 2.0)]))
    assert dataset.write(str(tmp_path)) == 1
    assert collect_sorted_rows(dataset.read(str(tmp_path))) == [(1, at(), 2.0, None)]


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "latest_prices").mkdir()
    (tmp_path / "latest_prices" / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export.latest_prices(tables(spark)).write(str(tmp_path))
    assert (tmp_path / "latest_prices" / "notes.txt").exists()


def test_row_order_and_positions_are_preserved_across_files_and_splits(spark, tmp_path):
    price_rows = [
        (security, at(minute), 1.0) for security in range(20) for minute in range(200)
    ]
    shuffled_rows = random.Random(6).sample(price_rows, len(price_rows))
    dataset = export.trailing_prices(tables(spark, security_prices=shuffled_rows), at())
    small_split_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_split_conf):
        dataset.write(str(tmp_path))
        actual = collect_sorted_rows(
            dataset.read_in_order(str(tmp_path)), "export_position", *dataset.order_by
        )
    expected = [
        (security, timestamp.isoformat()) for security, timestamp, _ in price_rows
    ]
    assert len(list((tmp_path / "prices").glob("part-*"))) > 1
    assert [
        tuple(row.values())[:2] for row in read_json_lines(tmp_path / "prices")
    ] == expected
    assert actual == [(position, *row) for position, row in enumerate(expected, 1)]


def test_change_export_reports_added_changed_and_removed_rows(spark, tmp_path):
    expired_row = (1, at(-1, -400), 1.0)
    unchanged_row = (2, at(), None, None, None)
    history_df = make_price_df(
        spark,
        [expired_row, unchanged_row, (3, at(), 3.0, "chf"), (5, at(0, -500), 5.0)],
    )
    writes = [expired_row, unchanged_row, (3, at(), 3.0, "CHF"), (4, at())]
    writes_df = make_price_df(spark, writes).selectExpr("*", "1 AS seq")
    store = price_store(spark, str(tmp_path / "store"), history=history_df)
    assert collect_sorted_rows(
        export.export_price_changes(store, writes_df, str(tmp_path), at())
    ) == [
        (1, expired_row[1], "removed", None, None, None, 1.0),
        (3, at(), "changed", 3.0, "CHF", None, 3.0),
        (4, at(), "added", None, None, None, None),
    ]


def test_restores_json_arrays_with_database_column_names(spark, tmp_path):
    price_rows = [(1, at(minute), 1.5, None, "Börse") for minute in range(7)]
    json_format = JsonFormat(arrays=True, database_names=True)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        counts = export.export_snapshot(
            tables(spark, security_prices=price_rows[::-1]),
            str(tmp_path),
            at(),
            json_format,
        )
    assert (counts["prices"], counts["values"]) == (7, 0)
    assert json.loads(read_output_text(tmp_path / "values")) == []
    column_names = ["SecurityID", "ValueDate", "PriceLC", "Currency", "Source"]
    assert json.loads(read_output_text(tmp_path / "prices")) == [
        dict(zip(column_names, (1, timestamp.isoformat(), *values)))
        for _, timestamp, *values in price_rows
    ]

    store = price_store(spark, str(tmp_path / "store"))
    archives.restore_prices({TODAY: str(tmp_path / "prices")}, store, json_format)
    assert collect_sorted_rows(store.read()) == price_rows


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    parts = [9, 10_001, 99_999, 100_000]
    for part in parts:
        (tmp_path / f"part-{part:05}-abc-c000.json").write_text(
            json.dumps({"id": part})
        )
    numbered_df = read_json_in_order(spark, str(tmp_path), spark.range(0).schema)
    assert collect_sorted_rows(numbered_df, "export_position", "id") == list(
        enumerate(parts, 1)
    )
