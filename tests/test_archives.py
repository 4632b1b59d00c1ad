"""Tests for loading response files, merging bar histories and restoring prices from exports."""

import json
from datetime import datetime

import pytest

from pricelake import schemas
from pricelake.plans import archives
from pricelake.sources.day_table import price_store
from tests.builders import NAN, at, day, make_df, collect_sorted_rows

RUN_PARTITION = "run_ts=20250314T154000"


def test_load_responses_is_idempotent(spark, tmp_path):
    # Synthetic files with deliberately invalid bytes and paths.
    valid_files = {
        f"feed_id=7/{RUN_PARTITION}/response.html": b"\xef\xbb\xbfB\xf6rse\r\n\xf0\x9f\x93",
        f"feed_id=008/{RUN_PARTITION}/response.json": b"{}",
    }
    invalid_paths = [
        f"feed_id=7/{RUN_PARTITION}/response.html.tmp",
        f"feed_id=7/{RUN_PARTITION}/Response.xml",
        f"feed_id=old 7%20é/{RUN_PARTITION}/response.xml",
        f"feed_id={'9' * 19}/{RUN_PARTITION}/response.xml",
        "feed_id=7/run_ts=20250231T154000/response.xml",
        f"copy/feed_id=7/{RUN_PARTITION}/response.xml",
        "notes.txt",
        f"feed_id=7/{RUN_PARTITION}/.response.html.tmp",
        f"feed_id=7/{RUN_PARTITION}/.response.html.crc",
        f"feed_id=7/{RUN_PARTITION}/_response.json",
        f"feed_id=7/{RUN_PARTITION}/response.xml._COPYING_",
        f"feed_id=7/{RUN_PARTITION}/response 15:40.html",
        "_tmp/15:40/[response].xml",
    ]
    landing_dir = tmp_path / "landing zone"
    for path, content in {
        **valid_files,
        **dict.fromkeys(invalid_paths, b"x"),
        "feed_id=9/empty": b"",
    }.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content)

    archive = archives.response_archive(spark, str(tmp_path / "responses"))
    for _ in range(2):
        outcomes = archives.load_responses(
            str(landing_dir), archive, str(tmp_path / "audit")
        )
    assert set(collect_sorted_rows(archive.read())) == {
        (
            path,
            feed_id,
            datetime(2025, 3, 14, 15, 40),
            len(content),
            content.decode(errors="replace"),
        )
        for (path, content), feed_id in zip(valid_files.items(), [7, 8])
    }
    assert set(collect_sorted_rows(outcomes.rejected())) == {
        (path, None, None, 1, None, "bad_path") for path in invalid_paths
    }
    archives.load_responses(
        str(landing_dir), archive, str(tmp_path / "audit"), datetime(2999, 1, 1)
    )
    assert outcomes.all().isEmpty()

    payloads_df = archives.to_payloads(archive.read())
    assert payloads_df.select("payload_id").distinct().count() == 2
    assert [body[0] for (body,) in collect_sorted_rows(payloads_df, "body")] == [
        "B",
        "{",
    ]


def test_archive_bars_is_order_independent_and_idempotent(spark, tmp_path):
    first_run = [
        (1, at(10), "S", "1m", at(0), 1.0),
        (2, at(10), "S", "1d", at(0, -1), 5.0),
    ]
    second_run = [
        (3, at(20), "S", "1m", at(0), 2.0),
        (4, at(20), "S", "1d", at(0, -1), 5.0),
    ]
    third_run = [
        (5, at(30), "S", "1m", at(0), 1.0),
        (6, at(30), "S", "1d", at(0, -1), NAN),
    ]
    archive = archives.bar_archive(spark, str(tmp_path))
    for bar_rows in (third_run, first_run, second_run, first_run):
        archives.archive_bars(make_df(spark, schemas.BARS, bar_rows), archive)
    assert collect_sorted_rows(archive.read().drop("bar_id")) == [
        ("S", "1d", at(0, -1), 5.0, at(10), at(20), False),
        ("S", "1m", at(0), 1.0, at(10), at(30), True),
    ]


def write_export(path, rows):
    records = [dict(zip(schemas.PRICE_COLUMNS, row)) for row in rows]
    text = json.dumps(records, default=datetime.isoformat, ensure_ascii=False, indent=4)
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_restore_prefers_latest_export(spark, tmp_path):
    oldest_row = (1, at(0.005, -500), 0.1, "CHF", "Börse")
    corrected_row = (1, at(0, -200), None, None, None)
    exports = {
        day(0): write_export(tmp_path / "new.json", [corrected_row]),
        day(-150): write_export(
            tmp_path / "old.json", [oldest_row, (1, at(0, -200), 9.0, "CHF", "a")]
        ),
        day(-300): write_export(tmp_path / "empty.json", []),
    }
    store = price_store(spark, str(tmp_path / "store"))
    restored_df = archives.restore_prices(exports, store)
    assert collect_sorted_rows(restored_df) == [
        (*oldest_row, day(-150), 1),
        (*corrected_row, day(0), 2),
    ]
    assert collect_sorted_rows(store.read()) == [oldest_row, corrected_row]


def test_restore_fails_on_corrupt_export(spark, tmp_path):
    # Synthetic export truncated in the middle of a JSON object.
    (tmp_path / "cut.json").write_text('[{"security_id": 1, "value_da')
    store = price_store(spark, str(tmp_path / "store"))
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        archives.restore_prices({day(0): str(tmp_path / "cut.json")}, store)
    assert store.read().isEmpty()
