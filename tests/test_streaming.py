"""Test streaming jobs across micro-batches, restarts and batch replays."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricelake import schemas
from pricelake.operators.compaction import compact_prices
from pricelake.operators.prices import upsert_prices
from pricelake.sources import day_table
from pricelake.sources.day_table import price_store
from pricelake.streaming.alerts import JumpAlerts, SilenceAlerts, SourceHealth
from pricelake.streaming.collectors import DocumentPrices, TickerPrices
from pricelake.streaming.prices import CollectPrices, HighLowLast, LatestPrices
from tests.builders import (
    NAN,
    TODAY,
    make_arrow_table,
    at,
    data_files,
    day,
    make_df,
    make_price_df,
    collect_sorted_rows,
    minute_series,
    tables,
    write,
)


def ingest_batch(job, rows, crash=False):
    """Write one input file and run the job until all available data is processed.

    With ``crash``, the job first fails after writing its output but before Spark commits the
    batch, so that the batch is replayed on restart.
    """
    source_dir = Path(job.folder) / "arrivals"
    source_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(job.input_schema, rows), source_dir / file_name)
    if crash:
        apply_batch = job.apply_batch

        def apply_and_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise ConnectionError("simulated stop")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(job, "apply_batch", apply_and_fail)
            with pytest.raises(StreamingQueryException, match="simulated stop"):
                job.start(str(source_dir)).awaitTermination()
    job.start(str(source_dir)).awaitTermination()


def test_next_highest_price_is_restored_when_high_is_corrected(spark, tmp_path):
    previous_day_prices = minute_series([1.0, 2.0, 3.0, 4.0], days=-1)
    store = price_store(spark, str(tmp_path / "store"))
    store.load(
        make_price_df(spark, previous_day_prices + minute_series([5.0, 9.0, 1.0]))
    )
    files_before = data_files(tmp_path / "store" / "data" / f"day={day(-1)}")
    job = CollectPrices(store, str(tmp_path / "job"))

    first_batch = [write(1, at(3), 10.0), write(2, at(4), NAN)]
    ingest_batch(job, first_batch)
    assert collect_sorted_rows(store.read([TODAY]), "value_date", "price_lc") == [
        (at(2), 1.0),
        (at(3), 10.0),
    ]
    ingest_batch(job, [write(3, at(3), 4.0)], crash=True)
    ingest_batch(job, first_batch)
    assert [row[2] for row in collect_sorted_rows(job.result())] == [
        1.0,
        2.0,
        3.0,
        4.0,
        9.0,
        1.0,
        4.0,
    ]
    assert collect_sorted_rows(job.rejects.read(), "seq", "error") == [
        (2, "bad_number")
    ]
    assert files_before.items() <= data_files(tmp_path / "store").items()


def test_latest_prices_ignore_late_rows(spark, tmp_path):
    job = LatestPrices(
        make_price_df(spark, minute_series([1.0, 2.0]) + minute_series([7.0], 2)),
        str(tmp_path),
    )
    ingest_batch(job, [write(5, at(1), None), write(6, at(9), NAN)], crash=True)
    ingest_batch(
        job,
        [write(4, at(1), 3.0), write(7, at(0), 4.0), write(8, at(0), 5.0, security=3)],
    )
    ingest_batch(job, [write(9, at(1), 6.0, security=3)], crash=True)
    assert collect_sorted_rows(job.result(), "security_id", "price_lc") == [
        (1, None),
        (2, 7.0),
        (3, 6.0),
    ]


@pytest.mark.parametrize(("lateness", "old_days"), [(None, 1), ("2 days", 0)])
def test_high_low_last_publishes_only_changed_days(spark, tmp_path, lateness, old_days):
    job = HighLowLast(spark, str(tmp_path), lateness)
    ingest_batch(
        job,
        [
            write(1, at(0), 9.0),
            write(3, at(2), 5.0),
            write(9, at(-599), 1.0, security=2),
        ],
    )
    ingest_batch(
        job,
        [write(2, at(2), 1.0), write(4, at(1), 9.0), write(5, at(0, -90), 2.0)],
        crash=True,
    )
    assert collect_sorted_rows(job.result().filter(f"value_day = '{TODAY}'")) == [
        (1, TODAY, 9.0, at(1), 1.0, at(2), 5.0, at(2)),
        (2, TODAY, *(1.0, at(-599)) * 3),
    ]
    assert job.result().count() == 2 + old_days
    assert job.changes.read().filter("security_id = 2").count() == 1


def test_older_response_does_not_overwrite_newer_response(spark, tmp_path):
    inputs = tables(
        spark,
        security_master=[(1, None, "Index")],
        feeds=[(1, "quote", None, "Index", "EUR", "a")],
    )
    job = DocumentPrices(inputs, str(tmp_path))
    malformed_payload = (3, 1, at(5), "<html>")
    ingest_batch(job, [(1, 1, at(0.5), '{"last": 2}'), malformed_payload], crash=True)
    ingest_batch(job, [(2, 1, at(0.25), '{"last": 1}'), malformed_payload])
    assert collect_sorted_rows(job.result()) == [(1, at(0), 2.0, "EUR", "a", 1)]
    assert collect_sorted_rows(job.rejects.read(), "payload_id", "error") == [
        (3, "bad_payload")
    ]


def test_later_bar_without_close_retracts_price(spark, tmp_path):
    inputs = tables(
        spark,
        security_master=[(1,)],
        security_parameter_log=[(1, 20, "bar_feed"), (1, 21, "S")],
    )
    job = TickerPrices(
        inputs, price_store(spark, str(tmp_path / "store")), str(tmp_path / "job")
    )
    earlier_run, later_run = at(9.25), at(9.75)
    ingest_batch(
        job,
        [
            (1, earlier_run, "S", "1m", at(1), 1.0),
            (2, later_run, "S", "1m", at(1), 2.0),
        ],
    )
    assert collect_sorted_rows(job.result()) == [(1, at(9), 2.0, None, "bar_feed")]
    ingest_batch(job, [(3, later_run, "S", "1m", at(2), None)], crash=True)
    assert collect_sorted_rows(job.result()) == [(1, at(9), 1.0, None, "bar_feed")]
    ingest_batch(job, [(4, earlier_run, "S", "1m", at(2), NAN)])
    assert collect_sorted_rows(job.result()) == []


def test_ticker_stream_preserves_unrelated_prices(spark, tmp_path):
    parameter_log = [
        (n, *parameter) for n in (1, 2) for parameter in ((20, "desk"), (21, f"S{n}"))
    ]
    inputs = tables(
        spark, security_master=[(1,), (2,)], security_parameter_log=parameter_log
    )
    store = price_store(spark, str(tmp_path / "store"))
    unrelated_prices = minute_series([7.0], 2) + minute_series([8.0], 3)
    store.load(make_price_df(spark, minute_series([6.0]) + unrelated_prices))
    job = TickerPrices(inputs, store, str(tmp_path / "job"), source="desk")
    ingest_batch(job, [(1, at(0.5), "S1", "1m", at(), 1.0)])
    assert collect_sorted_rows(job.result()) == [
        (1, at(), 1.0, None, "desk"),
        *unrelated_prices,
    ]


def test_in_order_batch_does_not_read_ledger(spark, tmp_path):
    job = CollectPrices(
        price_store(spark, str(tmp_path / "store")), str(tmp_path / "job")
    )
    ingest_batch(
        job, [write(n, at(n), price) for n, price in enumerate([5.0, 9.0, 1.0, 4.0])]
    )
    for path in data_files(tmp_path / "job" / "ledger"):
        path.write_text("deliberately damaged, so that reading it would fail")
    ingest_batch(job, [write(4, at(0), 10.0), write(5, at(5), 2.0)])
    assert [row[2] for row in collect_sorted_rows(job.result())] == [10.0, 1.0, 2.0]


def test_out_of_order_batches_match_single_upsert(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(day_table, "MAX_SMALL_WRITES", 2)
    monkeypatch.setattr("pricelake.streaming.prices._MAX_LISTED_SECURITIES", 12)
    randrange = random.Random(20).randrange
    observations = [
        write(seq, at(randrange(8)), float(randrange(9)), security=randrange(20))
        for seq in range(300)
    ]
    history_df = make_price_df(spark, minute_series([3.0, 20.0, 19.0, 4.0, 5.0]))
    job = CollectPrices(
        price_store(spark, str(tmp_path / "store"), history_df), str(tmp_path / "job")
    )
    for batch_id, bounds in enumerate(
        [(0, 90), (200, 280), (90, 200), (280, 290), (290, 300)]
    ):
        job.apply_batch(
            make_df(spark, job.input_schema, observations[slice(*bounds)]), batch_id
        )
    expected_df = compact_prices(
        upsert_prices(history_df, make_df(spark, job.input_schema, observations))
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("collector", ["tickers", "documents"])
def test_equal_sized_batches_write_same_row_count_until_compaction(
    spark, tmp_path, monkeypatch, collector
):
    monkeypatch.setattr(day_table, "MAX_SMALL_WRITES", 3)
    inputs = tables(
        spark,
        security_master=[(1, None, "Index")],
        security_parameter_log=[(1, 20, "bar_feed"), (1, 21, "S")],
        feeds=[(1, "quote", None, "Index", "EUR", "a")],
    )
    store = price_store(spark, str(tmp_path / "store"))
    job, make_row = {
        "tickers": (
            TickerPrices(inputs, store, str(tmp_path)),
            lambda n: (n, at(n), "S", "1m", at(n), 1.0),
        ),
        "documents": (
            DocumentPrices(inputs, str(tmp_path)),
            lambda n: (n, 1, at(n), '{"last": 1}'),
        ),
    }[collector]
    rows_written = []
    for batch_id in range(5):
        files_before = data_files(tmp_path).keys()
        job.apply_batch(
            make_df(spark, job.input_schema, [make_row(batch_id)]), batch_id
        )
        rows_written.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in data_files(tmp_path) - files_before
            )
        )
    assert rows_written[0] == rows_written[1] == rows_written[2] < rows_written[3]
    assert collect_sorted_rows(job.result(), "value_date") == [
        (at(n),) for n in range(5)
    ]


def test_jump_alerts_are_emitted_once_and_ignore_late_rows(spark, tmp_path):
    job = JumpAlerts(spark, str(tmp_path))
    first_batch = [write(1, at(0), 100.0), write(2, at(5), 120.0), write(3, at(1), 1.0)]
    ingest_batch(job, first_batch)
    new_rows = [write(4, at(6), -1.0), write(5, at(5), 100.0), write(6, at(7), 109.0)]
    ingest_batch(job, first_batch + new_rows + new_rows, crash=True)
    assert collect_sorted_rows(job.result(), "seq", "previous_price") == [
        (2, 100.0),
        (5, 120.0),
    ]


def test_silence_alert_opens_on_inactivity_and_closes_when_prices_resume(
    spark, tmp_path
):
    job = SilenceAlerts(spark, str(tmp_path), timedelta(hours=3))
    first_batch = [write(1, at(0), 1.0), write(2, at(1), 1.0, security=2)]
    ingest_batch(job, first_batch)
    ingest_batch(job, [write(3, at(181), NAN)], crash=True)
    assert collect_sorted_rows(job.result()) == [(1, at(0), None)]
    ingest_batch(job, [*first_batch, write(4, at(181), 1.0, security=2)])
    assert job.alerts.read().count() == 1
    ingest_batch(job, [write(5, at(300), 1.0)])
    assert collect_sorted_rows(job.result()) == [(1, at(0), at(300))]


def test_source_health_counts_each_response_once(spark, tmp_path):
    job = SourceHealth(
        make_df(spark, schemas.FEEDS, [(1, "quote", *[None] * 3, "a")]), str(tmp_path)
    )
    failed_response = (1, 1, at(0), "body", "timeout")
    ingest_batch(job, [failed_response, failed_response, (2, 9, at(0), "")])
    ingest_batch(job, [failed_response, (3, 1, at(-1), "body")], crash=True)
    assert collect_sorted_rows(job.result()) == [
        ("a", at(-60), 1, 0, 0.0),
        *(("a", at(minute), 2, 1, 0.5) for minute in (-45, -30, -15)),
        ("a", at(0), 1, 1, 1.0),
        *(("unknown", at(minute), 1, 0, 0.0) for minute in (-45, -30, -15, 0)),
    ]
