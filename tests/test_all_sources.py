"""Tests for the job that streams bars, responses and price writes into one store."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricelake import schemas
from pricelake.sources.day_table import price_store
from pricelake.streaming.all_sources import INPUTS, AllSources
from tests.builders import (
    NAN,
    make_arrow_table,
    at,
    data_files,
    day,
    make_price_df,
    collect_sorted_rows,
    minute_series,
    tables,
    write,
)


@pytest.fixture
def job_on(spark, tmp_path):
    """Return a factory that seeds a store and builds a job for one security with a ticker and a feed."""

    def make_job(stored_rows):
        inputs = tables(
            spark,
            security_master=[(1, None, "Index")],
            security_parameter_log=[(1, 20, "wire"), (1, 21, "S")],
            feeds=[(1, "quote", None, "Index", "EUR", "page")],
        )
        store = price_store(spark, str(tmp_path / "store"))
        store.load(make_price_df(spark, stored_rows))
        return AllSources(inputs, store, str(tmp_path / "job"), source="wire")

    return make_job


def ingest_batch(job, twice=False, **rows_by_table):
    """Write and process one file per input. ``twice`` replays the batch to simulate a restart."""
    landing_dir = Path(job.folder) / "arrivals"
    for name in INPUTS.values():
        (landing_dir / name).mkdir(parents=True, exist_ok=True)
        path = landing_dir / name / f"{len(data_files(landing_dir / name))}.parquet"
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], rows_by_table.get(name, ())), path
        )
    apply_batch = job.apply_batch

    def apply_twice(batch, batch_id):
        apply_batch(batch, batch_id)
        apply_batch(batch, batch_id)

    with pytest.MonkeyPatch.context() as patch:
        if twice:
            patch.setattr(job, "apply_batch", apply_twice)
        job.start(str(landing_dir)).awaitTermination()


def test_write_order_takes_precedence_over_arrival_order(job_on):
    job = job_on(minute_series([5.0]))
    run_ts = at(0.5)
    malformed_payload = (2, 1, at(0.5), "<html>")
    ingest_batch(
        job,
        payloads=[(1, 1, run_ts, '{"last": 2}'), malformed_payload],
        observations=[
            write(1, at(0), 3.0, run=at(0.25)),
            write(2, at(0), NAN, run=run_ts),
        ],
    )
    ingest_batch(
        job,
        bars=[(1, run_ts, "S", "1m", at(), 1.0)],
        payloads=[malformed_payload],
        twice=True,
    )
    assert collect_sorted_rows(job.result()) == [
        (1, at(0), 2.0, "EUR", "page", "documents", run_ts)
    ]
    assert collect_sorted_rows(job.rejects(), "origin", "error") == [
        ("backlog", "bad_number"),
        ("documents", "bad_payload"),
    ]


def test_retracting_a_price_restores_the_stored_row(job_on, tmp_path):
    job = job_on(
        minute_series([1.0, 2.0, 3.0, 4.0], days=-1)
        + minute_series([9.0, 7.0, 1.0, 4.0])
    )
    previous_day_files = data_files(tmp_path / "store" / "data" / f"day={day(-1)}")

    def collect_current_day_prices():
        return [row[2] for row in collect_sorted_rows(job.result())][4:]

    ingest_batch(
        job,
        bars=[(1, at(0.5), "S", "1m", at(-2), 5.0), (2, at(4), "T", "1m", at(), 1.0)],
    )
    assert collect_current_day_prices() == [7.0, 1.0, 4.0]
    assert collect_sorted_rows(job.rejects(), "run_ts", "error") == [(at(4), "no_data")]
    ingest_batch(
        job,
        bars=[(3, at(0.5), "S", "1m", at(-1), None), (4, at(4), "S", "1d", at(), 3.0)],
    )
    assert collect_current_day_prices() == [9.0, 1.0, 3.0]
    assert collect_sorted_rows(job.result())[-1] == (
        1,
        at(4),
        3.0,
        None,
        "wire",
        "tickers",
        at(4),
    )
    assert collect_sorted_rows(job.rejects(), "run_ts", "error") == [
        (at(0.5), "no_price")
    ]
    assert previous_day_files.items() <= data_files(tmp_path / "store").items()


def test_large_batch_merges_in_one_shuffle_and_downsamples_only_run_days(
    job_on, tiny_tasks, monkeypatch
):
    job = job_on(minute_series([500.0, 400.0]))
    monkeypatch.setattr(
        job.store, "_write", lambda *_: pytest.fail("the days were dealt again")
    )
    current_day_writes = [write(n, at(n), float(n)) for n in range(2, 150)]
    late_writes = [write(200 + n, at(n, -1), float(n), run=at(200)) for n in range(20)]
    ingest_batch(job, observations=current_day_writes + late_writes)
    ingest_batch(
        job, observations=[write(300, at(0), 7.0, run=at(300)), *current_day_writes]
    )
    assert collect_sorted_rows(job.result(), "value_date", "price_lc", "origin") == [
        *((at(n, -1), float(n), "backlog") for n in range(20)),
        (at(1), 400.0, "stored"),
        (at(2), 2.0, "backlog"),
        (at(149), 149.0, "backlog"),
    ]
