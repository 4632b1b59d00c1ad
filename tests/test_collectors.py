"""Test the collectors and the scheduled cycle, covering the store, audit trail and export."""

import pytest

from pricelake import schemas
from pricelake.plans import collect, cycle, export
from pricelake.plans.collect import RunReport
from pricelake.sources.day_table import price_store
from tests.builders import at, make_df, collect_sorted_rows, minute_series, tables

RUN_TS = at(30.25)
OLD_NAV = minute_series([1.0, 2.0, 3.0, 4.0], security=2, days=-2)


@pytest.fixture
def inputs(spark):
    """Build inputs where both collectors price security 1, a backdated page prices 2, and 3 has no data."""
    parameter_log = [(n, 20, "bar_feed") for n in (1, 1, 3)] + [
        (1, 21, "ONE"),
        (3, 21, "DEAD"),
    ]
    return tables(
        spark,
        security_master=[
            (1, None, "Index", True),
            (2, None, "Fund", True),
            (3, None, "Dead"),
        ],
        security_prices=minute_series([5.0, 9.0, 1.0, 4.0]) + OLD_NAV,
        security_parameter_log=parameter_log,
        bars=[
            (1, RUN_TS, "ONE", "1m", at(29), 6.0),
            (2, at(20), "ONE", "1m", at(19), 77.0),
        ],
        symbols=[("ONE", "usd")],
        feeds=[
            (1, "quote", None, "Index", "EUR", "a"),
            (2, "fund_page", "CHF", "Fund", "CHF", "b"),
        ],
        payloads=[
            (1, 1, RUN_TS, None, "timeout"),
            (2, 1, RUN_TS, '{"last": 7}'),
            (3, 2, RUN_TS, "CHF\n2.5\nNAV Datum 12.03.2025"),
        ],
    )


@pytest.fixture
def store(spark, inputs, tmp_path):
    return price_store(spark, str(tmp_path / "store"), history=inputs.prices)


def read_security_prices(store, security_id):
    return [
        row[2] for row in collect_sorted_rows(store.read()) if row[0] == security_id
    ]


def test_collect_tickers_stores_downsamples_and_reports(inputs, store, tmp_path):
    audit_dir = str(tmp_path / "audit")
    assert collect.collect_tickers(inputs, store, audit_dir, RUN_TS) == RunReport(
        3, 1, 2, 2
    )
    assert collect.collect_tickers(inputs, store, audit_dir, RUN_TS) == RunReport(
        3, 1, 2, 0
    )
    assert read_security_prices(store, 1) == [9.0, 1.0, 6.0]
    assert (1, at(30), 6.0, "USD", "bar_feed") in collect_sorted_rows(store.read())
    rejected_df = collect.get_run_outcomes(
        inputs.spark, audit_dir, "tickers", RUN_TS
    ).rejected()
    assert collect_sorted_rows(rejected_df, "run_ts", "symbol", "error") == [
        (RUN_TS, "DEAD", "no_data")
    ]


def test_run_day_is_downsampled_when_no_bars_are_fetched(
    spark, inputs, store, tmp_path
):
    inputs_without_bars = inputs.replacing(bars=make_df(spark, schemas.BARS, []))
    assert collect.collect_tickers(
        inputs_without_bars, store, str(tmp_path), RUN_TS
    ) == RunReport(3, 3, 0, 1)
    assert read_security_prices(store, 1) == [9.0, 1.0, 4.0]


def test_backdated_price_is_stored_without_downsampling_its_day(
    inputs, store, tmp_path
):
    assert collect.collect_documents(inputs, store, str(tmp_path), RUN_TS) == RunReport(
        3, 1, 2, 2
    )
    assert read_security_prices(store, 1) == [9.0, 1.0, 7.0]
    assert read_security_prices(store, 2) == [1.0, 2.0, 3.0, 4.0, 2.5]


def test_interrupted_cycle_resumes_and_exports_after_collection(
    inputs, store, tmp_path, monkeypatch
):
    audit_dir = str(tmp_path / "audit")
    output_dir = tmp_path / "out"

    def raise_connection_error(*_):
        raise ConnectionError("simulated stop between the collectors")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(collect, "collect_documents", raise_connection_error)
        cycle.collect_and_export(inputs, store, audit_dir, str(output_dir), RUN_TS)
    assert not output_dir.exists()

    report = cycle.collect_and_export(inputs, store, audit_dir, str(output_dir), RUN_TS)
    assert (report.tickers, report.documents) == (
        RunReport(3, 1, 2, 2),
        RunReport(3, 1, 2, 0),
    )
    assert (
        cycle.collect_and_export(inputs, store, audit_dir, str(output_dir), RUN_TS)
        == report
    )
    assert {path.name for path in output_dir.iterdir()} == report.exported.keys()
    assert collect_sorted_rows(export.latest_prices(inputs).read(str(output_dir))) == [
        (1, at(30), 7.0, "EUR"),
        (2, at(480, -2), 2.5, "CHF"),
    ]
