"""Query tests with hand-computed expected results, covering boundary values, nulls and ties."""

import math
import statistics
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pytest import approx

from pricelake import schemas
from pricelake.cli import discover_queries
from pricelake.operators.candidates import union_observations
from pricelake.operators.prices import upsert_prices
from pricelake.plans.collect import collect_documents, collect_tickers
from pricelake.sources.day_table import price_store
from pricelake.sources.tables import Tables
from tests.builders import (
    INF,
    NAN,
    TODAY,
    make_arrow_table,
    at,
    daily_series,
    day,
    make_df,
    make_price_df,
    collect_sorted_rows,
    write,
)

TWO_COLLECTOR_TABLES = {
    "security_master": [(1, None, "Index"), (2, None, "Share"), (3, None, "Delisted")],
    "security_parameter_log": [
        *((security_id, 20, "bar_feed", None, TODAY) for security_id in (1, 2, 2)),
        (3, 20, "bar_feed", None, day(-1)),
        *((security_id, 21, f"S{security_id}") for security_id in (1, 2, 3)),
    ],
    "bars": [
        (1, at(0.25), "S1", "1m", at(), 1.0),
        (2, at(0.25), "S2", "1m", at(), 2.0),
        (3, at(0.5), "S2", "1m", at(), 3.0),
    ],
    "feeds": [
        (1, "quote", None, "Index", "EUR", "a"),
        (2, "term_rates", "FIXED", None, None, "b"),
    ],
    "payloads": [
        *[(8, 1, at(0.25), '{"last": 4}')] * 2,
        (7, 1, at(0.25), '{"last": 5}'),
        (9, 2, at(0.25), '[{"type": "FIXED", "variants": []}]'),
        (10, 1, at(0.25), None, "timeout"),
        (11, 99, at(5), "{}"),
    ],
}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given rows; all other tables are empty."""

    def run_query(query_name, **rows_by_table):
        for table, schema in schemas.TABLES.items():
            pq.write_table(
                make_arrow_table(schema, rows_by_table.get(table, ())),
                tmp_path / f"{table}.parquet",
            )
        return collect_sorted_rows(discover_queries()[query_name](spark, str(tmp_path)))

    return run_query


def test_moving_average_requires_20_closes_and_volatility_requires_20_returns(answer):
    ignored_rows = [
        (1, at(5), None),
        (1, at(5, 1), 0.0),
        (1, at(-5, 2), 7.0),
        (1, at(0, 30), -1.0),
    ]
    rows = answer(
        "daily_returns",
        security_prices=daily_series([1.0, 2.0] * 10 + [1.0]) + ignored_rows,
    )
    assert len(rows) == 21
    assert rows[:2] == [
        (1, day(0), 1.0, None, None, None),
        (1, day(1), 2.0, 1.0, None, None),
    ]
    assert [row[3:] for row in rows[18:20]] == [(-0.5, None, None), (1.0, 1.5, None)]
    assert rows[20][3:] == approx((-0.5, 1.5, statistics.stdev([1, -0.5] * 10)))


def test_period_performance_uses_latest_price_as_of_each_base_date(answer):
    prices_by_offset = {
        -365: 1,
        -364: 20,
        -73: 2,
        -72: 3,
        -29: 4,
        -7: 5,
        -6: 6,
        0: 10,
        1: 99,
    }
    price_rows = [(1, at(0, days), price) for days, price in prices_by_offset.items()]
    price_rows += [
        (2, at(0, -400), 7.0),
        (3, at(), 7.0),
        (3, at(1), 0.0),
        (4, at(), None),
    ]
    assert answer("period_performance", security_prices=price_rows) == [
        (1, 10.0, 1.0, 1.5, 4.0, 9.0, 20.0, 2.0),
        (2, 7.0, 0.0, 0.0, 0.0, 0.0, None, None),
        (3, 7.0, None, None, None, None, 7.0, 7.0),
    ]


def test_trailing_yield_uses_deduplicated_payouts_in_year_ending_today(answer):
    payouts = [
        (-365, 9, "CHF"),
        (-364, 3, "CHF"),
        (-364, 3, "CHF"),
        (0, -1, "CHF"),
        (-5, 9, None),
    ]
    payouts += [(-6, None, "CHF"), (1, None, "EUR"), (2, 9, "CHF")]
    assert answer(
        "trailing_payout_yields",
        security_master=[
            (1, None, "A", True),
            (2, None, "B", True),
            (3, None, "C", None),
        ],
        security_prices=[
            *((security_id, at(), 40.0, "CHF") for security_id in (1, 2, 3)),
            (1, at(0, 1), 1.0, "EUR"),
        ],
        security_distributions=[
            (i, 1, day(days), None, amount and Decimal(amount), currency)
            for i, (days, amount, currency) in enumerate(payouts)
        ],
    ) == [(1, 40.0, "CHF", 2, 2, 1, 0.05, day(1)), (2, 40.0, "CHF", 0, 0, 0, 0.0, None)]


def test_beta_requires_20_return_pairs_and_constant_series_has_null_r_squared(answer):
    def compound_returns(returns):
        return [math.prod(1 + r for r in returns[:n]) for n in range(len(returns) + 1)]

    benchmark_returns = [0.01, -0.02] * 10
    leveraged_closes = compound_returns([0.001 + 2 * r for r in benchmark_returns])
    series = {
        9: compound_returns(benchmark_returns),
        1: leveraged_closes,
        2: leveraged_closes[:-1],
        3: [5.0] * 21,
    }
    assert answer(
        "fit_benchmark_betas",
        security_master=[(1, "IDX-BROAD"), (9, "IDX-BROAD")],
        security_prices=[
            row
            for security_id, prices in series.items()
            for row in daily_series(prices, security_id)
        ],
    ) == [(1, 20, approx(0.001), approx(2), approx(1)), (3, 20, 0.0, 0.0, None)]


def test_term_curve_requires_three_terms_on_same_day(answer):
    rates = [
        (1, at(), -1.0),
        (1, at(1), None),
        (2, at(-1), 8.0),
        (2, at(), 0.0),
        (3, at(), 1.0),
    ]
    assert answer(
        "fit_term_curves",
        terms=[
            (7, 12, "A"),
            (7, 24, "B"),
            (7, 48, "C"),
            (7, 96, "Unknown"),
            (7, 0, "A"),
        ],
        security_master=[
            (0, None, "A"),
            (1, None, "A"),
            (2, None, "B"),
            (3, None, "C"),
        ],
        security_prices=[
            *rates,
            (0, at(), 9.0),
            (1, at(0, 1), 1.0),
            (2, at(0, 1), 1.0),
        ],
    ) == [(7, TODAY, 3, approx(-1), approx(1 / math.log(2)), approx(math.log2(7) - 1))]


def test_integrity_report_treats_null_keys_as_equal_and_includes_empty_tables(answer):
    assert answer(
        "integrity_report",
        security_master=[(1,)],
        security_prices=[(1, at(), None), (2, at(), 1.0), (2, at(1), 1.0)],
        security_parameter_log=[(1, 20, "a"), (1, 20, None), (1, 20, "a", TODAY)],
        security_distributions=[
            (i, 3, *[None] * 4, value) for i, value in enumerate(["x", "X", "x"])
        ],
    ) == [
        ("security_distributions", 3, 3, 1, 1, 3),
        ("security_parameter_log", 3, 0, 0, 1, 1),
        ("security_prices", 3, 2, 1, 0, 1),
        ("security_values", 0, 0, 0, 0, 0),
    ]


def test_currency_mismatches_ignore_case_spaces_and_missing_values(answer):
    currencies = ["CHF", "Chf ", " ", None, "eur", "EUR"]
    assert answer(
        "currency_mismatches",
        security_master=[(1, None, "A", True, " chf"), (2, None, "B", True, "")],
        security_prices=[
            (security_id, at(0, days), 1.0, ccy)
            for security_id in (1, 2, 3)
            for days, ccy in enumerate(currencies)
        ],
        security_values=[(1, None, 30, None, "USD")] * 2,
    ) == [
        ("security_prices", 1, "EUR", "CHF", 2, day(4), day(5)),
        ("security_values", 1, "USD", "CHF", 2, None, None),
    ]


def test_price_is_fresh_for_four_days(answer):
    assert answer(
        "price_freshness",
        security_master=[
            *((security_id, None, "A", True) for security_id in (1, 2, 3, 4)),
            (5, None, "A", None),
        ],
        security_prices=[(1, at(0, -4), 0.0), (2, at(0, -5), 1.0), (3, at(0, 1), 1.0)]
        + [(security_id, at(), None) for security_id in (2, 4)],
    ) == [
        (1, at(0, -4), 4, "fresh"),
        (2, at(0, -5), 5, "stale"),
        (3, at(0, 1), -1, "future"),
        (4, None, None, "never"),
    ]


def test_point_in_time_prices_exclude_corrections_from_later_runs(answer):
    initial_rows = [write(1, at(0, -2), 1.0), write(2, at(0, -2), 5.0, security=2)]
    later_rows = [write(3, at(0, -1), NAN), write(4, at(0, -2), 2.0, at())]
    later_rows.append(write(5, at(0, -9), 3.0, at()))
    assert answer("prices_as_known", observations=initial_rows * 2 + later_rows) == [
        (day(-2), 1, at(0, -2), 1.0, 1),
        (day(-2), 2, at(0, -2), 5.0, 2),
        (TODAY, 1, at(0, -2), 2.0, 4),
        (TODAY, 2, at(0, -2), 5.0, 2),
    ]


def test_parameter_end_date_is_inclusive_and_nulls_rank_last(answer):
    log = [(1, 20, "last day", day(-9), TODAY), (1, 20, "expired", day(-2), day(-1))]
    log += [
        (1, 21, "a", day(1)),
        (1, 21, "Z", day(1)),
        (1, 21, None, day(1)),
        (1, 21, "z"),
    ]
    log += [(1, 59, None, TODAY), (1, 59, "1", day(-1)), (3, 61, "b"), (3, 61, "b")]
    assert answer("current_parameters", security_parameter_log=log) == [
        (1, 20, "last day", day(-9), 1),
        (1, 21, "a", day(1), 4),
        (1, 59, None, TODAY, 2),
        (3, 61, "b", None, 2),
    ]
    assert answer(
        "security_profiles",
        security_master=[(1, None, "A", False), (2,)],
        security_parameter_log=log,
        security_prices=[(1, at(), 1.0), (1, at(1), None)],
    ) == [(1, "A", "last day", "a", None, None, None, at(1), None), (2, *[None] * 8)]


def test_name_resolution_requires_exact_match_and_selects_highest_id(answer):
    assert answer(
        "resolve_security_names",
        security_master=[(1, None, "Fund"), (2, None, "Fund", False), (3,)],
        feeds=[
            (1, "quote", None, "Fund"),
            (2, "quote"),
            (3, "term_rates", "FIXED", "Fund"),
        ],
        terms=[(3, 12, "fund"), (3, 60, "Fund ")],
    ) == [
        (1, None, "Fund", 2, 2, None),
        (2, None, None, None, 0, "unknown_name"),
        (3, 12, "fund", None, 0, "unknown_name"),
        (3, 60, "Fund ", None, 0, "unknown_name"),
    ]


def test_quarantine_reports_first_error_and_requires_positive_price_only_for_page_feeds(
    answer,
):
    cases = [*((2, price, "page") for price in (None, -INF, 0.0, 1.0)), (1, -1.0, "b")]
    observations = [
        (seq, security_id, at(), price, None, source, at())
        for seq, (security_id, price, source) in enumerate(cases)
    ]
    rows = answer(
        "quarantine_observations",
        observations=observations * 2,
        security_master=[(1, None, "Rate", False)],
        feeds=[
            (1, "coin_page", *[None] * 3, "page"),
            (2, "rate_feed", *[None] * 3, "b"),
        ],
    )
    expected_errors = [
        "no_price",
        "bad_number",
        "non_positive",
        "unknown_security",
        None,
    ]
    assert [row[-1] for row in rows] == expected_errors


def test_last_value_dates_include_rows_with_null_price(answer):
    price_rows = [(1, at(), 1.0), (1, at(1e-6), None), (2, at(0, 400), 0.0)]
    assert answer("last_value_dates", security_prices=price_rows) == [
        (1, at(1e-6)),
        (2, at(0, 400)),
    ]


def test_run_summary_counts_active_source_rows_and_distinct_responses(answer):
    assert answer("collector_run_summary", **TWO_COLLECTOR_TABLES) == [
        ("documents", at(0.25), 4, 1, 2),
        ("documents", at(5), 0, 0, 0),
        ("tickers", at(0.25), 3, 0, 3),
        ("tickers", at(0.5), 3, 1, 2),
    ]


def test_upserting_unioned_observations_matches_sequential_collector_runs(
    spark, answer, tmp_path
):
    observations = sorted(
        row[1:] for row in answer("union_observations", **TWO_COLLECTOR_TABLES)
    )
    assert [(row[0], row[3]) for row in observations] == [
        (1, 1.0),
        (2, 2.0),
        (3, 5.0),
        (4, 4.0),
        (5, 3.0),
    ]

    inputs = Tables(spark, str(tmp_path))
    audit_path = str(tmp_path / "audit")
    store = price_store(spark, str(tmp_path / "store"))
    collect_tickers(inputs, store, audit_path, at(0.25))
    collect_documents(inputs, store, audit_path, at(0.25))
    collect_tickers(inputs, store, audit_path, at(0.5))
    upserted_df = upsert_prices(
        make_price_df(spark, []), make_df(spark, schemas.OBSERVATIONS, observations)
    )
    assert collect_sorted_rows(upserted_df) == collect_sorted_rows(store.read())


def test_union_of_multiple_collectors_assigns_consecutive_seq_across_slices(
    spark, tiny_slices
):
    def make_observations_df(price):
        rows = [write(0, at(minute), price) for minute in range(50)]
        return make_df(spark, schemas.OBSERVATIONS, rows).drop("seq")

    union_df = union_observations(
        c=make_observations_df(9.0),
        a=make_observations_df(8.0),
        b=make_observations_df(None),
    )
    assert collect_sorted_rows(union_df, "seq", "collector") == list(
        enumerate("cab" * 50, 1)
    )
