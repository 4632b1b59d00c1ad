"""Test returns, yields and conversions against hand-computed values and Python references."""

import math
import random
import statistics
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pytest

from pricelake import schemas
from pricelake.analytics import daily, payouts, performance, term_rates, valuation
from pricelake.queries.analytics import holding_irr
from pricelake.queries.sql import load_statement
from tests.builders import (
    TODAY,
    at,
    daily_series,
    day,
    make_df,
    make_price_df,
    collect_sorted_rows,
    tables,
)
from tests.comparison import data_folder, run_sql


def create_payout_df(spark, rows):
    """Build payouts with unique IDs from (security ID, days from today, amount, currency) tuples."""
    payout_rows = [
        (payout_id, security_id, day(offset), None, Decimal(str(amount)), currency)
        for payout_id, (security_id, offset, amount, currency) in enumerate(rows)
    ]
    return make_df(spark, schemas.SECURITY_DISTRIBUTIONS, payout_rows)


def solve_growth_factor_by_bisection(cost, inflows):
    """Return the annual growth factor that discounts the (days, amount) inflows to ``cost``."""
    low, high = -700.0, 700.0
    for _ in range(100):
        rate = (low + high) / 2
        present_value = sum(
            amount * math.exp(min(-rate * days / 365, 600)) for days, amount in inflows
        )
        low, high = (rate, high) if present_value > cost else (low, rate)
    return math.exp(low)


def test_ewma_matches_recursive_formula_over_decades(spark):
    rng = random.Random(12)
    closes = (
        [1.0, 1000.0] + [1000.0] * 900 + [rng.uniform(90, 110) for _ in range(13_000)]
    )
    variance, expected = None, []
    for previous_close, close in pairwise(closes):
        squared_return = math.log(close / previous_close) ** 2
        variance = (
            squared_return
            if variance is None
            else 0.94 * variance + 0.06 * squared_return
        )
        expected.append(math.sqrt(variance))
    actual = collect_sorted_rows(
        daily.compute_ewma_volatility(make_price_df(spark, daily_series(closes)))
    )
    assert [row[3] for row in actual] == pytest.approx(expected, rel=1e-10, abs=0)


def test_forward_fill_uses_stale_prices_and_ignores_future_prices(spark):
    price_rows = [
        (1, at(0, -900), 0.0),
        (1, at(0, -1), None),
        (1, at(), -1.0),
        (2, at(0, 1), 5.0),
    ]
    filled_df = daily.forward_fill_daily_prices(
        make_price_df(spark, price_rows), TODAY, days=2
    )
    assert collect_sorted_rows(filled_df, "value_day", "price_lc", "age_days") == [
        (day(-2), 0.0, 898),
        (day(-1), 0.0, 899),
        (TODAY, -1.0, 0),
    ]


def test_max_drawdowns(spark):
    price_rows = (
        daily_series([8, 8, 4, 6, 4, 8, 9])
        + daily_series([1, 2], 2)
        + daily_series([4, 3], 3)
    )
    assert collect_sorted_rows(
        performance.compute_max_drawdowns(make_price_df(spark, price_rows))
    ) == [
        (1, 0.5, day(1), day(2), day(5)),
        (2, 0.0, None, None, None),
        (3, 0.25, day(0), day(1), None),
    ]


@pytest.mark.parametrize("count", [200, 201])
def test_median_is_exact_for_large_groups(spark, tiny_slices, count):
    closes = random.Random(count).choices(
        [1.0, 1.5, 2.0, 2.0, 2.5, 3.0, 4.0, 7.0], k=count
    )
    inputs = tables(
        spark,
        security_prices=[
            row
            for n, close in enumerate(closes)
            for row in daily_series([2.0, close], n)
        ],
        security_parameter_log=[(n, 59, "1") for n in range(count)],
    )
    returns = [close / 2 - 1 for close in closes]
    expected_stats = (
        count,
        sum(r > 0 for r in returns),
        sum(r < 0 for r in returns),
        statistics.median(returns),
    )
    assert collect_sorted_rows(
        performance.compute_group_performance(inputs.prices, inputs.log, TODAY)
    ) == [
        (day(1), "all", "*", "*", *expected_stats),
        (day(1), "product", "unknown", "*", *expected_stats),
        (day(1), "subgroup", "unknown", "unknown", *expected_stats),
    ]


def test_payout_is_reinvested_at_next_close_in_same_currency(spark):
    prices_df = make_price_df(spark, daily_series([10.0, None, None, 20.0, 10.0]))
    valid_payouts = [
        (1, 0, 5, "CHF"),
        (1, 1, 1, "CHF"),
        (1, 1, 1, "CHF"),
        (1, 3, 3, "CHF"),
    ]
    ignored_payouts = [
        (1, 2, 7, "EUR"),
        (1, 2, 7, None),
        (1, 4, -1, "CHF"),
        (1, 5, 7, "CHF"),
    ]
    actual = collect_sorted_rows(
        payouts.compute_total_return_index(
            prices_df, create_payout_df(spark, valid_payouts + ignored_payouts)
        )
    )
    assert [row[3] for row in actual] == [0, 4, 0]
    assert [row[4] for row in actual] == pytest.approx([100, 240, 120])


def test_irr_converges_for_extreme_returns(spark):
    rng = random.Random(13)
    price_rows = []
    payout_rows = []
    expected = []
    for security_id in range(200):
        cost, proceeds = (10 ** rng.uniform(-3, 6) for _ in range(2))
        holding_days = rng.choice([90, 91, 400, 9000])
        payout_offsets = rng.sample(
            range(20, holding_days + 1), rng.choice([0, 1, 5, 60])
        )
        inflows = [
            (offset, round(10 ** rng.uniform(-5, 5), 6)) for offset in payout_offsets
        ]
        price_rows += [
            (security_id, at(), cost, "EUR"),
            (security_id, at(0, holding_days), proceeds, "CHF"),
        ]
        payout_rows += [(security_id, *inflow, "CHF") for inflow in inflows] * 2
        payout_rows += [
            (security_id, 0, 9, "CHF"),
            (security_id, holding_days + 1, 9, "CHF"),
            (security_id, 5, 9, "EUR"),
        ]
        factor = solve_growth_factor_by_bisection(
            cost, [*inflows, (holding_days, proceeds)]
        )
        expected.append(
            (
                security_id,
                TODAY,
                day(holding_days),
                len(payout_offsets),
                pytest.approx(factor, 1e-9, 0),
            )
        )
    short_holding_rows = [(999, at(), 1.0), (999, at(0, 89), 2.0)]
    actual_df = payouts.compute_holding_irr(
        make_price_df(spark, price_rows + short_holding_rows),
        create_payout_df(spark, payout_rows),
    )
    assert collect_sorted_rows(actual_df) == expected


def test_irr_matches_reference_on_sample_tables(spark):
    folder = data_folder("sf0.01")
    closes_pdf = (
        run_sql(folder, load_statement("daily_closes"))
        .to_pandas()
        .sort_values("value_day")
    )
    payouts_pdf = (
        run_sql(folder, load_statement("distinct_payouts"))
        .drop_columns("pay_date")
        .to_pandas()
    )
    payouts_pdf = payouts_pdf.dropna(subset=["ex_date", "amount", "currency"])
    expected = []
    for security_id, history in closes_pdf.groupby("security_id"):
        first, last = history.iloc[0], history.iloc[-1]
        holding_days = (last.value_day - first.value_day).days
        security_payouts_pdf = payouts_pdf[
            (payouts_pdf.security_id == security_id)
            & (payouts_pdf.currency == last.currency)
        ]
        cash_flows = [
            ((payout.ex_date - first.value_day).days, float(payout.amount))
            for payout in security_payouts_pdf.itertuples()
        ]
        inflows = [
            (days, amount)
            for days, amount in cash_flows
            if 0 < days <= holding_days and amount > 0
        ]
        if holding_days >= 90:
            factor = solve_growth_factor_by_bisection(
                first.close_price, [*inflows, (holding_days, last.close_price)]
            )
            expected.append((security_id, len(inflows), pytest.approx(factor, 1e-9, 0)))
    actual = collect_sorted_rows(
        holding_irr(spark, folder), "security_id", "payout_count", "annual_factor"
    )
    assert actual == expected


def test_exchange_rate_is_valid_for_exactly_one_week(spark):
    expiry_ts = at(0, 7)
    timestamps = [at(-1), at(), expiry_ts, expiry_ts + timedelta.resolution]
    inputs = tables(
        spark,
        security_master=[(8, "EUR/CHF"), (9, "EUR/CHF")],
        security_prices=[
            *((1, ts, 10.0, "EUR") for ts in timestamps),
            (2, at(), None, "CHF"),
            (3, at(), 10.0, "eur"),
            (8, at(), 5.0),
            (9, at(), 0.5),
            (9, at(1), 0.0),
        ],
    )
    converted = collect_sorted_rows(
        valuation.convert_prices(inputs.prices, inputs.master)
    )
    unmatched = (None, None, None)
    matched = (at(), 0.5, 5.0)
    assert [row[3:] for row in converted] == [
        unmatched,
        matched,
        matched,
        unmatched,
        (None, 1, None),
        unmatched,
    ]


def test_metrics_are_forward_filled_independently(spark):
    metrics = [
        (0, 30, 2, "CHF"),
        (0, 30, 1, "CHF"),
        (1, 31, -4, "CHF"),
        (1, 30, 9, "EUR"),
    ]
    inputs = tables(
        spark,
        security_prices=daily_series([6.0, 8.0, 10.0], start=-1),
        security_values=[
            (1, day(offset), code, Decimal(value), currency)
            for offset, code, value, currency in metrics
        ],
    )
    assert collect_sorted_rows(
        valuation.compute_valuation_ratios(inputs.prices, inputs.values)
    ) == [
        (1, day(0), 8.0, 2, None, 4.0, None),
        (1, day(1), 10.0, 2, -4, 5.0, None),
    ]


def test_tied_rates_share_a_rank_and_use_last_known_yield(spark):
    inputs = tables(
        spark,
        security_master=[(n, None, str(n)) for n in (1, 2, 3)] + [(9, "GOV-10Y")],
        terms=[(n, 12, str(n)) for n in (1, 2, 3, 4)],
        security_prices=[
            (1, at(), -0.5),
            (2, at(), -0.5),
            (3, at(), 1.0),
            (9, at(0, -99), 0.25),
        ],
    )
    spreads_df = term_rates.compute_term_rate_spreads(
        inputs.terms, inputs.master, inputs.prices
    )
    expected = [(1, -0.75, 1), (2, -0.75, 1), (3, 0.75, 3)]
    assert (
        collect_sorted_rows(spreads_df, "feed_id", "spread", "lender_rank") == expected
    )
