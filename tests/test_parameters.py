"""Tests for the effective-dated parameter log and the tickers it configures."""

import random
from datetime import date
from itertools import combinations, groupby

from pricelake import schemas
from pricelake.operators import bars, tickers
from pricelake.operators.timeline import build_parameter_timeline
from pricelake.quality.parameter_log import (
    count_parameter_conflicts,
    find_unconfigured_sources,
)
from tests.builders import (
    NAN,
    TODAY,
    at,
    day,
    make_df,
    make_price_df,
    collect_sorted_rows,
    tables,
)


def generate_parameter_log(seed):
    """Generate a log with many overlapping, tied, open-ended and inverted date ranges.

    The log is skewed: security 0 has about a third of the entries.
    """
    rng = random.Random(seed)

    def generate_entry():
        start = rng.randrange(100)
        end = rng.choices([None, day(start + rng.randrange(-3, 25))], [1, 12])[0]
        start = rng.choices([None, day(start)], [1, 12])[0]
        return (
            max(rng.randrange(-20, 40), 0),
            20,
            rng.choice([None, "a", "B", "é"]),
            start,
            end,
        )

    log = [generate_entry() for _ in range(400)]
    return log + log[::9]


def test_resolves_current_tickers(spark):
    source = (20, "bar_feed", day(-9))
    log = {
        1: [(*source, TODAY), (21, "TODAY", day(-9), TODAY)],
        2: [(*source, day(-1)), (21, "EXPIRED SOURCE")],
        3: [source, (21, "NOW", day(-1)), (21, "FUTURE", day(30))],
        4: [source, (21, "OLDER", day(-9)), (21, "EXPIRED", day(-5), day(-1))],
        5: [
            source,
            source,
            (20, "manual", TODAY),
            (21, "A", day(-1)),
            (21, "B", day(-1)),
            (21, "Z"),
        ],
        6: [source, (21, None, day(-1)), (21, "OLDER", day(-2))],
        7: [(20, "BAR_FEED"), (21, "MISSPELT")],
        8: [source],
        99: [source, (21, "NO MASTER")],
    }
    inputs = tables(
        spark,
        security_master=[(n, None, f"Name {n}", False) for n in range(9)],
        security_parameter_log=[(n, *row) for n, rows in log.items() for row in rows],
    )
    actual = collect_sorted_rows(
        tickers.resolve_tickers(inputs.log, inputs.master, TODAY),
        "security_id",
        "ticker",
    )
    assert actual == [
        (1, "TODAY"),
        (3, "FUTURE"),
        (4, "OLDER"),
        (5, "B"),
        (5, "B"),
        (6, None),
    ]


def test_ticker_candidates_use_latest_minute_bar_with_daily_fallback(spark):
    run_ts, next_day = at(30.5), at(0, 1)
    encoded_tickers = ["%5EAB", "A+B", "50%", "%255E", "NULL", "NONE", None]
    log = [(n, 20, "bar_feed", None, TODAY) for n in range(7)]
    inputs = tables(
        spark,
        security_master=[(n,) for n in range(7)],
        security_parameter_log=log
        + [(n, 21, ticker) for n, ticker in enumerate(encoded_tickers)],
        symbols=[("^AB", "GBp"), ("^AB", "GBp"), ("A+B", ""), ("50%", "usd")],
        bars=[
            (1, run_ts, "^AB", "1m", at(2), 1.0),
            (2, run_ts, "^AB", "1m", at(2), 2.0),
            (3, run_ts, "^AB", "1m", at(1), 3.0),
            (4, run_ts, "^AB", "1d", at(9), 4.0),
            (5, run_ts, "A+B", "1d", at(0, -3), 0.0),
            (6, run_ts, "50%", "1m", at(1), 6.0),
            (7, run_ts, "50%", "1m", at(2), NAN),
            (8, run_ts, "%5E", "1m", at(1), -8.0),
            (9, run_ts, "NULL", "1m", at(1), None),
            (10, run_ts, "NONE", "1h", at(1), 1.0),
            (11, next_day, "^AB", "1m", next_day, 1.0),
        ],
    )
    quotes_df = tickers.build_ticker_candidates(
        tickers.get_distinct_runs(inputs.bars),
        inputs.log,
        inputs.master,
        inputs.bars,
        inputs.symbols,
    )
    assert collect_sorted_rows(
        quotes_df, "security_id", "value_date", "price_lc", "currency", "error"
    ) == [
        (0, at(30), 2.0, "GBP", None),
        (1, at(30), 0.0, None, None),
        (2, None, None, None, "bad_number"),
        (3, at(30), -8.0, None, None),
        (4, None, None, None, "no_price"),
        (5, None, None, None, "no_data"),
        (6, None, None, None, "no_data"),
    ]


def test_resampling_uses_latest_revision_of_each_bar(spark):
    bar_rows = [
        (9, at(20), "S", "1m", at(0), 50.0),
        (1, at(40), "S", "1m", at(0), 2.0),
        (2, at(40), "S", "1m", at(14), 1.0),
        (3, at(40), "S", "1m", at(15), 7.0),
        (4, at(50), "S", "1m", at(15), NAN),
        (5, at(40), "S", "1d", at(1), 99.0),
    ]
    assert collect_sorted_rows(
        bars.resample_bars(make_df(spark, schemas.BARS, bar_rows))
    ) == [
        ("S", at(0), 2.0, 2.0, 1.0, 1.0, 2),
        ("S", at(15), 7.0, 7.0, 7.0, 7.0, 1),
    ]


def test_timeline_matches_brute_force_daily_lookup(spark):
    log, expected = generate_parameter_log(4), []
    for security in {row[0] for row in log}:
        entries = [row for row in log if row[0] == security and row[3]]

        def get_effective_value(as_of, entries=entries):
            active_entries = [
                row for row in entries if row[3] <= as_of <= (row[4] or date.max)
            ]
            return active_entries and [
                max(active_entries, key=lambda row: (row[3], row[2] or ""))[2]
            ]

        for state, day_group in groupby(map(day, range(200)), get_effective_value):
            days = list(day_group)
            valid_to = None if days[-1] == day(199) else days[-1]
            expected += [(security, 20, days[0], valid_to, value) for value in state]
    timeline_df = build_parameter_timeline(
        make_df(spark, schemas.SECURITY_PARAMETER_LOG, log)
    )
    assert collect_sorted_rows(timeline_df) == sorted(expected, key=lambda row: row[:3])


def test_timeline_handles_min_and_max_dates(spark):
    log = [(1, 20, "all", date.min, date.max), (2, 20, "open", date.min)]
    timeline_df = build_parameter_timeline(
        make_df(spark, schemas.SECURITY_PARAMETER_LOG, log)
    )
    assert collect_sorted_rows(timeline_df) == [
        (1, 20, date.min, date.max, "all"),
        (2, 20, date.min, None, "open"),
    ]


def test_conflict_counts_match_pairwise_comparison(spark):
    log, expected = generate_parameter_log(5), []
    for security in sorted({row[0] for row in log}):
        entries = [row for row in log if row[0] == security]
        intervals = [
            (row[2], row[3] or date.min, row[4] or date.max) for row in set(entries)
        ]
        pairs = combinations(intervals, 2)
        counts = (
            len(entries) - len(intervals),
            sum(end < start for _, start, end in intervals),
            sum(a[0] != b[0] and max(a[1], b[1]) <= min(a[2], b[2]) for a, b in pairs),
        )
        expected += [(security, 20, *counts)] * any(counts)
    conflicts_df = count_parameter_conflicts(
        make_df(spark, schemas.SECURITY_PARAMETER_LOG, log)
    )
    assert collect_sorted_rows(conflicts_df) == expected


def test_source_validity_is_inclusive_and_null_sources_never_match(spark):
    log = [(1, 20, "a", day(1), day(2))] * 2 + [
        (1, 20, "a", day(4), day(0)),
        (1, 20, None),
        (1, 20, "b"),
    ]
    price_rows = [(1, at(0, n), None, None, "a") for n in range(5)] + [
        (1, at(1)),
        (1, at(2), 1, None, "b"),
    ]
    unconfigured_df = find_unconfigured_sources(
        make_price_df(spark, price_rows),
        make_df(spark, schemas.SECURITY_PARAMETER_LOG, log),
    )
    assert collect_sorted_rows(unconfigured_df) == [
        (1, None, 1, 1, at(1), at(1)),
        (1, "a", 3, 5, at(0, 0), at(0, 4)),
    ]
