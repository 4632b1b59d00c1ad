"""Tests for upserting, compacting and replaying the price series."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from pricelake import schemas
from pricelake.operators import compaction, prices, write_history
from pricelake.operators.replay import replay_runs
from pricelake.queries.store import replay_collector_runs
from tests.builders import (
    INF,
    NAN,
    TODAY,
    at,
    make_df,
    make_price_df,
    collect_sorted_rows,
    minute_series,
    write,
)
from tests.comparison import data_folder, run_sql


def downsample_daily_prices(rows):
    """Return the high, low and last rows for one security and day, as a sort-based reference."""
    newest_first = sorted(rows, key=lambda row: row[1], reverse=True)

    def price_sort_key(row):
        return -INF if row[2] is None else row[2]

    return {
        max(newest_first, key=price_sort_key),
        min(newest_first, key=price_sort_key),
        newest_first[0],
    }


def apply_runs_sequentially(observations):
    """Apply each run in order to an in-memory store keyed by day and return the final rows."""
    valid_rows = [row for row in observations if row[3] is None or abs(row[3]) < INF]
    prices_by_day = {}
    for run_ts, batch in groupby(
        sorted(valid_rows, key=lambda row: (row[6], row[0])), lambda row: row[6]
    ):
        for row in batch:
            prices_by_day.setdefault(row[2].date(), {}).setdefault(row[1], {})[
                row[2]
            ] = row[1:6]
        day_prices = prices_by_day.get(run_ts.date(), {})
        for security, rows_by_ts in day_prices.items():
            day_prices[security] = {
                row[1]: row for row in downsample_daily_prices(rows_by_ts.values())
            }
    return {
        row
        for day_prices in prices_by_day.values()
        for rows_by_ts in day_prices.values()
        for row in rows_by_ts.values()
    }


def test_compaction_keeps_high_low_and_last(spark):
    cases = [
        ([5, 9, 1, 4, 6], [1, 2, 4]),
        ([1, 2, 3, 4], [0, 3]),
        ([9, 1, 9, 1, 5], [2, 3, 4]),
        ([7, 7, 7], [2]),
        ([5, None, 1, 9, 6], [1, 3, 4]),
        ([None, None], [1]),
        ([0.0, -0.0, 0.0], [2]),
    ]
    rows = [
        row
        for n, (values, _) in enumerate(cases)
        for row in minute_series(values, security=n)
    ]
    yesterday_rows = minute_series([5, 9, 1, 4, 6], security=99, days=-1)
    compacted_df = compaction.compact_prices(
        make_price_df(spark, rows + yesterday_rows), [TODAY]
    )
    expected_keys = [
        (n, at(minute)) for n, (_, minutes) in enumerate(cases) for minute in minutes
    ]
    assert collect_sorted_rows(compacted_df, *schemas.PRICE_KEY) == expected_keys + [
        row[:2] for row in yesterday_rows
    ]


def test_compaction_is_idempotent_and_consistent_with_ranking(spark, tiny_slices):
    rng = random.Random(2)
    groups = [
        minute_series(rng.choices([None, -1, 0, 1, 2, 3], k=size), security, days)
        for security, size in enumerate([1, 2, 5, 300])
        for days in (-1, 0)
    ]
    stored_df = make_price_df(spark, [row for group in groups for row in group])
    expected = {row for group in groups for row in downsample_daily_prices(group)}
    compacted_df = compaction.compact_prices(stored_df)
    assert (
        set(collect_sorted_rows(compacted_df))
        == set(collect_sorted_rows(compaction.compact_prices(compacted_df)))
        == expected
    )
    assert collect_sorted_rows(
        prices.latest_prices(compacted_df)
    ) == collect_sorted_rows(prices.latest_prices(stored_df))

    ranked_rows = compaction.rank_high_low_last(stored_df).collect()
    assert {tuple(row[:2]) for row in ranked_rows if not row.would_remove} == {
        expected_row[:2] for expected_row in expected
    }
    hot_key_rows = [
        row
        for row in ranked_rows
        if row.security_id == 3 and row.value_date.date() == TODAY
    ]
    hot_key_rows.sort(key=lambda row: row.value_date, reverse=True)
    price_by_row = {
        row: -INF if row.price_lc is None else row.price_lc for row in hot_key_rows
    }
    expected_ranks = list(range(1, 301))
    assert [row.rn_last for row in hot_key_rows] == expected_ranks
    assert [
        row.rn_low for row in sorted(hot_key_rows, key=price_by_row.get)
    ] == expected_ranks
    assert [
        row.rn_high for row in sorted(hot_key_rows, key=price_by_row.get, reverse=True)
    ] == expected_ranks


def test_upsert_keeps_latest_write_even_with_nulls(spark):
    stored_df = make_price_df(spark, minute_series([1.0, 2.0, 3.0]))
    writes = [
        (7, 1, at(0), None, None, "late", at()),
        write(5, at(0), 9.0),
        write(8, at(1), NAN),
        write(-3, at(2), 0.5),
        write(9, at(0, -900), 4.0, security=2),
    ]
    valid_df = prices.filter_valid_writes(
        make_df(spark, schemas.OBSERVATIONS, writes * 2)
    )
    upserted_df = prices.upsert_prices(stored_df, valid_df)
    assert collect_sorted_rows(upserted_df) == [
        (1, at(0), None, None, "late"),
        (1, at(1), 2.0, "CHF", "desk"),
        (1, at(2), 0.5, "CHF", "desk"),
        (2, at(0, -900), 4.0, "CHF", "desk"),
    ]
    assert collect_sorted_rows(
        prices.upsert_prices(upserted_df, valid_df)
    ) == collect_sorted_rows(upserted_df)


def test_export_window_starts_at_exact_cutoff_and_has_no_upper_bound(spark):
    cutoff = at(0, -400)
    stored_df = make_price_df(
        spark, [(1, cutoff - timedelta.resolution), (2, cutoff), (3, at(0, 9))]
    )
    assert collect_sorted_rows(
        prices.filter_trailing_prices(stored_df, at()), "security_id"
    ) == [(2,), (3,)]
    assert prices.latest_prices(stored_df).count() == 3


def test_change_log_handles_hot_key(spark, tiny_slices):
    writes = [write(seq, at(), float(seq // 2)) for seq in range(200)]
    change_log_df = write_history.build_price_change_log(
        make_price_df(spark, minute_series([0.0])),
        make_df(spark, schemas.OBSERVATIONS, writes * 2),
    )
    assert collect_sorted_rows(
        change_log_df, "seq", "change_kind", "old_price", "write_number"
    ) == [
        (
            seq,
            "update" if seq and seq % 2 == 0 else "unchanged",
            max(seq - 1, 0) // 2,
            seq + 1,
        )
        for seq in range(200)
    ]


def test_correcting_daily_high_does_not_restore_rows_dropped_by_compaction(spark):
    writes = [write(n, at(n), price) for n, price in enumerate([5.0, 9.0, 1.0, 10.0])]
    writes.append(write(4, at(3), 4.0, run=at(4)))
    replayed_df = replay_runs(make_df(spark, schemas.OBSERVATIONS, writes))
    assert collect_sorted_rows(replayed_df, "value_date", "price_lc") == [
        (at(2), 1.0),
        (at(3), 4.0),
    ]


@pytest.mark.parametrize(
    ("seed", "runs_per_leg"), [(0, 99), (1, 99), (2, 99), (0, 5), (3, 2)]
)
def test_replay_matches_sequential_execution(spark, seed, runs_per_leg):
    rng = random.Random(seed)
    writes = [
        write(
            seq,
            at(rng.randrange(10), rng.randrange(-2, 2)),
            rng.choice([None, NAN, INF, *map(float, range(-1, 7))]),
            run=at(rng.randrange(12), rng.randrange(-1, 1)),
            security=rng.randrange(25),
        )
        for seq in range(4000)
    ]
    observations_df = make_df(spark, schemas.OBSERVATIONS, writes + writes[::7])
    actual = collect_sorted_rows(replay_runs(observations_df, runs_per_leg))
    assert len(actual) == len(set(actual))
    assert set(actual) == apply_runs_sequentially(writes)


def test_replay_matches_sequential_execution_on_sample_tables(spark):
    folder = data_folder("sf0.001")
    writes = [
        tuple(row.values()) for row in run_sql(folder, "FROM observations").to_pylist()
    ]
    assert set(
        collect_sorted_rows(replay_collector_runs(spark, folder))
    ) == apply_runs_sequentially(writes)
