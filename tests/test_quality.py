"""Test data quality checks on edge cases and compare estimates with exact counts."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

from pricelake import schemas
from pricelake.operators.components import connected_components
from pricelake.operators.edit_distance import find_fuzzy_matches
from pricelake.quality import duplicates, feeds, names, series, traffic
from pricelake.queries.securities import suggest_security_names
from tests.builders import (
    NAN,
    TODAY,
    at,
    daily_series,
    day,
    make_df,
    make_price_df,
    collect_sorted_rows,
    tables,
    write,
)
from tests.comparison import data_folder, run_sql


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[column + 1] + 1,
                    previous_costs[column] + (a != b),
                )
            )
    return costs[-1]


def test_fuzzy_matching_finds_all_pairs_across_string_lengths(spark):
    rng = random.Random(7)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "a", "é"])
                + text[position + rng.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 3, 4, 9, 30, *range(93, 100), 140]
    known_names = {"".join(rng.choices("abé📈", k=length)) for length in lengths}
    query_names = {
        apply_random_edits(text) for text in sorted(known_names) for _ in range(8)
    }
    matches_df = find_fuzzy_matches(
        *(
            make_df(spark, "name STRING", zip(texts))
            for texts in (query_names, known_names)
        )
    )
    pairs = [
        (a, b) for a in query_names for b in known_names if abs(len(a) - len(b)) <= 2
    ]
    assert collect_sorted_rows(matches_df) == sorted(
        (a, b, d) for a, b in pairs if (d := edit_distance(a, b)) <= 2
    )


def test_name_suggestions_prefer_lowest_edit_distance_then_highest_id(spark):
    inputs = tables(
        spark,
        security_master=[
            (1, None, "Fund A"),
            (2, None, "fund a "),
            (3, None, "Fund B"),
            (4,),
        ],
        feeds=[
            (n, "quote", None, name)
            for n, name in enumerate(["Fund A", " FUND A", None, "Bond"])
        ],
        terms=[(9, 12, "Fund C"), (9, 60, "Fund C")],
    )
    assert collect_sorted_rows(
        names.suggest_security_names(inputs.feeds, inputs.terms, inputs.master)
    ) == [
        (" FUND A", 2, "fund a ", 0),
        ("Bond", None, None, None),
        ("Fund C", 3, "Fund B", 1),
    ]


def test_name_suggestions_match_brute_force_on_sample_tables(spark):
    folder = data_folder("sf0.01")
    master = run_sql(folder, "FROM security_master WHERE name IS NOT NULL").to_pylist()
    unmatched_names = run_sql(
        folder,
        "SELECT name FROM feeds WHERE name IS NOT NULL UNION SELECT name FROM terms "
        "EXCEPT SELECT name FROM security_master",
    )

    def find_closest_match(name):
        normalized_name = name.strip(" ").lower()
        distances = [
            edit_distance(normalized_name, row["name"].strip(" ").lower())
            for row in master
        ]
        distance, row = min(
            zip(distances, master), key=lambda pair: (pair[0], -pair[1]["security_id"])
        )
        return (
            (row["security_id"], row["name"], distance)
            if distance <= 2
            else (None,) * 3
        )

    expected = [
        (name, *find_closest_match(name))
        for name in sorted(unmatched_names["name"].to_pylist())
    ]
    assert collect_sorted_rows(suggest_security_names(spark, folder)) == expected


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(8).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((900, n) for n in range(500, 800)), (1000, 1000)]
    actual = collect_sorted_rows(
        connected_components(make_df(spark, "a BIGINT, b BIGINT", edges))
    )
    assert actual == [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 800), 900]
    ]


def test_duplicates_are_grouped_transitively_by_same_field_matches_only(spark):
    inputs = tables(
        spark,
        security_master=[
            (1, "X1", "a"),
            (2, " x1", "b"),
            (3, "", "B "),
            (4, ""),
            (5, "b", " "),
            (6,),
        ],
        security_parameter_log=[
            (3, 21, "%5ET"),
            (6, 21, "^t"),
            (4, 21, "^T", None, day(-1)),
        ],
    )
    groups_df = duplicates.find_duplicate_security_groups(
        inputs.master, inputs.log, TODAY
    )
    assert collect_sorted_rows(groups_df) == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 4, 1),
        (5, 5, 1),
        (6, 1, 4),
    ]


def test_frozen_price_detection_ignores_null_prices(spark):
    prices = daily_series([2, 2, None, 2, 2, 2, 3, 2, 2, 2, 2]) + [
        (1, at(5), 2.0),
        (1, at(5, 7), 2.0),
    ]
    assert collect_sorted_rows(series.frozen_prices(make_price_df(spark, prices))) == [
        (1, at(), at(0, 5), 2, 6, 5)
    ]


def test_spike_requires_four_neighbours_and_more_than_twofold_deviation(spark):
    prices = (
        daily_series([10, 10, 20, 10, 10])
        + daily_series([10, 0, 4, 10, 12, 12], security=2)
        + daily_series([10, 99, 10, 10], security=3)
    )
    assert collect_sorted_rows(series.price_spikes(make_price_df(spark, prices))) == [
        (2, at(0, 2), 4, 11, 4 / 11)
    ]


def test_rescaling_prefers_lower_scale_when_unit_frequencies_tie(spark):
    prices = [
        (1, at(n), price, "GBP") for n, price in enumerate([200.0, 2.0, 3.0, 150.0])
    ]
    rescaled_rows = collect_sorted_rows(
        series.rescale_minor_units(make_price_df(spark, prices))
    )
    assert [row[3:] for row in rescaled_rows] == [
        (1, 2.0),
        (0, 2.0),
        (0, 3.0),
        (1, 1.5),
    ]


def test_run_with_successful_retry_is_not_an_outage(spark):
    responses = [(0, None), (1, None), (2, None), (2, "ok"), (3, None)]
    payloads_df = make_df(
        spark,
        schemas.PAYLOADS,
        [(n, 1, at(minute), body) for n, (minute, body) in enumerate(responses)],
    )
    expected = [(1, at(0), at(1), 2, at(2)), (1, at(3), at(3), 1, None)]
    assert collect_sorted_rows(feeds.feed_outages(payloads_df)) == expected


def test_layout_changes_ignore_tag_case_order_and_duplicates(spark):
    bodies = ["<P><b><b>", "<B><p>", "plain text", "<h1><a>"]
    inputs = tables(
        spark,
        feeds=[(1, "fund_page")],
        payloads=[(n, 1, at(), body) for n, body in enumerate(bodies)],
    )
    changes_df = feeds.page_layout_changes(inputs.payloads, inputs.feeds)
    assert [row[3:] for row in collect_sorted_rows(changes_df)] == [
        (1, "", "b,p"),
        (2, "a,h1", ""),
    ]


def test_sources_are_compared_within_five_minutes_across_midnight(spark):
    midnight_offset = 14 * 60
    quotes = [
        ("a", -2, 50.0),
        ("a", -2, 100.0),
        ("b", 3, 102.0),
        ("b", 3.5, 102.0),
        ("b", 0, 101.0),
    ]
    observations = [
        (n, 1, at(midnight_offset + minute), price, None, source, at())
        for n, (source, minute, price) in enumerate(quotes)
    ]
    assert collect_sorted_rows(
        feeds.source_disagreements(make_df(spark, schemas.OBSERVATIONS, observations))
    ) == [(1, at(midnight_offset + 3), "b", "a", 102.0, at(midnight_offset - 2), 100.0)]


def test_delay_quantile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(9)
    delays = [round(rng.paretovariate(0.8) - 30, 1) for _ in range(30_000)] + [
        0.0
    ] * 10_000
    observations = [
        write(1, at() - timedelta(seconds=delay), NAN, run=at()) for delay in delays
    ]
    (stats,) = traffic.estimate_arrival_delays(
        make_df(spark, schemas.OBSERVATIONS, observations)
    ).collect()
    assert (stats.row_count, stats.max_delay) == (len(delays), max(delays))
    for quantile, value in [(0.5, stats.p50), (0.9, stats.p90), (0.99, stats.p99)]:
        assert sum(delay <= value for delay in delays) >= (quantile - 0.005) * len(
            delays
        )
        assert sum(delay < value for delay in delays) <= (quantile + 0.005) * len(
            delays
        )


def test_coverage_estimates_are_within_five_percent(spark):
    rng = random.Random(10)
    securities_by_day = defaultdict(set)
    for offset, count in [(0, 9000), (1, 3), (29, 6000), (30, 1), (70, 40)]:
        securities_by_day[offset].update(rng.sample(range(20_000), count))
    prices = [
        (security, at(0, n), 1.0)
        for n, ids in securities_by_day.items()
        for security in ids
    ]
    actual = collect_sorted_rows(
        traffic.estimate_source_coverage(
            make_price_df(spark, [*prices, (1, at(0, 50), None)])
        )
    )
    assert [row[:3] for row in actual] == [
        ("unknown", day(n), len(ids)) for n, ids in securities_by_day.items()
    ]
    for row, offset in zip(actual, list(securities_by_day)):
        securities_30d = set().union(
            *(securities_by_day[n] for n in range(offset - 29, offset + 1))
        )
        for estimate, exact in zip(
            row[3:], (len(securities_by_day[offset]), len(securities_30d))
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({-1: 20_000, -2: 600, -3: 290, **dict.fromkeys(range(39_110), 1)})
    securities = random.Random(11).sample(list(counts.elements()), 60_000)
    observations_df = make_df(
        spark,
        schemas.OBSERVATIONS,
        [write(1, at(), None, security=security) for security in securities],
    )
    actual = collect_sorted_rows(traffic.estimate_busiest_securities(observations_df))
    assert [(row[0], row[1], row[3]) for row in actual] == [
        (TODAY, -2, 60_000),
        (TODAY, -1, 60_000),
    ]
    assert all(
        abs(estimate - counts[security]) <= 300 for _, security, estimate, _ in actual
    )
