"""Test that operators return exact results and keep partitions balanced under key skew."""

import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, repeat, spark_partition_id, when

from pricelake.operators import joins, ordered
from pricelake.operators.joins import as_of_join, lookup
from pricelake.operators.ordered import GroupOrder
from pricelake.session import session_settings
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_same_rows, get_physical_plan


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where key 0, null and 500 other keys combined each hold 1/3 of the rows."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500 + 1)
    return spark.range(num_rows).select(
        key.alias("key"), "id", F.hash("id").alias("value")
    )


def test_running_aggregates_are_exact_across_slices(spark, tiny_slices):
    df = create_skewed_df(spark, 30_000)
    order = GroupOrder.of(df, ["key"], ["id"])
    sparse_value = when(col("id") % 9001 == 9000, col("value"))
    aggregates = {
        "rank": ordered.rank(),
        "size": ordered.group_size(),
        "sum": ordered.running_sum(col("value")),
        "max": ordered.running_max(col("value")),
        "earlier": ordered.preceding_max(sparse_value),
    }
    assert order.most_cuts > 5
    expected_df = GroupOrder(["key"], ["id"]).running(df, **aggregates)
    assert collect_sorted_rows(order.running(df, **aggregates)) == collect_sorted_rows(
        expected_df
    )


def test_ties_share_a_rank_across_slices(spark, tiny_slices):
    counts = [1, 40, 2, 3, 1, 1, 25, 1, 1, 1, 7, 2, 1, 1, 9]
    df = make_df(
        spark,
        "key INT, value INT",
        [(1, n) for n, count in enumerate(counts) for _ in range(count)],
    )
    order = GroupOrder.of(df, ["key"], ["value"])
    assert order.most_cuts > 0
    ranks = collect_sorted_rows(
        order.running(df, rank=ordered.rank()).distinct(), "rank"
    )
    assert [rank for (rank,) in ranks] == list(accumulate(counts[:-1], initial=1))


def test_lag_and_lead_are_exact_across_slices_with_bounded_window_size(
    spark, tiny_slices
):
    df = create_skewed_df(spark, 30_000)
    offset_exprs = {
        "before": lag("value", ordered.MAX_REACH),
        "after": lead("value", ordered.MAX_REACH),
    }
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    sliced_df = GroupOrder.of(df, ["key"], ["id"]).neighbours(
        df,
        load=lambda window: F.count("*").over(window.rowsBetween(*unbounded_frame)),
        **{name: expr.over for name, expr in offset_exprs.items()},
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.withColumns(
        {name: expr.over(window) for name, expr in offset_exprs.items()}
    )
    assert_same_rows(sliced_df.select(*expected_df.columns), expected_df.toArrow())
    assert sliced_df.agg(F.max("load")).first()[0] < 30_000 / 16


def test_slice_boundaries_are_correct_within_daylight_saving_gap(spark, tiny_slices):
    timestamps = [datetime(2025, 3, 9, 1) + timedelta(minutes=n) for n in range(200)]
    df = make_df(
        spark, "key INT, time TIMESTAMP_NTZ", [(1, time) for time in timestamps]
    )
    order = GroupOrder.of(df, ["key"], ["time"])
    actual_df = order.running(
        df, rank=ordered.rank(), before=ordered.previous(col("time"))
    )
    expected = zip(timestamps, range(1, 201), [None, *timestamps])
    assert collect_sorted_rows(actual_df, "time", "rank", "before") == list(expected)


def test_small_groups_are_not_sliced(spark):
    assert GroupOrder.of(create_skewed_df(spark, 1000), ["key"], ["id"]).cuts is None


def test_as_of_join_matches_linear_search(spark, tiny_slices):
    rng = random.Random(3)
    right_values = {(rng.choice("aab"), rng.randrange(20, 200)): n for n in range(60)}
    left_rows = [
        (n, rng.choice("aaabc"), rng.choice([77, rng.randrange(220)]))
        for n in range(900)
    ]
    joined_df = as_of_join(
        make_df(spark, "id INT, key STRING, time INT", left_rows),
        make_df(
            spark,
            "key STRING, time INT, value INT",
            [(*key_and_time, n) for key_and_time, n in right_values.items()],
        ),
        ["key"],
        "time",
        "match",
    )

    def find_value_as_of(key, time):
        return next(
            (
                right_values[key, t]
                for t in range(time, 0, -1)
                if (key, t) in right_values
            ),
            None,
        )

    assert collect_sorted_rows(joined_df, "id", "match.value") == [
        (n, find_value_as_of(*key_and_time)) for n, *key_and_time in left_rows
    ]


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    facts_df = create_skewed_df(spark, 60_000)
    with session_settings(spark, skew_join_settings):
        joined_df = lookup(facts_df, facts_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("limit", "join"), [(50, "BroadcastHashJoin"), (49, "ShuffledHashJoin")]
)
def test_dimension_is_broadcast_only_within_row_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", limit)
    joined_df = joins.size_aware_lookup(
        spark.range(1000), spark.range(50), "id", "inner"
    )
    assert len(joined_df.collect()) == 50
    assert join in get_physical_plan(joined_df)


def test_salting_distributes_hot_key_without_adaptive_execution(spark, no_broadcasts):
    facts_df = create_skewed_df(spark, 30_000)
    keys_df = spark.range(501).toDF("key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.size_aware_lookup(facts_df, keys_df, "key", salt_by="id")
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4


def test_lookup_without_hot_keys_skips_salting_and_sorting(spark, no_broadcasts):
    facts_df = spark.range(5000).selectExpr("id % 500 AS key", "id")
    joined_df = joins.size_aware_lookup(
        facts_df, spark.range(500).toDF("key"), "key", "inner", salt_by="id"
    )
    assert len(joined_df.collect()) == 5000
    assert "_salt" not in get_physical_plan(
        joined_df
    ) and "Sort" not in get_physical_plan(joined_df)


def test_only_hot_keys_are_salted(spark):
    salt_count = joins._salt_count(create_skewed_df(spark, 3000), ["key"])
    keys_df = spark.range(501).selectExpr("int(id) AS key")
    assert collect_sorted_rows(keys_df.filter(salt_count > 1)) == [(0,)]


def test_few_wide_rows_exceed_broadcast_size_limit(spark):
    assert not joins.fits_broadcast(spark.range(9).select(repeat(lit("x"), 2**20)))
