"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    col,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricelake.operators.ordered import GroupOrder, running_max
from pricelake.session import num_shuffle_partitions

_MAX_BROADCAST_ROWS = 100_000
_MAX_BROADCAST_BYTES = 8 * 2**20
_SALTS_PER_SHARE = 8
_TIE_SALTS = 4096


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension table that grows with the data.

    No broadcast is forced. Spark broadcasts ``dimension`` if it is under the session's size
    threshold; otherwise both sides are shuffled and adaptive query execution (AQE) splits the
    skewed partitions of ``facts``. AQE can do so only if the dimension comes directly from a
    shuffle, which Spark would skip after an aggregation on the same key. Passing the key through a
    one-element array hides that partitioning, and costs nothing when the dimension is broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    value_cols = [name for name in dimension.columns if name not in keys]
    return facts.join(
        dimension.select(inline(array(struct(*keys))), *value_cols), on, how
    )


def size_aware_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | list[str],
    how: str = "left",
    salt_by: str | None = None,
) -> DataFrame:
    """Join like ``lookup``, but measure ``dimension`` instead of using Spark's size estimate.

    A small dimension is broadcast to avoid shuffling ``facts``. Otherwise a shuffle hash join is
    used, which sorts neither side. If ``salt_by`` is given, hot keys in ``facts`` are detected and
    salted by that column, and only the dimension rows for those keys are replicated.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), on, how)
    keys = [on] if isinstance(on, str) else on
    if salt_by and (num_salts := _salt_count(facts, keys)) is not None:
        facts = facts.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
        dimension = dimension.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        keys = [*keys, "_salt"]
    return lookup(facts, dimension.hint("shuffle_hash"), keys, how).drop("_salt")


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast, collecting only its size statistics."""
    row_bytes = octet_length(struct("*").cast("string"))
    row_count, total_bytes = (
        rows.limit(_MAX_BROADCAST_ROWS + 1).agg(F.count("*"), F.sum(row_bytes)).first()
    )
    return (
        row_count <= _MAX_BROADCAST_ROWS and (total_bytes or 0) <= _MAX_BROADCAST_BYTES
    )


def _salt_count(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the salt count for each key, or None if no key exceeds the average partition size.

    Skew cannot be measured in advance for a stream, so every key gets a small fixed count.
    """
    if facts.isStreaming:
        return lit(_SALTS_PER_SHARE)
    num_partitions = num_shuffle_partitions(facts.sparkSession)
    counts = facts.select(xxhash64(*keys).alias("key")).rollup("key").count()
    # The grand total sorts first, and fewer than ``num_partitions`` keys can be hot.
    top_counts = (
        counts.orderBy(desc("count"), asc_nulls_first("key"))
        .limit(num_partitions)
        .collect()
    )
    skew_ratios = {
        key: count * num_partitions / top_counts[0]["count"]
        for key, count in top_counts[1:]
    }
    if not (hot_keys := [key for key, ratio in skew_ratios.items() if ratio > 1]):
        return None
    # Equal values of different types would hash differently on the two sides of the join.
    key_hash = xxhash64(*(col(key).try_cast(dict(facts.dtypes)[key]) for key in keys))
    return when(
        key_hash.isin(hot_keys), math.ceil(_SALTS_PER_SHARE * skew_ratios[hot_keys[0]])
    ).otherwise(1)


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """Match each left row to the latest right row with the same key at or before its timestamp.

    The struct column ``name`` holds ``time_col`` and the other non-key columns of ``right``, or
    null if there is no match. Both sides are unioned into one timeline to avoid generating row
    pairs, and the timeline of a hot key is split into slices.
    """
    value_cols = [column for column in right.columns if column not in (*keys, time_col)]
    right_rows = right.select(
        *keys,
        time_col,
        struct(time_col, *value_cols).alias(name),
        lit(0).alias("_turn"),
    )
    # On equal timestamps, left rows sort after the right row. Salting lets them span slices.
    left_rows = left.withColumn(
        "_turn", pmod(F.hash(*left.columns), lit(_TIE_SALTS)) + 1
    )
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True)
    group_order = GroupOrder.of(timeline, keys, [time_col, "_turn"])
    matched = group_order.running(timeline, **{name: running_max(col(name))})
    return matched.filter(col("_turn") > 0).drop("_turn")
