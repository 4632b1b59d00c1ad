"""Rebuild the price table produced by sequential collection runs, without looping over the runs.

Each run writes its prices and then compacts its own date. Compaction is lossy: if the retained
high is later corrected downwards, the second-highest row has already been dropped. The result
therefore depends on the order of the runs, but only within a single security and day.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from pricelake.functions.control import let
from pricelake.operators.compaction import ROLES, role_aggregates, role_sort_key
from pricelake.operators.grouping import max_row_per_key
from pricelake.operators.joins import lookup
from pricelake.operators.ordered import GroupOrder, rank
from pricelake.operators.prices import filter_valid_writes, upsert_prices
from pricelake.schemas import PRICE_VALUES
from pricelake.session import task_slots
from pricelake.sources.scratch import materialize

_WRITE_ORDER = ["run_ts", "seq"]
_SECURITY_DAY_KEY = ["security_id", "value_day"]


def replay_runs(observations: DataFrame, runs_per_chunk: int = 20_000) -> DataFrame:
    """Return the result of applying every run, in order, to an empty price table.

    A task holds three rows per run for a given security and day, so days with more than
    ``runs_per_chunk`` runs are replayed in multiple chunks.
    """
    writes = filter_valid_writes(observations)
    runs = materialize(
        writes.select(to_date("run_ts"), "run_ts").toDF("value_day", "step").distinct()
    )
    first_runs = runs.groupBy("value_day").agg(F.min("step").alias("first_run"))
    # One row per calendar date, so the broadcast cannot grow with the number of writes.
    dated_writes = writes.withColumn("value_day", to_date("value_date")).join(
        broadcast(first_runs), "value_day", "left"
    )
    is_compactable = col("first_run").isNotNull() & (
        to_date("run_ts") <= col("value_day")
    )
    # A future-dated row is not compacted until the first run on its value date.
    compactable = dated_writes.filter(is_compactable).withColumn(
        "step", greatest("run_ts", "first_run")
    )
    group_order = GroupOrder.of(compactable, _SECURITY_DAY_KEY, ["value_date", "seq"])
    # Regular days reuse one shuffle for all steps. Skewed days are reshuffled at each step.
    regular_rows, skewed_rows = group_order.split(compactable)
    subsets = [
        regular_rows.repartition(
            group_order.width or task_slots(writes.sparkSession), *_SECURITY_DAY_KEY
        )
    ]
    if group_order.cuts is not None:
        subsets.append(skewed_rows)
    folded = (
        _fold_runs_in_chunks(_aggregate_run_candidates(subset), runs, runs_per_chunk)
        for subset in subsets
    )
    compacted = reduce(DataFrame.unionByName, folded).select(
        "security_id", inline(array_distinct(array(*ROLES)))
    )
    return upsert_prices(compacted, dated_writes.filter(~is_compactable), _WRITE_ORDER)


def _aggregate_run_candidates(writes: DataFrame) -> DataFrame:
    """Return the ``high``, ``low`` and ``last`` rows for each security and run.

    Compaction can retain only these candidates. The run's other rows matter only because they
    overwrite earlier ones, which each candidate records in ``replaced_at``.
    """
    keys = [*_SECURITY_DAY_KEY, "value_date"]
    projected = writes.select(*keys, *PRICE_VALUES, *_WRITE_ORDER, "step")
    latest_per_run = max_row_per_key(projected, [*keys, "step"], _WRITE_ORDER)
    replaced_at = lead("step").over(Window.partitionBy(*keys).orderBy("step"))
    return (
        latest_per_run.withColumn("replaced_at", replaced_at)
        .groupBy(*_SECURITY_DAY_KEY, "step")
        .agg(*role_aggregates(struct("value_date", *PRICE_VALUES, "replaced_at")))
    )


def _fold_runs_in_chunks(
    candidates: DataFrame, runs: DataFrame, runs_per_chunk: int
) -> DataFrame:
    """Fold each day's runs in chunks, passing each chunk's result to the next as its first run."""
    (max_daily_runs,) = runs.groupBy("value_day").count().agg(F.max("count")).first()
    num_chunks = math.ceil((max_daily_runs or 0) / runs_per_chunk)
    if num_chunks <= 1:
        return _fold_runs(candidates)

    ranked_runs = GroupOrder.of(runs, ["value_day"], ["step"]).running(
        runs, number=rank()
    )
    run_chunks = ranked_runs.select(
        "step", floor((col("number") - 1) / runs_per_chunk).alias("leg")
    )
    chunked_candidates = materialize(lookup(candidates, run_chunks, "step"))
    state = chunked_candidates.drop("leg").filter(lit(False))
    for chunk_id in range(num_chunks):
        chunk = chunked_candidates.filter(col("leg") == chunk_id).drop("leg")
        state = materialize(_fold_runs(state.unionByName(chunk)))
    return state


def _fold_runs(candidates: DataFrame) -> DataFrame:
    """Reduce the runs for each security and day to the rows retained after the final run.

    If the overall high and low are never overwritten, they are guaranteed to be retained, so the
    sequential fold is skipped.
    """

    def aggregate_role(role: str) -> Column:
        sort_key = role_sort_key(
            role, col(f"{role}.price_lc"), col(f"{role}.value_date")
        )
        return max_by(role, struct(sort_key, "step")).alias(role)

    run = struct("step", array_distinct(array(*ROLES)).alias("rows"))
    daily_runs = candidates.groupBy(*_SECURITY_DAY_KEY).agg(
        F.max("step").alias("step"),
        collect_list(run).alias("runs"),
        *map(aggregate_role, ROLES),
    )
    role_rows = array(*ROLES)
    can_skip_fold = isnull("high.replaced_at") & isnull("low.replaced_at")
    folded = aggregate(sort_array("runs"), F.slice(role_rows, 1, 0), _apply_run)
    return daily_runs.withColumn(
        "final", when(can_skip_fold, role_rows).otherwise(folded)
    ).select(
        *_SECURITY_DAY_KEY,
        "step",
        *(col("final")[i].alias(role) for i, role in enumerate(ROLES)),
    )


def _apply_run(stored: Column, run: Column) -> Column:
    """Return the high, low and last rows after applying one run's upserts and compaction."""

    def select_role_row(rows: Column, role: str) -> Column:
        def with_sort_key(row: Column) -> Column:
            sort_key = role_sort_key(role, row["price_lc"], row["value_date"])
            return struct(sort_key.alias("key"), row.alias("row"))

        return array_max(transform(rows, with_sort_key))["row"]

    retained = F.filter(
        stored,
        lambda row: row["replaced_at"].isNull() | (row["replaced_at"] > run["step"]),
    )
    return let(
        concat(retained, run["rows"]),
        lambda rows: array(*(select_role_row(rows, role) for role in ROLES)),
    )
