"""Merging a batch into days of the price store, with a ledger of all that thinning removes."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    isnull,
    lead,
    lit,
    pmod,
    to_date,
    when,
)

from pricelake.functions.times import is_on_dates
from pricelake.operators.compaction import role_sort_key
from pricelake.operators.sizing import max_rows_per_task, estimate_num_partitions
from pricelake.schemas import PRICE_VALUES
from pricelake.sources.day_table import DayTable
from pricelake.sources.scratch import materialized
from pricelake.streaming.tables import MergeLog

_SLICE_KEY = ["day", "security_id", "slice"]


@contextmanager
def recalled_days(
    ledger: MergeLog, doubtful: DataFrame, max_listed: int
) -> Iterator[DataFrame]:
    """The ledger's unresolved rows of the securities' days on which the given writes lie.

    Up to ``max_listed`` securities are picked by a filter. If they are more, they are joined.
    """
    if ledger.is_new():
        yield ledger.entries(())
        return
    day = to_date("value_date").alias("day")
    # Once stored, the groups have a known size, so that a few of them never shuffle the ledger.
    with materialized(doubtful.select("security_id", day).distinct()) as groups:
        (days,) = groups.agg(collect_set("day")).first()
        listed = (
            groups.select("security_id").distinct().take(max_listed + 1) if days else []
        )
        rows = ledger.entries(days)
        if len(listed) <= max_listed:
            # The ledger is sorted by security, so Parquet skips the pages of all others.
            yield rows.filter(
                col("security_id").isin([it.security_id for it in listed])
            )
            return
        picked = rows.select("*", day).join(groups, groups.columns, "left_semi")
        with materialized(picked.drop("day")) as recalled:
            yield recalled


def merge_days(
    store: DayTable,
    ledger: MergeLog,
    days: Collection[date],
    thin: Collection[date],
    rivals: DataFrame,
    precedence: Sequence[str],
    logged: DataFrame,
) -> None:
    """Replace ``days`` by each key's greatest rival by ``precedence``, thinning those in ``thin``.

    The ledger first takes the rows ``logged``, and those rivals marked ``unlogged`` that do not
    stay. A large batch is shuffled once, into ranges of days, and that order serves to pick the
    winners, to thin them and to write the days. A security with more rows than a task should get is
    thinned in slices, whose few survivors are then thinned together.
    """
    row_count, busy = _measure_skew(rivals)
    width = estimate_num_partitions(rivals.sparkSession, row_count)
    is_busy = col("security_id").isin(busy).eqNullSafe(True)
    is_thinned = (
        lit(True) if set(days) <= set(thin) else is_on_dates("value_date", thin)
    )
    sliced = rivals.select(
        *dict.fromkeys([*store.columns, *precedence]),
        col("unlogged").eqNullSafe(True).alias("unlogged"),
        to_date("value_date").alias("day"),
        pmod(F.hash("value_date"), when(is_busy, width).otherwise(1)).alias("slice"),
    )
    if width:
        sliced = sliced.repartitionByRange(width, *_SLICE_KEY)
    judged = _flag_retained_rows(
        sliced, [*precedence, *PRICE_VALUES, "unlogged"], is_thinned
    )
    columns = [*store.columns, "unlogged", "stays"]
    with materialized(judged.filter("stays OR unlogged").select(*columns)) as merged:
        if busy:
            is_open = is_busy & is_thinned & col("stays")
            whole = {"day": to_date("value_date"), "slice": lit(0)}
            final = _flag_retained_rows(
                merged.filter(is_open).withColumns(whole), (), is_thinned
            )
            merged = merged.filter(~is_open).unionByName(final.select(*columns))
        # The ledger takes a row before it leaves the store.
        displaced = merged.filter("unlogged AND NOT stays").select(*store.columns)
        ledger.append(displaced.unionByName(logged, allowMissingColumns=True), days)
        store.replace_days(days, merged.filter("stays"), by_day=width is not None)


def _measure_skew(rows: DataFrame) -> tuple[int, list[int]]:
    """The number of rows, and the securities that overfill a task: fewer than there are tasks."""
    is_busy = col("count") > max_rows_per_task(rows.sparkSession)
    counts = rows.groupBy("security_id").count()
    total, busy = counts.agg(
        F.sum("count"), collect_list(when(is_busy, col("security_id")))
    ).first()
    return total or 0, busy


def _flag_retained_rows(
    rows: DataFrame, precedence: Sequence[str], is_thinned: Column
) -> DataFrame:
    """Add ``stays``: whether a row wins its key and then survives the thinning of its slice."""
    price = col("price_lc")
    time = col("value_date")
    wins = col("wins")
    in_order = Window.partitionBy(*_SLICE_KEY).orderBy("value_date", *precedence)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    high, low = (
        F.max(when(wins, role_sort_key(role, price, time))).over(whole)["time"]
        for role in ("high", "low")
    )
    has_role = isnull("next_time") | (time == high) | (time == low)
    return (
        rows.withColumn("next_time", lead(time).over(in_order))
        .withColumn("wins", ~time.eqNullSafe(col("next_time")))
        .withColumn("stays", wins & (has_role | ~is_thinned))
    )
