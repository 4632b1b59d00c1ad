"""Validate the parameter log for internal consistency and against the stored prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    posexplode,
    shiftright,
    to_date,
    unix_date,
    when,
)

from pricelake.schemas import Parameter

_KEY = ["security_id", "parameter_id"]
_UNBOUNDED_DAY = 2**31 - 1


def count_parameter_conflicts(log: DataFrame) -> DataFrame:
    """Count duplicate rows, inverted date ranges and conflicting pairs per security and parameter.

    Two rows conflict if their values differ and their validity intervals overlap. To avoid a
    self-join, conflicts are counted as all overlapping pairs minus those with the same value.
    """
    deduplicated = (
        log.groupBy(*log.columns)
        .agg(count("*").alias("copies"))
        .withColumns({"first": _first_day(), "last": _last_day()})
    )
    is_inverted = col("last") < col("first")
    intervals = deduplicated.filter(~is_inverted)
    pair_count = col("pairs")
    findings = (
        deduplicated.select(
            *_KEY, (col("copies") - 1).alias("repeats"), is_inverted.alias("inverted")
        )
        .unionByName(_count_overlaps(intervals, _KEY), allowMissingColumns=True)
        .unionByName(
            _count_overlaps(intervals, [*_KEY, "parameter_value"]).withColumn(
                "pairs", -pair_count
            ),
            allowMissingColumns=True,
        )
    )
    counts = findings.groupBy(*_KEY).agg(
        F.sum("repeats").alias("repeated_rows"),
        count_if("inverted").alias("inverted_rows"),
        coalesce(F.sum(pair_count), lit(0)).alias("conflicting_pairs"),
    )
    return counts.filter(
        greatest("repeated_rows", "inverted_rows", "conflicting_pairs") > 0
    )


def find_unconfigured_sources(prices: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize prices whose source was not configured on their date, per security and source.

    Prices and log entries are unioned and aggregated into one timeline with a row per date. A date
    is covered if the running maximum of the entries' end dates is on or after it.
    """
    group_cols = ["security_id", "source"]
    stored = prices.select(
        *group_cols, unix_date(to_date("value_date")).alias("day"), "value_date"
    )
    configured = (
        log.filter(col("parameter_id") == Parameter.DATA_SOURCE)
        .select(
            "security_id",
            col("parameter_value").alias("source"),
            _first_day().alias("day"),
            _last_day().alias("until"),
        )
        .dropna(subset="source")
    )
    timeline = (
        stored.unionByName(configured, allowMissingColumns=True)
        .groupBy(*group_cols, "day")
        .agg(
            count("value_date").alias("rows"),
            F.min("value_date").alias("first_time"),
            F.max("value_date").alias("last_time"),
            F.max("until").alias("until"),
        )
        .withColumn(
            "until", F.max("until").over(Window.partitionBy(*group_cols).orderBy("day"))
        )
    )
    is_uncovered = isnull("until") | (col("until") < col("day"))
    totals = timeline.groupBy(*group_cols).agg(
        F.sum(when(is_uncovered, col("rows"))).alias("uncovered_rows"),
        F.sum("rows").alias("all_rows"),
        F.min(when(is_uncovered, col("first_time"))).alias("first_time"),
        F.max(when(is_uncovered, col("last_time"))).alias("last_time"),
    )
    return totals.filter(col("uncovered_rows") > 0)


def _first_day() -> Column:
    return coalesce(unix_date("valid_from"), lit(-_UNBOUNDED_DAY))


def _last_day() -> Column:
    return coalesce(unix_date("valid_to"), lit(_UNBOUNDED_DAY))


def _count_overlaps(intervals: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count overlapping interval pairs per group, by the start date of the later interval.

    Intervals that start on the same date overlap each other and every interval still open. Starts
    and ends are pre-aggregated by date, so a window partition has at most one row per date.
    """
    events = intervals.select(
        *group_cols, posexplode(array("first", "last")).alias("is_end", "day")
    )
    daily_counts = events.groupBy(*group_cols, "day").agg(
        F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends")
    )
    starts = col("starts")
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_count = coalesce(F.sum(starts - col("ends")).over(preceding_window), lit(0))
    pair_count = starts * open_count + shiftright(starts * (starts - 1), 1)
    return daily_counts.select(*_KEY, pair_count.alias("pairs"))
