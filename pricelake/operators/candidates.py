"""Transformations shared by the ticker and document collectors.

A *candidate* is one attempt to price one security in one run. It has ``run_ts``, the price store
columns and an ``error`` that is null if the attempt succeeded.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from pricelake.functions.control import first_matching_reason
from pricelake.functions.numbers import is_finite
from pricelake.functions.times import floor_minutes
from pricelake.operators.joins import size_aware_lookup
from pricelake.operators.ordered import GroupOrder, rank
from pricelake.operators.sizing import repartition_if_needed, estimate_num_partitions
from pricelake.schemas import PRICE_COLUMNS, FeedKind, RejectReason
from pricelake.sources.scratch import materialize

TICKERS = "tickers"
DOCUMENTS = "documents"
COUNTERS = ["units", "failed_units", "accepted_prices"]


def add_value_date(df: DataFrame, source_ts: Column | None = None) -> DataFrame:
    """Add ``value_date`` from the source timestamp, falling back to the minute of the run.

    Truncating to the minute lets a rerun overwrite its first attempt. Failed rows get a null
    timestamp and price.
    """
    run_minute = floor_minutes("run_ts")
    value_ts = run_minute if source_ts is None else coalesce(source_ts, run_minute)
    succeeded = isnull("error")
    return df.withColumns(
        {
            "value_date": when(succeeded, value_ts),
            "price_lc": when(succeeded, col("price_lc")),
        }
    )


def split_rejects(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidates into accepted and rejected rows. Every row is in exactly one output."""
    succeeded = isnull("error")
    return candidates.filter(succeeded).drop("error"), candidates.filter(~succeeded)


def union_by_collector(**dfs: DataFrame) -> DataFrame:
    """Union the collectors' DataFrames, tagging each row with its ``collector`` name."""
    labelled = (
        df.select(lit(name).alias("collector"), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def union_observations(order_cols: Sequence[str] = (), **dfs: DataFrame) -> DataFrame:
    """Union the collectors' accepted prices into one write log with sequence number ``seq``.

    Writes are ordered by run time, then by collector in argument order, then by whichever
    ``order_cols`` the collector has. Only identical rows share a sequence number, so upserting the
    log is equivalent to running the collectors sequentially. Large logs are range-partitioned for
    numbering.
    """
    collector_index = array_position(lit(list(dfs)), col("collector"))
    writes = materialize(
        union_by_collector(**dfs).withColumns({"turn": collector_index, "log": lit(0)})
    )
    order = GroupOrder.of(
        writes, ["log"], ["run_ts", "turn", *order_cols, *PRICE_COLUMNS]
    )
    numbered = order.running(writes, seq=rank())
    return numbered.select(
        "collector", col("seq").cast("bigint"), *PRICE_COLUMNS, "run_ts"
    )


def count_ticker_units(candidates: DataFrame) -> DataFrame:
    """Compute counters for ticker candidates. Each active source row of a security is one unit."""
    units = col("source_rows")
    failed = col("error").isNotNull()
    return candidates.select(
        "run_ts",
        units.alias("units"),
        when(failed, units).alias("failed_units"),
        when(~failed, units).alias("accepted_prices"),
    )


def count_document_units(responses: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute counters for document candidates. A response is one unit and fails at most once."""
    unit_key = ["run_ts", "payload_id"]
    outcomes = candidates.select(*unit_key, isnull("error").alias("accepted"))
    return (
        outcomes.unionByName(responses.select(*unit_key), allowMissingColumns=True)
        .groupBy(*unit_key)
        .agg(
            lit(1).alias("units"),
            bool_or(~col("accepted")).cast("int").alias("failed_units"),
            count_if("accepted").alias("accepted_prices"),
        )
        .drop("payload_id")
    )


def counter_totals() -> list[Column]:
    """Return aggregate expressions that sum each counter, defaulting to 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in COUNTERS]


def summarize_runs(runs: DataFrame, unit_counts: DataFrame) -> DataFrame:
    """Sum attempted units, failed units and accepted prices per run, including empty runs."""
    combined = unit_counts.unionByName(runs, allowMissingColumns=True)
    return combined.groupBy("run_ts").agg(*counter_totals())


def validate_observations(
    observations: DataFrame, master: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Deduplicate price writes and add an ``error`` column that is null for valid rows.

    Only prices from scraped sources must be positive, because rates can be negative. Writes are
    joined only to the securities and sources that cause a rejection. As long as those sets are
    small, full rows are shuffled only once, regardless of the size of the security master.
    """
    unknown_securities = (
        observations.select("security_id")
        .distinct()
        .join(master, "security_id", "left_anti")
        .withColumn("unknown", lit(True))
    )
    scraped_sources = (
        observations.filter(col("price_lc") <= 0)
        .select("source")
        .distinct()
        .join(feeds.filter(col("kind").isin(*FeedKind.PAGES)), "source", "left_semi")
        .withColumn("scraped", lit(True))
    )
    error = first_matching_reason(
        (isnull("price_lc"), RejectReason.NO_PRICE),
        (~is_finite("price_lc"), RejectReason.BAD_NUMBER),
        (col("scraped") & (col("price_lc") <= 0), RejectReason.NON_POSITIVE),
        (col("unknown") | isnull("security_id"), RejectReason.UNKNOWN_SECURITY),
    )
    flagged = size_aware_lookup(
        observations, materialize(unknown_securities), "security_id", salt_by="seq"
    )
    flagged = size_aware_lookup(
        flagged, materialize(scraped_sources), "source", salt_by="seq"
    )
    num_partitions = estimate_num_partitions(
        observations.sparkSession, observations.count()
    )
    validated = flagged.select(*observations.columns, error.alias("error"))
    return repartition_if_needed(validated, num_partitions, "seq").distinct()
