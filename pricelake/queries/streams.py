"""Replay stored tables through each streaming job in batches, resuming the job between batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.times import period_number
from pricelake.operators.tickers import BAR_SOURCE
from pricelake.queries.workspace import Workspace
from pricelake.streaming.alerts import JumpAlerts, SilenceAlerts, SourceHealth
from pricelake.streaming.all_sources import AllSources
from pricelake.streaming.collectors import DocumentPrices, TickerPrices
from pricelake.streaming.job import replay, replay_multiple_inputs
from pricelake.streaming.prices import CollectPrices, HighLowLast, LatestPrices


def stream_collect_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all price writes and return the price store with the affected days compacted."""
    workspace = Workspace(spark, folder)
    job = CollectPrices(workspace.current_store(), workspace.path("stream"))
    return replay(job, workspace.tables.observations, F.col("seq"))


def stream_high_low_last(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all price writes and return each security's daily high, low and last tick."""
    workspace = Workspace(spark, folder)
    return replay(
        HighLowLast(spark, workspace.path("stream")),
        workspace.tables.observations,
        F.col("seq"),
    )


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all price writes and return the latest-price table."""
    workspace = Workspace(spark, folder)
    job = LatestPrices(workspace.tables.prices, workspace.path("stream"))
    return replay(job, workspace.tables.observations, F.col("seq"))


def stream_document_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all saved responses and return the extracted prices."""
    workspace = Workspace(spark, folder)
    job = DocumentPrices(workspace.tables, workspace.path("stream"))
    return replay(job, workspace.tables.read("payloads"), F.col("payload_id"))


def stream_ticker_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all saved bars and return the derived prices."""
    workspace = Workspace(spark, folder)
    job = TickerPrices(
        workspace.tables, workspace.empty_store(), workspace.path("stream")
    )
    return replay(job, workspace.tables.bars, F.col("bar_id"))


def stream_all_sources(
    spark: SparkSession, folder: str, source: str = BAR_SOURCE
) -> DataFrame:
    """Stream all bars, responses and price writes, and return the store with each row's origin."""
    workspace = Workspace(spark, folder)
    job = AllSources(
        workspace.tables, workspace.current_store(), workspace.path("stream"), source
    )
    offset_cols = {"bars": "bar_id", "payloads": "payload_id", "observations": "seq"}
    inputs = {
        name: (workspace.tables.read(name), F.col(col))
        for name, col in offset_cols.items()
    }
    return replay_multiple_inputs(job, inputs)


def stream_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect price writes that differ from the security's previous one by more than 10%."""
    workspace = Workspace(spark, folder)
    return replay(
        JumpAlerts(spark, workspace.path("stream")),
        workspace.tables.observations,
        F.col("seq"),
    )


def stream_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of more than three hours in which no price arrived for a security."""
    workspace = Workspace(spark, folder)
    run_time = period_number(F.col("run_ts"), timedelta(seconds=1))
    return replay(
        SilenceAlerts(spark, workspace.path("stream")),
        workspace.tables.observations,
        run_time,
    )


def stream_source_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document source's fetch failures over a one-hour sliding window."""
    workspace = Workspace(spark, folder)
    job = SourceHealth(workspace.tables.feeds, workspace.path("stream"))
    return replay(job, workspace.tables.read("payloads"), F.col("payload_id"))
