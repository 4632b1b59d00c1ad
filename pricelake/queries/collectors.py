"""Run the ticker and document collectors, end to end or one stage at a time."""

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import bars, candidates, documents, tickers
from pricelake.plans import collect, cycle, export
from pricelake.queries.workspace import AS_OF, Workspace
from pricelake.schemas import FeedKind
from pricelake.sources.outcomes import RunOutcomes
from pricelake.sources.tables import Tables


def collect_ticker_prices(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the ticker collector once and return the updated price store."""
    workspace = Workspace(spark, folder)
    store = workspace.current_store()
    collect.collect_tickers(workspace.tables, store, workspace.audit, as_of)
    return store.read()


def collect_document_prices(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the document collector once and return the updated price store."""
    workspace = Workspace(spark, folder)
    store = workspace.current_store()
    collect.collect_documents(workspace.tables, store, workspace.audit, as_of)
    return store.read()


def backfill_ticker_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all saved ticker runs and return the updated price store."""
    workspace = Workspace(spark, folder)
    store = workspace.current_store()
    collect.backfill_tickers(workspace.tables, store, workspace.audit)
    return store.read()


def backfill_document_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess the full response archive and return the updated price store."""
    workspace = Workspace(spark, folder)
    store = workspace.current_store()
    collect.backfill_documents(workspace.tables, store, workspace.audit)
    return store.read()


def collect_and_export_cycle(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run both collectors and the exporter, and return the exported latest prices."""
    workspace = Workspace(spark, folder)
    cycle.collect_and_export(
        workspace.tables,
        workspace.current_store(),
        workspace.audit,
        workspace.export,
        as_of,
    )
    return export.latest_prices(workspace.tables).read(workspace.export)


def run_summary(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each collector's metrics for one cycle, including the rows removed by compaction."""
    workspace = Workspace(spark, folder)
    reports = cycle.run_collectors(
        workspace.tables, workspace.current_store(), workspace.audit, as_of
    )
    return spark.createDataFrame(
        [(collector, *astuple(report)) for collector, report in reports.items()],
        "collector STRING, units BIGINT, failed_units BIGINT, accepted_prices BIGINT, "
        "rows_removed BIGINT",
    )


def resolve_tickers(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the securities that the ticker collector should price, with their tickers."""
    tables = Tables(spark, folder)
    return tickers.resolve_tickers(tables.log, tables.master, as_of.date())


def scan_bars(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the bars saved by the run at ``as_of``."""
    return bars.filter_by_run(Tables(spark, folder).bars, as_of)


def last_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bar used to price each symbol in each run."""
    return bars.get_last_bars(Tables(spark, folder).bars)


def quote_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price and currency, or the error, for each configured ticker in each run."""
    quotes = _ticker_candidates(Tables(spark, folder))
    return quotes.select(
        "run_ts", "security_id", "symbol", "price_lc", "currency", "error"
    )


def document_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Write all document price candidates to the accepted and rejected tables and read them back."""
    workspace = Workspace(spark, folder)
    outcomes = RunOutcomes(spark, workspace.audit, "candidates")
    outcomes.write(_document_candidates(workspace.tables))
    return outcomes.all()


def union_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Union the accepted, timestamped prices from both collectors' saved runs in write order."""
    tables = Tables(spark, folder)
    return candidates.union_observations(
        ["payload_id", "months"],
        tickers=candidates.split_rejects(_ticker_candidates(tables))[0],
        documents=candidates.split_rejects(_document_candidates(tables))[0],
    )


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return both collectors' rejected candidates, with the originating symbol or response."""
    _, rejected = candidates.split_rejects(_all_candidates(Tables(spark, folder)))
    return rejected.select(
        "collector", "run_ts", "security_id", "symbol", "payload_id", "months", "error"
    )


def collector_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count attempted units, failed units and accepted prices per collector and saved run."""
    tables = Tables(spark, folder)
    payloads = tables.read("payloads")
    responses = documents.responses(payloads, tables.feeds, *FeedKind.ALL)
    ticker_units = candidates.count_ticker_units(_ticker_candidates(tables))
    document_units = candidates.count_document_units(
        responses, _document_candidates(tables)
    )
    return candidates.union_by_collector(
        tickers=candidates.summarize_runs(
            tickers.get_distinct_runs(tables.bars), ticker_units
        ),
        documents=candidates.summarize_runs(
            tickers.get_distinct_runs(payloads), document_units
        ),
    )


def _ticker_candidates(tables: Tables) -> DataFrame:
    runs = tickers.get_distinct_runs(tables.bars)
    return tickers.build_ticker_candidates(
        runs, tables.log, tables.master, tables.bars, tables.symbols
    )


def _document_candidates(tables: Tables) -> DataFrame:
    return documents.build_document_candidates(
        tables.payloads, tables.feeds, tables.terms, tables.master
    )


def _all_candidates(tables: Tables) -> DataFrame:
    return candidates.union_by_collector(
        tickers=_ticker_candidates(tables), documents=_document_candidates(tables)
    )
