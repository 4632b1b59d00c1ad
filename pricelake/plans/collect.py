"""Ticker and document collectors: extract prices, upsert them and downsample each run date.

A source failure produces a rejected row and never fails the run. Every step overwrites its own
output, so an interrupted run can safely be restarted.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelake.functions.times import to_naive_utc, time_literal
from pricelake.operators import candidates, documents, tickers
from pricelake.operators.bars import filter_by_run
from pricelake.operators.grouping import collect_distinct_days
from pricelake.operators.joins import lookup
from pricelake.plans.maintenance import write_prices
from pricelake.schemas import FeedKind
from pricelake.sources.day_table import DayTable
from pricelake.sources.outcomes import RunOutcomes
from pricelake.sources.tables import Tables

# Per-collector ordering that resolves prices for the same security and timestamp (last write wins).
PRECEDENCE = {
    candidates.TICKERS: ["run_ts"],
    candidates.DOCUMENTS: documents.DOCUMENT_PRECEDENCE,
}


@dataclass(frozen=True)
class RunReport:
    """Metrics for a collector run. A unit is a configured ticker or a stored response."""

    units: int
    failed_units: int
    accepted_prices: int
    rows_removed: int


def get_run_outcomes(
    spark: SparkSession, audit: str, collector: str, as_of: datetime | None
) -> RunOutcomes:
    """Return the audit output (rejects and counts) of a run, or a backfill if ``as_of`` is None."""
    run_id = "backfill" if as_of is None else f"{to_naive_utc(as_of):%Y%m%dT%H%M%S}"
    return RunOutcomes(spark, audit, collector, run_id)


def collect_tickers(
    tables: Tables,
    store: DayTable,
    audit: str,
    as_of: datetime,
    source: str = tickers.BAR_SOURCE,
) -> RunReport:
    """Price every configured security from the ``as_of`` run's bars and downsample the run date."""
    runs = tables.spark.range(1).select(time_literal(as_of).alias("run_ts"))
    outcomes = get_run_outcomes(tables.spark, audit, candidates.TICKERS, as_of)
    days = [to_naive_utc(as_of).date()]
    return _run_ticker_collector(
        tables, runs, filter_by_run(tables.bars, as_of), source, store, outcomes, days
    )


def backfill_tickers(
    tables: Tables, store: DayTable, audit: str, source: str = tickers.BAR_SOURCE
) -> RunReport:
    """Process all stored ticker runs in one batch and downsample each run date."""
    bars = tables.bars
    outcomes = get_run_outcomes(tables.spark, audit, candidates.TICKERS, None)
    days = collect_distinct_days(bars, "run_ts")
    return _run_ticker_collector(
        tables, tickers.get_distinct_runs(bars), bars, source, store, outcomes, days
    )


def collect_documents(
    tables: Tables, store: DayTable, audit: str, as_of: datetime
) -> RunReport:
    """Extract prices from the ``as_of`` run's responses and downsample the run date.

    A page may report a price dated days earlier. It is stored under that date without downsampling.
    """
    outcomes = get_run_outcomes(tables.spark, audit, candidates.DOCUMENTS, as_of)
    days = [to_naive_utc(as_of).date()]
    return _run_document_collector(
        tables, filter_by_run(tables.payloads, as_of), store, outcomes, days
    )


def backfill_documents(tables: Tables, store: DayTable, audit: str) -> RunReport:
    """Reprocess the entire response archive and downsample each run date."""
    outcomes = get_run_outcomes(tables.spark, audit, candidates.DOCUMENTS, None)
    days = collect_distinct_days(tables.read("payloads"), "run_ts")
    return _run_document_collector(tables, tables.payloads, store, outcomes, days)


def _run_ticker_collector(
    tables: Tables,
    runs: DataFrame,
    bars: DataFrame,
    source: str,
    store: DayTable,
    outcomes: RunOutcomes,
    run_days: Collection[date],
) -> RunReport:
    outcomes.write(
        tickers.build_ticker_candidates(
            runs, tables.log, tables.master, bars, tables.symbols, source
        )
    )
    unit_counts = candidates.count_ticker_units(outcomes.all())
    return _write_run_results(
        outcomes, unit_counts, PRECEDENCE[candidates.TICKERS], store, run_days
    )


def _run_document_collector(
    tables: Tables,
    payloads: DataFrame,
    store: DayTable,
    outcomes: RunOutcomes,
    run_days: Collection[date],
) -> RunReport:
    outcomes.write(
        documents.build_document_candidates(
            payloads, tables.feeds, tables.terms, tables.master
        )
    )
    # Only term-rate payloads can be processed yet yield no candidate, if no configured term matches.
    term_rate_feeds = tables.feeds.filter(col("kind") == FeedKind.TERM_RATES)
    term_rate_payloads = lookup(payloads, term_rate_feeds, "feed_id", "left_semi")
    unit_counts = candidates.count_document_units(term_rate_payloads, outcomes.all())
    return _write_run_results(
        outcomes, unit_counts, PRECEDENCE[candidates.DOCUMENTS], store, run_days
    )


def _write_run_results(
    outcomes: RunOutcomes,
    unit_counts: DataFrame,
    precedence: Sequence[str],
    store: DayTable,
    run_days: Collection[date],
) -> RunReport:
    rows_removed = write_prices(store, outcomes.accepted(), precedence, thin=run_days)
    report = RunReport(
        *unit_counts.agg(*candidates.counter_totals()).first(), rows_removed
    )
    outcomes.finish(asdict(report))
    return report
