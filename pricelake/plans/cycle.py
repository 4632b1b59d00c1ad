"""Run a scheduled cycle: both collectors, then the exporter, with the same store and as-of time."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pricelake.operators.candidates import DOCUMENTS, TICKERS
from pricelake.operators.tickers import BAR_SOURCE
from pricelake.plans import collect, export
from pricelake.sources.day_table import DayTable
from pricelake.sources.json_files import JSON_LINES, JsonFormat
from pricelake.sources.tables import Tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleReport:
    """Metrics for both collectors and the row count of each exported dataset."""

    tickers: collect.RunReport
    documents: collect.RunReport
    exported: dict[str, int]


def run_collectors(
    tables: Tables,
    store: DayTable,
    audit: str,
    as_of: datetime,
    source: str = BAR_SOURCE,
) -> dict[str, collect.RunReport]:
    """Run the ticker collector, then the document collector, whose prices win on key conflicts.

    A collector that has already completed this run is skipped, so an interrupted cycle resumes
    where it stopped and a rerun cannot overwrite a document price with a ticker price.
    """
    collectors = {
        TICKERS: partial(collect.collect_tickers, source=source),
        DOCUMENTS: collect.collect_documents,
    }
    reports = {}
    for name, collector in collectors.items():
        existing_report = collect.get_run_outcomes(
            tables.spark, audit, name, as_of
        ).report()
        if existing_report is None:
            reports[name] = collector(tables, store, audit, as_of)
        else:
            logger.info("%s has already finished the run of %s", name, as_of)
            reports[name] = collect.RunReport(**existing_report)
    return reports


def collect_and_export(
    tables: Tables,
    store: DayTable,
    audit: str,
    export_dir: str,
    as_of: datetime,
    source: str = BAR_SOURCE,
    layout: JsonFormat = JSON_LINES,
) -> CycleReport:
    """Run both collectors and, once their writes have finished, export from the updated store."""
    reports = run_collectors(tables, store, audit, as_of, source)
    updated_tables = tables.replacing(security_prices=store.read())
    export_counts = export.export_snapshot(updated_tables, export_dir, as_of, layout)
    return CycleReport(reports[TICKERS], reports[DOCUMENTS], export_counts)
