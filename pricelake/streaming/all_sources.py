"""A streaming job that merges both collectors and the write backlog into one price store."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from pricelake import schemas
from pricelake.functions.numbers import is_storable
from pricelake.functions.times import floor_minutes
from pricelake.operators import tickers
from pricelake.operators.bars import pricing_bar_order
from pricelake.operators.candidates import DOCUMENTS, TICKERS
from pricelake.operators.documents import DOCUMENT_PRECEDENCE, build_document_candidates
from pricelake.operators.grouping import max_row_per_key
from pricelake.schemas import PRICE_KEY, RejectReason
from pricelake.sources.day_table import DayTable
from pricelake.sources.scratch import materialized
from pricelake.sources.tables import Tables
from pricelake.streaming.job import StreamJob, read_folder_stream
from pricelake.streaming.merging import merge_days
from pricelake.streaming.prices import read_ledger_history
from pricelake.streaming.tables import BatchState, Ledger, MergeLog

BACKLOG = "backlog"
STORED = "stored"
# Input table per origin. For equal run times, later origins take precedence.
INPUTS = {TICKERS: "bars", DOCUMENTS: "payloads", BACKLOG: "observations"}

_PROVENANCE_SCHEMA = "origin STRING, run_ts TIMESTAMP_NTZ"
_ATTEMPT_SCHEMA = (
    f"{schemas.SECURITY_PRICES}, {_PROVENANCE_SCHEMA}, resolution STRING, bar_ts TIMESTAMP_NTZ, "
    "bar_id BIGINT, payload_id BIGINT, months INT, seq BIGINT, error STRING"
)
_WRITE_ORDER = list(dict.fromkeys(["run_ts", "turn", *DOCUMENT_PRECEDENCE, "seq"]))
_CALENDAR_SCHEMA = (
    "day DATE, newest_run TIMESTAMP_NTZ, has_run BOOLEAN, touched BOOLEAN"
)


class AllSources(StreamJob):
    """Ingest prices from the ``bars``, ``payloads`` and ``observations`` landing subfolders.

    Writes are ordered by run time, origin and input position, regardless of arrival order. Every
    date with at least one run is kept downsampled. The three inputs feed a single query, so the
    store has a single writer. Stored rows include the ``origin`` and ``run_ts`` of their write.

    Each batch is merged with the stored rows of the affected days. Every write attempt and every
    displaced pre-existing row is also appended to a ledger. The ledger is read for a security and
    day only if a write matches a stored key or is not newer than all earlier writes to that date.
    """

    def __init__(
        self,
        tables: Tables,
        store: DayTable,
        folder: str,
        source: str = tickers.BAR_SOURCE,
    ):
        super().__init__(tables.spark, folder)
        self.store = store.widened(_PROVENANCE_SCHEMA)
        self._tables = tables
        self._source = source
        self._ledger = MergeLog(
            DayTable(
                self.spark, f"{folder}/ledger", _ATTEMPT_SCHEMA, "value_date", PRICE_KEY
            ),
            _drop_superseded_entries,
        )
        self._rejects = Ledger(
            self.spark, f"{folder}/rejects", _ATTEMPT_SCHEMA, "run_ts"
        )
        self._calendar = BatchState(self.spark, f"{folder}/calendar", _CALENDAR_SCHEMA)

    def arrivals(self, source: str, max_files: int | None) -> DataFrame:
        def read_input(origin: str, name: str) -> DataFrame:
            stream = read_folder_stream(
                self.spark, f"{source}/{name}", schemas.TABLES[name], max_files
            )
            return stream.withColumn("origin", lit(origin))

        return _union_by_name(
            *(read_input(origin, name) for origin, name in INPUTS.items())
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Ticker failures are not final, since more bars may arrive for the same run.
        is_rejected = isnotnull("error") & (col("origin") != TICKERS)
        with materialized(batch) as incoming, materialized(
            self._collected(incoming)
        ) as collected:
            attempts = _union_by_name(collected, self._backlog(incoming))
            self._rejects.append_new(attempts.filter(is_rejected))
            entries = attempts.filter(~is_rejected)
            calendar = self._calendar.read(before=batch_id)
            self._calendar.write(
                batch_id, _update_calendar(calendar, incoming, entries)
            )
            affected_days = (
                self._calendar.read().filter("touched").select("day", "has_run")
            )
            if has_run_by_day := dict(affected_days.collect()):
                self._merge(entries, calendar, has_run_by_day)

    def result(self) -> DataFrame:
        return self.store.read().fillna({"origin": STORED})

    def rejects(self) -> DataFrame:
        """Return deduplicated failures with their ``origin`` and ``error``.

        A later bar may clear a ticker failure.
        """
        failed = self._ledger.read().filter(
            (col("origin") == TICKERS) & isnotnull("error")
        )
        return self._rejects.read().unionByName(failed)

    def _backlog(self, incoming: DataFrame) -> DataFrame:
        batch = self._tables.replacing(
            observations=incoming.filter(col("origin") == BACKLOG)
        )
        reject_reason = when(~is_storable("price_lc"), RejectReason.BAD_NUMBER)
        return batch.observations.withColumns(
            {"error": reject_reason, "origin": lit(BACKLOG)}
        )

    def _collected(self, incoming: DataFrame) -> DataFrame:
        batch = self._tables.replacing(
            **{
                name: incoming.filter(col("origin") == origin)
                for origin, name in INPUTS.items()
            }
        )
        quotes = tickers.build_ticker_candidates(
            tickers.get_distinct_runs(batch.bars),
            batch.log,
            batch.master,
            batch.bars,
            batch.symbols,
            self._source,
            bar_columns=["resolution", "bar_ts", "bar_id"],
        )
        by_origin = {
            TICKERS: quotes.drop("symbol", "source_rows").withColumn(
                "value_date", floor_minutes("run_ts")
            ),
            DOCUMENTS: build_document_candidates(
                batch.payloads, batch.feeds, batch.terms, batch.master
            ),
        }
        return _union_by_name(
            *(df.withColumn("origin", lit(origin)) for origin, df in by_origin.items())
        )

    def _merge(
        self, entries: DataFrame, calendar: DataFrame, days: dict[date, bool]
    ) -> None:
        """Rewrite the partitions for ``days``, downsampling those mapped to ``True``."""
        stored = self.store.read(days).fillna({"origin": STORED})
        # An attempt without a bar neither produces nor retracts a price.
        writes = entries.filter(~col("error").eqNullSafe(RejectReason.NO_DATA))
        joined = writes.join(broadcast(calendar), to_date("value_date") == col("day"))
        late_writes = joined.filter(col("run_ts") <= col("newest_run"))
        run_days = [day for day, has_run in days.items() if has_run]
        with read_ledger_history(self._ledger, stored, writes, late_writes) as history:
            existing = stored.withColumn("unlogged", col("origin") == STORED)
            candidates = _filter_successful_entries(
                _union_by_name(existing, writes, history)
            )
            merge_days(
                self.store,
                self._ledger,
                days,
                run_days,
                candidates,
                _WRITE_ORDER,
                entries,
            )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _drop_superseded_entries(entries: DataFrame) -> DataFrame:
    """Keep the latest entry per price key and origin, and for tickers also per run.

    Each ticker run is kept because a later bar without a close retracts its run's price, which
    restores the previous write.
    """
    runs = entries.withColumn(
        "ticker_run", when(col("origin") == TICKERS, col("run_ts"))
    )
    order = [*DOCUMENT_PRECEDENCE, "seq", *pricing_bar_order()]
    return max_row_per_key(runs, [*PRICE_KEY, "origin", "ticker_run"], order).drop(
        "ticker_run"
    )


def _filter_successful_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that produce a price, with their origin's priority as ``turn``.

    Only ticker entries can fail or be retracted. Pre-existing rows have no run time, so any write
    takes precedence over them.
    """
    is_quote = col("origin") == TICKERS
    quotes = _drop_superseded_entries(entries.filter(is_quote)).filter(isnull("error"))
    origin_priority = array_position(lit(list(INPUTS)), col("origin"))
    return (
        entries.filter(~is_quote)
        .unionByName(quotes)
        .withColumn("turn", origin_priority)
    )


def _update_calendar(
    calendar: DataFrame, incoming: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the calendar updated with a batch.

    A date is ``touched`` if the batch writes to it or contains its first run. The calendar has one
    row per date, so it is safe to collect and broadcast.
    """
    activity = _union_by_name(
        calendar.select("day", "newest_run", col("has_run").alias("ran_before")),
        incoming.selectExpr("to_date(run_ts) AS day", "true AS runs_now"),
        entries.selectExpr(
            "to_date(value_date) AS day", "run_ts AS newest_run", "true AS written"
        ),
    )
    has_prior_run = count_if("ran_before") > 0
    has_batch_run = count_if("runs_now") > 0
    return activity.groupBy("day").agg(
        F.max("newest_run").alias("newest_run"),
        (has_prior_run | has_batch_run).alias("has_run"),
        ((count_if("written") > 0) | (has_batch_run & ~has_prior_run)).alias("touched"),
    )
