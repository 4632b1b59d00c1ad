"""Streaming document and ticker collectors. Configuration is reloaded for every batch."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, to_date

from pricelake import schemas
from pricelake.operators import tickers
from pricelake.operators.bars import select_pricing_bars
from pricelake.operators.candidates import split_rejects
from pricelake.operators.documents import DOCUMENT_PRECEDENCE, build_document_candidates
from pricelake.operators.grouping import max_row_per_key
from pricelake.operators.prices import deduplicate_writes
from pricelake.schemas import PRICE_COLUMNS, PRICE_KEY
from pricelake.sources.day_table import DayTable
from pricelake.sources.scratch import materialized
from pricelake.sources.tables import Tables, spread
from pricelake.streaming.job import StreamJob
from pricelake.streaming.tables import Ledger, MergeLog, minute_number


class DocumentPrices(StreamJob):
    """Extract prices from incoming responses and upsert them into a table in ``folder``.

    Each batch only appends its own prices. Every price records its source response, so an
    out-of-order price cannot overwrite a newer one.
    """

    input_schema = schemas.PAYLOADS

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables.spark, folder)
        self._tables = tables
        schema = f"{schemas.SECURITY_PRICES}, run_ts TIMESTAMP_NTZ, payload_id BIGINT, months INT"
        self.store = MergeLog(
            DayTable(self.spark, f"{folder}/prices", schema, "value_date", PRICE_KEY),
            lambda df: max_row_per_key(df, PRICE_KEY, DOCUMENT_PRECEDENCE),
        )
        self.rejects = Ledger(
            self.spark, f"{folder}/rejects", f"{schema}, error STRING", "run_ts"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        tables = self._tables
        payloads = spread(batch, "payload_id")
        extracted = build_document_candidates(
            payloads, tables.feeds, tables.terms, tables.master
        )
        with materialized(extracted) as candidates:
            accepted, rejected = split_rejects(candidates)
            self.rejects.append_new(rejected)
            self.store.append(accepted)

    def result(self) -> DataFrame:
        return self.store.read().select(*PRICE_COLUMNS, "payload_id")


class TickerPrices(StreamJob):
    """Derive security prices from incoming bars and upsert them into ``store``.

    A run's bars may span batches, and a later bar without a close retracts the price from an
    earlier one. The job therefore keeps each run's pricing bars, recomputes every minute affected
    by a batch, and patches only those minutes in the store. It only deletes rows that it wrote
    itself and that have not been modified since.
    """

    input_schema = schemas.BARS

    def __init__(
        self,
        tables: Tables,
        store: DayTable,
        folder: str,
        source: str = tickers.BAR_SOURCE,
    ):
        super().__init__(tables.spark, folder)
        self.store = store
        self._tables = tables
        self._source = source
        self._bars = MergeLog(
            self._by_minute("bars", schemas.BARS, "run_ts"),
            lambda bars: select_pricing_bars(bars, also_by=["minute"]),
        )
        self._written = MergeLog(
            self._by_minute("written", schemas.SECURITY_PRICES, "value_date"),
            lambda prices: prices.distinct(),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        bars = batch.select("*", minute_number("run_ts"))
        # Safe to collect: the number of distinct minutes is bounded by the date range.
        minutes_by_day = dict(
            bars.groupBy(to_date("run_ts")).agg(collect_set("minute")).collect()
        )
        self._bars.append(select_pricing_bars(bars), minutes_by_day)
        for day, minutes in minutes_by_day.items():
            self._reprice(day, col("minute").isin(minutes))

    def result(self) -> DataFrame:
        return self.store.read()

    def _by_minute(self, name: str, schema: str, time_column: str) -> DayTable:
        path = f"{self.folder}/{name}"
        return DayTable(
            self.spark, path, f"{schema}, minute BIGINT", time_column, ["minute"]
        )

    def _reprice(self, day: date, is_affected: Column) -> None:
        tables = self._tables
        bars = self._bars.read([day]).filter(is_affected)
        candidates = tickers.build_ticker_candidates(
            tickers.get_distinct_runs(bars),
            tables.log,
            tables.master,
            bars,
            tables.symbols,
            self._source,
        )
        with materialized(
            deduplicate_writes(split_rejects(candidates)[0], ["run_ts"])
        ) as prices:
            self._written.append(prices.select("*", minute_number("value_date")), [day])
            stale = (
                self._written.read([day])
                .filter(is_affected)
                .join(prices, PRICE_KEY, "left_anti")
            )
            if stale.isEmpty():
                retracted = stale.limit(0)
            else:
                retracted = self.store.read([day]).intersect(stale.drop("minute"))
            self.store.patch(day, prices, retracted)
