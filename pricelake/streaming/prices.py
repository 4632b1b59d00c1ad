"""Streaming jobs that incrementally update price tables from price writes."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    lit,
    max_by,
    struct,
    to_date,
    window,
)

from pricelake import schemas
from pricelake.functions.numbers import is_finite
from pricelake.operators.compaction import ROLES, role_sort_key
from pricelake.operators.grouping import max_row_per_key
from pricelake.operators.prices import (
    latest_prices,
    filter_valid_writes,
    filter_invalid_writes,
)
from pricelake.operators.sizing import repartition_if_needed, estimate_num_partitions
from pricelake.schemas import PRICE_COLUMNS, PRICE_KEY
from pricelake.sources.day_table import DayTable
from pricelake.streaming.job import StreamJob
from pricelake.streaming.merging import merge_days, recalled_days
from pricelake.streaming.tables import BatchLog, BatchState, Ledger, MergeLog

_MAX_LISTED_SECURITIES = 1000


class CollectPrices(StreamJob):
    """Upsert incoming writes into the price store and downsample the affected days.

    Late rows are always accepted, and the result is independent of batch boundaries and arrival
    order. Each batch is merged with the few rows stored per security and day. Every row is also
    appended to a ledger, which is read for a security and day only if a write replaces a stored
    row or arrives out of order. For example, when a high is corrected downwards, the next-highest
    price is restored from the ledger. The ledger is the source of truth for its keys, so other
    jobs should not update them.
    """

    input_schema = schemas.OBSERVATIONS

    def __init__(self, store: DayTable, folder: str):
        super().__init__(store.spark, folder)
        self.store = store
        self.rejects = Ledger(
            self.spark,
            f"{folder}/rejects",
            f"{self.input_schema}, error STRING",
            "run_ts",
        )
        schema = f"{schemas.SECURITY_PRICES}, seq BIGINT"
        self._unthinned = MergeLog(
            DayTable(self.spark, f"{folder}/ledger", schema, "value_date", PRICE_KEY),
            _deduplicate_by_seq,
        )
        self._progress = BatchState(self.spark, f"{folder}/progress", "seq BIGINT")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.rejects.append_new(filter_invalid_writes(batch))
        writes = filter_valid_writes(batch).select(*PRICE_COLUMNS, "seq")
        days, max_seq = writes.agg(
            collect_set(to_date("value_date")), F.max("seq")
        ).first()
        if not days:
            return
        (prev_max_seq,) = self._progress.read(before=batch_id).first() or [None]
        # Stored rows have a null seq, so any write to the same key takes precedence.
        stored = self.store.read(days).withColumn("seq", lit(None).cast("bigint"))
        late_writes = writes.filter(col("seq") <= lit(prev_max_seq))
        with read_ledger_history(
            self._unthinned, stored, writes, late_writes
        ) as history:
            candidates = stored.withColumn("unlogged", lit(True)).unionByName(
                writes.unionByName(history), allowMissingColumns=True
            )
            merge_days(
                self.store, self._unthinned, days, days, candidates, ["seq"], writes
            )
        new_max_seq = (
            greatest(lit(prev_max_seq), lit(max_seq)).cast("bigint").alias("seq")
        )
        self._progress.write(
            batch_id, self.spark.range(1, numPartitions=1).select(new_max_seq)
        )

    def result(self) -> DataFrame:
        return self.store.read()


def read_ledger_history(
    ledger: MergeLog, stored: DataFrame, writes: DataFrame, late_writes: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Read ledger entries for each security and day with a late write or a stored-key update."""
    write_keys, stored_keys = writes.select(*PRICE_KEY), stored.select(*PRICE_KEY)
    num_partitions = (
        None
        if ledger.is_new()
        else estimate_num_partitions(
            stored.sparkSession, stored_keys.union(write_keys).count()
        )
    )
    write_keys, stored_keys = (
        repartition_if_needed(keys, num_partitions, *PRICE_KEY)
        for keys in (write_keys, stored_keys)
    )
    updated_keys = write_keys.join(
        stored_keys.hint("shuffle_hash"), PRICE_KEY, "left_semi"
    )
    lookup_keys = updated_keys.union(late_writes.select(*PRICE_KEY))
    return recalled_days(ledger, lookup_keys, _MAX_LISTED_SECURITIES)


def _deduplicate_by_seq(rows: DataFrame) -> DataFrame:
    return max_row_per_key(rows, PRICE_KEY, ["seq"])


class LatestPrices(StreamJob):
    """Maintain the latest price per security, initialized from the stored series ``prices``.

    For equal timestamps, writes take precedence over the stored row and the highest ``seq`` is
    kept. A late row with an earlier timestamp never overwrites a newer price.
    """

    input_schema = schemas.OBSERVATIONS

    def __init__(self, prices: DataFrame, folder: str):
        super().__init__(prices.sparkSession, folder)
        self._latest = BatchState(
            self.spark,
            f"{folder}/latest",
            "security_id BIGINT, value_date TIMESTAMP_NTZ, price_lc DOUBLE, currency STRING, "
            "seq BIGINT",
            initial=latest_prices(prices).withColumn("seq", lit(None).cast("bigint")),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        state = self._latest.read(before=batch_id)
        combined = state.unionByName(filter_valid_writes(batch).select(*state.columns))
        self._latest.write(
            batch_id, max_row_per_key(combined, ["security_id"], ["value_date", "seq"])
        )

    def result(self) -> DataFrame:
        return self._latest.read().drop("seq")


class HighLowLast(StreamJob):
    """Maintain each security's daily high, low and last tick, and publish the rows that change.

    Ticks are append-only, so a correction counts as an additional tick. By default there is no
    watermark: late ticks are always accepted and the state keeps one row per security and day
    indefinitely. Set ``lateness`` (e.g. ``"7 days"``) to finalize older days and evict their state.
    """

    input_schema = schemas.OBSERVATIONS
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, lateness: str | None = None):
        super().__init__(spark, folder)
        self._lateness = lateness
        role_fields = ", ".join(
            f"{role}_price DOUBLE, {role}_time TIMESTAMP_NTZ" for role in ROLES
        )
        self.changes = BatchLog(
            spark,
            f"{folder}/changes",
            f"security_id BIGINT, value_day DATE, {role_fields}",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        price = col("price_lc")
        time = col("value_date")
        ticks = stream.filter(is_finite(price)).withColumn(
            "event_time", time.cast("timestamp")
        )
        if self._lateness:
            ticks = ticks.withWatermark("event_time", self._lateness)
        aggregations = [
            max_by(
                struct(price.alias(f"{role}_price"), time.alias(f"{role}_time")),
                struct(role_sort_key(role, price, time), "seq"),
            ).alias(role)
            for role in ROLES
        ]
        daily = ticks.groupBy("security_id", window("event_time", "1 day")).agg(
            *aggregations
        )
        day = to_date("window.start").alias("value_day")
        return daily.select("security_id", day, *(f"{role}.*" for role in ROLES))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.changes.write(batch_id, batch)

    def result(self) -> DataFrame:
        return self.changes.latest(["security_id", "value_day"])
