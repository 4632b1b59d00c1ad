"""Streaming price alerts and source health metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, struct

from pricelake import schemas
from pricelake.functions.numbers import is_finite
from pricelake.functions.times import gap_exceeds, period_number, time_literal
from pricelake.operators.documents import fetched_body
from pricelake.operators.grouping import max_row_per_key
from pricelake.operators.joins import size_aware_lookup
from pricelake.operators.ordered import GroupOrder, preceding_max
from pricelake.streaming.job import StreamJob
from pricelake.streaming.tables import BatchLog, BatchState

_TICK_SCHEMA = (
    "seq BIGINT, security_id BIGINT, value_date TIMESTAMP_NTZ, price_lc DOUBLE"
)


class JumpAlerts(StreamJob):
    """Alert when the ratio of a price to the previous price is outside ``[low, high]``.

    Writes must arrive in ``seq`` order, but may be redelivered. A write timestamped before its
    security's latest tick is late: it neither triggers an alert nor serves as a baseline.

    State is kept in a table because keyed streaming state would route all of a skewed security's
    rows in a batch through a single task.
    """

    input_schema = schemas.OBSERVATIONS

    def __init__(
        self, spark: SparkSession, folder: str, low: float = 0.9, high: float = 1.1
    ):
        super().__init__(spark, folder)
        self._band = (low, high)
        self._newest = BatchState(spark, f"{folder}/newest", _TICK_SCHEMA)
        schema = f"{_TICK_SCHEMA}, previous_price DOUBLE, ratio DOUBLE"
        self.alerts = BatchLog(spark, f"{folder}/alerts", schema)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        price = col("price_lc")
        tick = struct("value_date", "seq", "price_lc")
        state = self._newest.read(before=batch_id)
        ticks = batch.filter(is_finite(price) & (price > 0)).select(*state.columns)
        combined = state.unionByName(
            ticks.withColumn("turn", col("seq")), allowMissingColumns=True
        )
        # The state row has a null turn, so it sorts first. A write is neither late nor a duplicate
        # iff its (value_date, seq) exceeds all preceding rows, whose maximum is the previous tick.
        order = GroupOrder.of(combined, ["security_id"], ["turn"])
        jumps = (
            order.running(combined.distinct(), previous=preceding_max(tick))
            .filter(tick > col("previous"))
            .withColumn("previous_price", col("previous.price_lc"))
            .withColumn("ratio", price / col("previous_price"))
            .filter(~col("ratio").between(*self._band))
        )
        self.alerts.write(batch_id, jumps)
        latest = max_row_per_key(
            combined.drop("turn"), ["security_id"], ["value_date", "seq"]
        )
        self._newest.write(batch_id, latest)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")


class SilenceAlerts(StreamJob):
    """Alert when a security has no finite price for longer than ``max_silence``.

    Writes must arrive in ``run_ts`` order, but may be redelivered. The current event time is the
    maximum ``run_ts`` seen, so an alert opens as soon as other securities advance it far enough.
    The alert is republished with ``resumed_at`` when the security's prices resume.
    """

    input_schema = schemas.OBSERVATIONS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_silence: timedelta = timedelta(hours=3),
    ):
        super().__init__(spark, folder)
        self._max_silence = max_silence
        self._heard = BatchState(
            spark,
            f"{folder}/heard",
            "security_id BIGINT, last TIMESTAMP_NTZ, clock TIMESTAMP_NTZ",
        )
        self.alerts = BatchLog(
            spark,
            f"{folder}/alerts",
            "security_id BIGINT, silent_since TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ",
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        (max_run_ts,) = batch.agg(F.max("run_ts")).first()
        if max_run_ts is None:
            return
        intervals = self._heard.read(before=batch_id).unionByName(
            self._spells(batch), allowMissingColumns=True
        )
        # State rows have a null ``first``, so they sort before all intervals, even redelivered ones.
        window = Window.partitionBy("security_id").orderBy("first")
        last_seen = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        closed = intervals.select(
            "security_id",
            last_seen.alias("silent_since"),
            col("first").alias("resumed_at"),
        ).filter(self._is_silence("silent_since", "resumed_at"))

        new_state = intervals.groupBy("security_id").agg(
            F.max("last").alias("last"),
            coalesce(F.max("clock"), F.max("last")).alias("checked"),
            greatest(F.max("clock"), time_literal(max_run_ts)).alias("clock"),
        )
        opened = new_state.filter(
            self._is_silence("last", "clock") & ~self._is_silence("last", "checked")
        ).select("security_id", col("last").alias("silent_since"))
        self.alerts.write(
            batch_id, closed.unionByName(opened, allowMissingColumns=True)
        )
        self._heard.write(batch_id, new_state)

    def result(self) -> DataFrame:
        published = self.alerts.read().groupBy("security_id", "silent_since")
        return published.agg(F.max("resumed_at").alias("resumed_at"))

    def _spells(self, batch: DataFrame) -> DataFrame:
        """Return the first and last ``run_ts`` with a finite price per security and time bucket.

        Buckets are ``max_silence`` wide, so a gap within one is too short to trigger an alert.
        """
        return (
            batch.filter(is_finite("price_lc"))
            .groupBy("security_id", period_number(col("run_ts"), self._max_silence))
            .agg(F.min("run_ts").alias("first"), F.max("run_ts").alias("last"))
            .select("security_id", "first", "last")
        )

    def _is_silence(self, start: str, end: str) -> Column:
        return gap_exceeds(col(start), col(end), self._max_silence)


class SourceHealth(StreamJob):
    """Count fetches and failures per source over a 1-hour window sliding every 15 minutes.

    By default there is no watermark, so late responses are always accepted and deduplication state
    is kept indefinitely. Set ``lateness`` (e.g. ``"2 days"``) to evict older IDs and windows from
    the state. The feeds are read when the job starts.
    """

    input_schema = schemas.PAYLOADS
    output_mode = "update"

    def __init__(self, feeds: DataFrame, folder: str, lateness: str | None = None):
        super().__init__(feeds.sparkSession, folder)
        self._feeds = feeds
        self._lateness = lateness
        self.changes = BatchLog(
            self.spark,
            f"{folder}/changes",
            "source STRING, window_start TIMESTAMP_NTZ, fetches BIGINT, failures BIGINT, "
            "failure_share DOUBLE",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        fetches = stream.select(
            "payload_id",
            "feed_id",
            col("run_ts").cast("timestamp"),
            fetched_body().isNull().alias("failed"),
        )
        if self._lateness:
            fetches = fetches.withWatermark("run_ts", self._lateness)
        deduplicated = fetches.dropDuplicates(["payload_id", "run_ts"])
        enriched = size_aware_lookup(
            deduplicated,
            self._feeds.select("feed_id", "source"),
            "feed_id",
            salt_by="payload_id",
        ).fillna({"source": "unknown"})
        counts = enriched.groupBy(
            "source", F.window("run_ts", "1 hour", "15 minutes")
        ).agg(count("*").alias("fetches"), count_if("failed").alias("failures"))
        return counts.withColumns(
            {
                "window_start": col("window.start").cast("timestamp_ntz"),
                "failure_share": col("failures") / col("fetches"),
            }
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.changes.write(batch_id, batch)

    def result(self) -> DataFrame:
        return self.changes.latest(["source", "window_start"])
