"""Parquet tables that support idempotent batch writes."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, to_date
from pyspark.sql.types import StructType

from pricelake.functions.times import period_number
from pricelake.operators.grouping import collect_distinct_days, max_row_per_key
from pricelake.sources.day_table import DAY, DayPartitions, DayTable
from pricelake.sources.files import Location, safe_overwrite_writer
from pricelake.sources.tables import empty_table, scan_table

_BATCH_MARKER_FILE = "_BATCH"


def minute_number(time_column: str) -> Column:
    """Convert a timestamp to an integer ``minute`` column.

    Parquet predicate pushdown works on integers, but not on ``TIMESTAMP_NTZ``.
    """
    return period_number(col(time_column), timedelta(minutes=1)).alias("minute")


class BatchLog:
    """An output log that stores each batch in its own ``batch=<id>`` partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._folder = Location(spark, path)
        self._columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, batch BIGINT"

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's partition, overwriting any earlier attempt."""
        path = f"{self._folder.path}/batch={batch_id}"
        safe_overwrite_writer(df.select(*self._columns), path).save()

    def read(self) -> DataFrame:
        """Return all rows, including the ``batch`` partition column."""
        if not self._folder.exists():
            return empty_table(self._folder.spark, self._schema)
        return scan_table(self._folder.spark, self._folder.path, self._schema)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the most recently written row for each key."""
        return max_row_per_key(self.read(), keys, ["batch"]).drop("batch")


class Ledger:
    """An append-only table, partitioned by the date of ``time_column`` to keep reads small."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self._folders = DayPartitions(Location(spark, path), f"{schema}, minute BIGINT")
        self._columns = StructType.fromDDL(schema).names
        self._time = time_column

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the rows for ``days`` (all days by default)."""
        return self._folders.scan(self._folders.days(among=days)).drop("minute")

    def append_new(self, df: DataFrame) -> None:
        """Append only rows not already stored, deduplicating repeated rows and batches."""
        day = to_date(self._time).alias(DAY)
        minute = minute_number(self._time)
        days, *minute_range = df.agg(
            collect_set(day), F.min(minute), F.max(minute)
        ).first()
        if days:
            stored = self._folders.scan(self._folders.days(among=days))
            existing = stored.filter(col("minute").between(*minute_range))
            new_rows = (
                df.select(*self._columns, minute).subtract(existing).select("*", day)
            )
            writer = (
                new_rows.hint("rebalance", DAY).write.mode("append").partitionBy(DAY)
            )
            writer.parquet(self._folders.path)


class MergeLog:
    """A merge-on-read table: batches only append, and ``resolve`` merges the rows at read time.

    ``resolve`` must be idempotent and unaffected by duplicate rows. A day partition is compacted
    to its resolved rows once it becomes fragmented.
    """

    def __init__(self, table: DayTable, resolve: Callable[[DataFrame], DataFrame]):
        self._table = table
        self._resolve = resolve

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the resolved rows for ``days`` (all days by default)."""
        return self._resolve(self.entries(days))

    def entries(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the unresolved rows, for callers that filter and resolve them separately."""
        return self._table.read(days)

    def is_new(self) -> bool:
        """Return ``True`` if nothing has ever been appended."""
        return self._table.is_new()

    def append(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        """Append rows. Pass their ``days``, if known, to avoid computing them."""
        days = (
            collect_distinct_days(df, self._table.time_column) if days is None else days
        )
        if not days:
            return
        self._table.append(df)
        if fragmented := self._table.fragmented(days):
            self._table.replace_days(fragmented, self.read(fragmented))


class BatchState:
    """A versioned state table that each batch derives from the previous version.

    Writes alternate between two folders (double buffering), so a batch's input version remains
    intact for retries and readers always see a complete version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        initial: DataFrame | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._initial = empty_table(spark, schema) if initial is None else initial
        self._folders = [Location(spark, path) / name for name in ("a", "b")]

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest version, optionally limited to batch IDs less than ``before``."""
        latest_folder = self._newest(before)
        if latest_folder is None:
            return self._initial
        return scan_table(self._spark, latest_folder.path, self._schema)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write the state version produced by a batch."""
        previous_folder = self._newest(batch_id)
        target = next(
            folder for folder in self._folders if folder is not previous_folder
        )
        safe_overwrite_writer(df.select(*self._initial.columns), target.path).save()
        (target / _BATCH_MARKER_FILE).create(str(batch_id))

    def _newest(self, before: int | None) -> Location | None:
        markers = ((folder / _BATCH_MARKER_FILE, folder) for folder in self._folders)
        versions = {
            int(marker.read_text()): folder
            for marker, folder in markers
            if marker.exists()
        }
        eligible_ids = [
            batch_id for batch_id in versions if before is None or batch_id < before
        ]
        return versions[max(eligible_ids)] if eligible_ids else None
