"""A date-partitioned Parquet table that supports reading and overwriting individual partitions.

Data is stored in ``<path>/data/day=<date>/`` and is readable by any Parquet reader. Partitions are
replaced using Spark's dynamic partition overwrite. The overwrite is not atomic, and the new rows
are usually derived from the files it deletes, so they are first staged under ``<path>/staged/``. If
a run is interrupted, readers use the staged rows and the next write completes the overwrite.

Streaming jobs that update a few keys at a time write patches to ``day=<date>/_patches/`` instead.
This class merges them on read; other readers see them after the partition is next overwritten.

Assumes a single writer at a time.
"""

import json
import math
import os
import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat_ws, count, lit, to_date
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.functions.times import is_on_dates
from pricelake.operators.grouping import max_row_per_key
from pricelake.session import limit_listing_parallelism, session_settings, task_slots
from pricelake.sources.files import Location, OwnedFolder, safe_overwrite_writer
from pricelake.sources.tables import empty_table, scan_table

DAY = "day"
# Number of small writes a partition can accumulate before it is compacted.
MAX_SMALL_WRITES = 24

_READY = "_READY"
_APPLIED = "_APPLIED"
_HISTORY = "_HISTORY"
_PATCHED = "_PATCHED"
# Keep input splits small enough for each copy task to sort in memory.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


class HistoryError(ValueError):
    """Raised when a table is opened with a missing or mismatched history table."""


@dataclass(frozen=True)
class _StagedWrite:
    """A fully staged write: its directory, row count and whether each target partition has rows."""

    folder: Location
    row_count: int
    filled: dict[date, bool]

    def commit(self) -> None:
        """Write the commit marker, making the staged rows visible even if the run is interrupted."""
        has_rows_by_day = {str(day): has_rows for day, has_rows in self.filled.items()}
        (self.folder / _READY).create(
            json.dumps({"rows": self.row_count, "filled": has_rows_by_day})
        )


class DayPartitions:
    """Reads a table's ``day=<date>`` partitions, listing files only in the requested ones."""

    def __init__(self, base_dir: Location, schema: str):
        self.path = base_dir.path
        self._folder = base_dir
        self._schema = schema

    def days(self, among: Collection[date] | None = None) -> set[date]:
        """Return the existing partition dates, optionally restricted to those in ``among``."""
        name_parts = (name.partition("=") for name in self._folder.names())
        stored_days = {
            date.fromisoformat(value)
            for column, _, value in name_parts
            if column == DAY
        }
        return stored_days if among is None else stored_days & set(among)

    def path_of(self, day: date | str) -> str:
        """Return the partition path for a date."""
        return f"{self.path}/{DAY}={day}"

    def pattern_of(self, days: Collection[date]) -> str:
        """Return a glob pattern matching the partitions for one or more dates."""
        return self.path_of("{" + ",".join(map(str, sorted(days))) + "}")

    def scan(self, days: Collection[date]) -> DataFrame:
        """Read the partitions for ``days``, all of which must exist."""
        spark = self._folder.spark
        if not days:
            return empty_table(spark, self._schema)
        with limit_listing_parallelism(spark):
            return scan_table(spark, self.pattern_of(days), self._schema)


class DayTable:
    """A table partitioned by the date of ``time_column`` and sorted by ``sort_by``.

    ``history`` is an optional read-only fallback for dates never written to this table. It lets a
    job use years of existing data without copying it first. The first write records its source
    path, and the same history table is then required until ``load`` overwrites the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str,
        sort_by: Sequence[str],
        history: DataFrame | None = None,
        rows_per_file: int = 5_000_000,
    ):
        self.spark = spark
        self.columns = StructType.fromDDL(schema).names
        self._schema = schema
        self.time_column = time_column
        self._sort_by = sort_by
        self._history = history
        self._rows_per_file = rows_per_file
        self._root = Location(spark, path)
        self._data = DayPartitions(self._root / "data", schema)
        self._staging = self._root / "staged"
        self._history_note = self._root / "data" / _HISTORY

    def widened(self, extra_schema: str) -> "DayTable":
        """Return this table extended with ``extra_schema``; unwritten columns are read as null."""
        null_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in StructType.fromDDL(extra_schema)
        }
        return DayTable(
            self.spark,
            self._root.path,
            f"{self._schema}, {extra_schema}",
            self.time_column,
            self._sort_by,
            None if self._history is None else self._history.withColumns(null_columns),
            self._rows_per_file,
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for ``days``, or the whole table if ``days`` is None."""
        self._check_history()
        date_filter = lit(True) if days is None else is_on_dates(self.time_column, days)
        stored_days = self._data.days(among=days)
        dfs, staged_days = [], set()
        for staged in self._unfinished():
            dfs.append(self._scan(staged.folder).filter(date_filter))
            staged_days |= staged.filled.keys()
        if self._history is not None:
            dfs.append(self._from_history(days, stored_days | staged_days))
        if stored_days - staged_days:
            dfs.append(self._patched(stored_days - staged_days))
        return reduce(
            DataFrame.unionByName, dfs or [empty_table(self.spark, self._schema)]
        )

    def is_new(self) -> bool:
        """Return True if the table has never been written to."""
        return not self._root.exists()

    def load(self, rows: DataFrame) -> int:
        """Overwrite the whole table with ``rows`` and return the row count.

        The input is not staged. It is evaluated more than once and must not depend on this table.
        """
        self._finish_stopped_write()
        row_count = rows.count()
        self._write(rows, row_count, task_slots(self.spark), "static")
        self._note_history()
        return row_count

    def replace_days(
        self,
        days: Collection[date],
        rows: DataFrame,
        tally: str | None = None,
        before_commit: Callable[[DataFrame], None] | None = None,
        by_day: bool = False,
    ) -> int:
        """Overwrite the partitions for ``days`` with ``rows``, evaluating the input only once.

        Return the row count, or the sum of the extra column ``tally`` if given. ``before_commit``
        receives the staged rows while readers still see the old data. If it fails, nothing is
        overwritten. Set ``by_day`` to skip the shuffle when the input is already clustered by day.
        """
        self._check_history()
        self._finish_stopped_write()
        if not days:
            return 0
        self._note_history()
        staging_dir = OwnedFolder(self._staging, "write")
        try:
            staged, total = self._stage(staging_dir, days, rows, tally)
            if before_commit:
                before_commit(self._scan(staging_dir))
            staged.commit()
        except Exception:
            staging_dir.remove(first=_READY)
            raise
        self._apply(staged, by_day)
        staging_dir.remove(first=_READY)
        return total

    def patch(self, day: date, rows: DataFrame, deletes_df: DataFrame) -> None:
        """Upsert ``rows`` and delete the keys in ``deletes_df`` within the partition for ``day``.

        The merge key is ``sort_by``. Only changes are written, apart from occasional full rewrites
        of the partition.
        """
        self._check_history()
        self._finish_stopped_write()
        changes_df = rows.select(*self.columns, lit(True).alias("stays")).unionByName(
            deletes_df.select(*self._sort_by), allowMissingColumns=True
        )
        patch_count = len(self._patches(day))
        if patch_count >= MAX_SMALL_WRITES or not self._data.days([day]):
            self.replace_days([day], self._changed(self.read([day]), changes_df))
            return
        if not (self._root / _PATCHED).exists():
            (self._root / _PATCHED).create()
        patch_dir = OwnedFolder(self._patch_folder(day), "patch")
        changes_df.withColumn("patch", lit(patch_count)).hint(
            "rebalance"
        ).write.parquet(patch_dir.path)
        (patch_dir / _READY).create()

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table. Intended for tables without history or patches."""
        self._finish_stopped_write()
        rebalanced_df = self._filed(rows).hint("rebalance", DAY)
        sorted_df = rebalanced_df.sortWithinPartitions(DAY, *self._sort_by)
        sorted_df.write.mode("append").partitionBy(DAY).parquet(self._data.path)

    def fragmented(self, days: Collection[date]) -> list[date]:
        """Return the ``days`` needing compaction, counting writes by the UUID in Spark file names."""
        file_paths = Location(
            self.spark, f"{self._data.pattern_of(days)}/part-*"
        ).matches()
        writes = set(
            re.findall(rf"/{DAY}=([0-9-]+)/part-\d+-(.{{36}})", "\n".join(file_paths))
        )
        writes_per_day = Counter(day for day, _ in writes)
        return [day for day in days if writes_per_day[str(day)] > MAX_SMALL_WRITES]

    def _stage(
        self,
        staging_dir: Location,
        days: Collection[date],
        rows: DataFrame,
        tally: str | None,
    ) -> tuple[_StagedWrite, int]:
        observation = Observation()
        distinct_dates = collect_set(to_date(self.time_column))
        rows.observe(
            observation,
            count("*").alias("rows"),
            F.sum(tally or lit(1)).alias("total"),
            count(self.time_column).alias("dated"),
            concat_ws(" ", distinct_dates.cast("array<string>")).alias("days"),
        ).select(*self.columns).write.parquet(staging_dir.path)
        metrics = observation.get
        observed_days = set(metrics["days"].split())
        if metrics["dated"] < metrics["rows"]:
            observed_days.add("null")
        if unexpected_days := observed_days - set(map(str, days)):
            raise ValueError(
                f"rows fall outside the days being replaced: {sorted(unexpected_days)}"
            )
        has_rows_by_day = {day: str(day) in observed_days for day in days}
        return (
            _StagedWrite(staging_dir, metrics["rows"], has_rows_by_day),
            metrics["total"] or 0,
        )

    def _apply(self, staged: _StagedWrite, by_day: bool = False) -> None:
        rows = self._scan(staged.folder)
        if by_day:
            with session_settings(self.spark, _SMALL_SPLIT_SETTINGS):
                self._save(self._filed(rows), "dynamic")
        else:
            self._write(rows, staged.row_count, len(staged.filled), "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        for day, has_rows in staged.filled.items():
            if not has_rows:
                empty_df = empty_table(self.spark, self._schema)
                safe_overwrite_writer(empty_df, self._data.path_of(day)).save()

    def _write(
        self, rows: DataFrame, row_count: int, day_count: int, overwrite_mode: str
    ) -> None:
        """Write rows repartitioned by day, or by sort key range if a day could exceed one file."""
        num_partitions = min(day_count, task_slots(self.spark))
        sort_columns = [DAY, *self._sort_by]
        dated_df = self._filed(rows)
        if row_count > self._rows_per_file:
            num_partitions = max(
                num_partitions, math.ceil(row_count / self._rows_per_file)
            )
            partitioned_df = dated_df.repartitionByRange(num_partitions, *sort_columns)
        else:
            partitioned_df = (
                dated_df.repartition(num_partitions, DAY)
                if num_partitions > 1
                else dated_df.coalesce(1)
            )
        self._save(partitioned_df, overwrite_mode)

    def _save(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = safe_overwrite_writer(
            df.sortWithinPartitions(DAY, *self._sort_by), self._data.path
        )
        writer.partitionBy(DAY).save(partitionOverwriteMode=overwrite_mode)

    def _filed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns, to_date(self.time_column).alias(DAY))

    def _finish_stopped_write(self) -> None:
        # Keep the staged files, since the caller's DataFrame may already reference them.
        for staged in self._unfinished():
            self._apply(staged)
            (staged.folder / _APPLIED).create()

    def _unfinished(self) -> list[_StagedWrite]:
        pending_writes = []
        for staging_dir in (self._staging / name for name in self._staging.names()):
            if (staging_dir / _READY).exists() and not (
                staging_dir / _APPLIED
            ).exists():
                manifest = json.loads((staging_dir / _READY).read_text())
                has_rows_by_day = {
                    date.fromisoformat(day): has_rows
                    for day, has_rows in manifest["filled"].items()
                }
                pending_writes.append(
                    _StagedWrite(staging_dir, manifest["rows"], has_rows_by_day)
                )
        return pending_writes

    def _patch_folder(self, day: date) -> Location:
        return Location(self.spark, self._data.path_of(day)) / "_patches"

    def _patches(self, day: date) -> list[str]:
        patches_dir = self._patch_folder(day)
        return [
            (patches_dir / name).path
            for name in patches_dir.names()
            if (patches_dir / name / _READY).exists()
        ]

    def _patched(self, days: Collection[date]) -> DataFrame:
        rows = self._data.scan(days)
        candidate_days = days if (self._root / _PATCHED).exists() else ()
        patch_paths = [path for day in candidate_days for path in self._patches(day)]
        if not patch_paths:
            return rows
        reader = self.spark.read.schema(f"{self._schema}, stays BOOLEAN, patch INT")
        return self._changed(
            rows,
            max_row_per_key(reader.parquet(*patch_paths), self._sort_by, ["patch"]),
        )

    def _changed(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = rows.join(changes_df, list(self._sort_by), "left_anti").select(
            *self.columns
        )
        return unchanged_df.unionByName(
            changes_df.filter("stays").select(*self.columns)
        )

    def _check_history(self) -> None:
        if self._history_note.exists():
            expected_path = self._history_note.read_text()
            if (
                self._history is None
                or _get_source_path(self._history) != expected_path
            ):
                raise HistoryError(
                    f"{self._root.path} is incomplete without its history, {expected_path}"
                )

    def _note_history(self) -> None:
        if self._history is not None and not self._history_note.exists():
            self._history_note.create(_get_source_path(self._history))

    def _from_history(
        self, days: Collection[date] | None, written_days: set[date]
    ) -> DataFrame:
        history = self._history.select(*self.columns)
        if days is None:
            return history.filter(~is_on_dates(self.time_column, written_days))
        return history.filter(is_on_dates(self.time_column, set(days) - written_days))

    def _scan(self, directory: Location) -> DataFrame:
        return scan_table(self.spark, directory.path, self._schema)


def _get_source_path(table: DataFrame) -> str:
    """Return the table's source file or directory, independent of its current part files."""
    roots = {
        re.sub(r"(/[^/]+=[^/]*)*/part-[^/]*$", "", path) for path in table.inputFiles()
    }
    return os.path.commonpath(roots) if roots else "a table without files"


def price_store(
    spark: SparkSession, path: str, history: DataFrame | None = None
) -> DayTable:
    """Return the date-partitioned table of security prices."""
    return DayTable(
        spark, path, schemas.SECURITY_PRICES, "value_date", schemas.PRICE_KEY, history
    )
