"""Read and write JSON datasets.

A dataset is a directory of ``part-<number>-...`` files. Read them in part number order, since
lexicographic order puts part 100000 before part 10001. All datasets use the same encoding: nulls
are preserved, non-ASCII text is not escaped, dates and timestamps are ISO 8601 strings, and
decimals are strings so that consumers do not lose precision.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    to_json,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pricelake.functions.times import iso_text
from pricelake.operators.sizing import repartition_if_needed, estimate_num_partitions
from pricelake.schemas import database_name
from pricelake.sources.files import safe_overwrite_writer
from pricelake.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JsonFormat:
    """File layout and field naming options for a JSON dataset.

    The default is JSON Lines, which any number of tasks can read in parallel. With ``arrays``, each
    file contains one pretty-printed JSON array. With ``database_names``, fields use the SQL
    database's column names, such as ``SecurityID`` for ``security_id``.
    """

    arrays: bool = False
    database_names: bool = False

    def field_name(self, column: str) -> str:
        """Return the JSON field name for ``column``."""
        return database_name(column) if self.database_names else column


JSON_LINES = JsonFormat()
JSON_ARRAYS = JsonFormat(arrays=True)


def export_json(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    layout: JsonFormat = JSON_LINES,
) -> int:
    """Overwrite the dataset at ``path`` with ``df`` and return the row count.

    Rows with equal sort keys go to one task, so end ``order_by`` with a high-cardinality column to
    avoid skew. JSON arrays are not splittable, so larger datasets get more files, not larger ones.
    """
    num_partitions = (
        estimate_num_partitions(df.sparkSession, df.count()) if layout.arrays else None
    )
    partitioned_df = _partition_for_export(df, order_by, num_partitions)
    encoded_columns = [
        _encode_field(field).alias(layout.field_name(field.name)) for field in df.schema
    ]
    observation = Observation()
    observed_df = partitioned_df.select(*encoded_columns).observe(
        observation, count("*").alias("rows")
    )
    if layout.arrays:
        safe_overwrite_writer(_to_json_array_lines(observed_df), path, "text").save()
    else:
        safe_overwrite_writer(observed_df, path, "json").save(
            encoding="UTF-8", ignoreNullFields=False
        )
    row_count = observation.get["rows"]
    if layout.arrays and row_count == 0:
        # Empty input may run no tasks, so write the empty array explicitly.
        safe_overwrite_writer(df.sparkSession.sql("SELECT '[]'"), path, "text").save()
    logger.info("%s: %d rows", path, row_count)
    return row_count


def read_json(
    spark: SparkSession, path: str, schema: StructType, layout: JsonFormat = JSON_LINES
) -> DataFrame:
    """Read a dataset, restoring the column names and types of its original ``schema``."""
    raw_df = _read_json_strict(spark, path, schema, layout)
    return raw_df.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_json_in_order(
    spark: SparkSession, path: str, schema: StructType, layout: JsonFormat = JSON_LINES
) -> DataFrame:
    """Read the values as serialized and add each row's 1-based ``export_position``.

    Rows are numbered within each file split on read, then joined with per-split offsets to avoid a
    global sort. The offsets table has only one row per split that Spark plans.
    """
    split_key = ["file_name", "file_block_start"]
    row_id = monotonically_increasing_id().alias("line")
    # Materialize the numbered rows, since a second read might split the files differently.
    numbered_df = materialize(
        _read_json_strict(spark, path, schema, layout).select(
            "*", *(f"_metadata.{name}" for name in split_key), row_id
        )
    )
    split_stats = (
        numbered_df.groupBy(*split_key)
        .agg(F.max("line").alias("last_line"), count("*").alias("lines"))
        .withColumn(
            "part", regexp_extract("file_name", r"^part-(\d+)", 1).try_cast("bigint")
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in ("part", *split_key)])
    )
    offsets = pc.subtract(
        pc.cumulative_sum(split_stats["lines"]), split_stats["last_line"]
    )
    offsets_df = spark.createDataFrame(
        split_stats.select(split_key).append_column("shift", offsets)
    )
    position = (col("line") + col("shift")).alias("export_position")
    return numbered_df.join(offsets_df, split_key).select(*schema.names, position)


def _partition_for_export(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None
) -> DataFrame:
    if not order_by:
        return repartition_if_needed(df, num_partitions)
    if num_partitions is None:
        return df.orderBy(*order_by)
    return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )


def _is_written_as_text(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampNTZType | DateType | DecimalType)


def _encode_field(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return iso_text(column)
    return column.cast("string") if _is_written_as_text(field) else column


def _to_json_array_lines(df: DataFrame) -> DataFrame:
    """Serialize each partition as the text lines of one JSON array, one batch at a time."""

    def wrap_in_array(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_text, separator = "[", ""
        for batch in batches:
            yield pa.record_batch({"value": [pending_text + separator]})
            pending_text = ",\n".join(batch["value"].to_pylist())
            separator = ","
        yield pa.record_batch({"value": [pending_text, "]"]})

    row_json = to_json(struct("*"), {"ignoreNullFields": "false", "pretty": "true"})
    return df.select(row_json.alias("value")).mapInArrow(wrap_in_array, "value STRING")


def _read_json_strict(
    spark: SparkSession, path: str, schema: StructType, layout: JsonFormat
) -> DataFrame:
    """Read with an explicit schema, failing on malformed files instead of returning null rows."""
    json_schema = StructType()
    for field in schema:
        data_type = StringType() if _is_written_as_text(field) else field.dataType
        json_schema.add(layout.field_name(field.name), data_type)
    df = spark.read.schema(json_schema).json(
        path, mode="FAILFAST", multiLine=layout.arrays
    )
    return df.toDF(*schema.names)
