"""Read the raw responses that the fetchers write to the landing directory."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from pricelake.functions.text import decode_utf8
from pricelake.functions.times import EPOCH, to_naive_utc, parse_time
from pricelake.schemas import RejectReason
from pricelake.session import num_shuffle_partitions
from pricelake.sources.files import Location
from pricelake.sources.scratch import materialize
from pricelake.sources.task_files import ENTRY_SCHEMA, list_folders, read_files

_PAYLOAD_PATH_PATTERN = (
    r"\Afeed_id=([0-9]{1,18})"
    r"/run_ts=([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})"
    r"/response\.(?:xml|json|html)\z"
)


def scan_payloads(
    spark: SparkSession, landing_dir: str, since: datetime | None = None
) -> DataFrame:
    """Return one row per non-empty file under ``landing_dir``, decoded leniently as UTF-8.

    The feed and run are parsed from paths like ``feed_id=7/run_ts=20250314T154000/response.html``.
    Files with other paths, such as partial downloads, get an ``error`` and are not opened.
    If ``since`` is given, files last modified before that time are skipped.
    """
    root = Location(spark, landing_dir).qualified()
    files_df = _list_files(spark, root).filter(col("byte_count") > 0)
    if since:
        files_df = files_df.filter(
            col("changed_ns") / 1e9 >= (to_naive_utc(since) - EPOCH).total_seconds()
        )
    path = col("file_path")
    run_ts_text = regexp_replace(path, _PAYLOAD_PATH_PATTERN, "$2-$3-$4 $5:$6:$7")
    parsed_df = files_df.withColumn(
        "run_ts", when(path.rlike(_PAYLOAD_PATH_PATTERN), parse_time(run_ts_text))
    )
    payloads_df = (
        parsed_df.filter(isnotnull("run_ts"))
        .select("file_path", "run_ts")
        .repartition(num_shuffle_partitions(spark), "file_path")
        .mapInArrow(
            partial(read_files, root=root),
            "file_path STRING, run_ts TIMESTAMP_NTZ, content BINARY",
        )
        .filter(length("content") > 0)
        .select(
            "file_path",
            regexp_extract(path, _PAYLOAD_PATH_PATTERN, 1)
            .cast("bigint")
            .alias("feed_id"),
            "run_ts",
            length("content").cast("bigint").alias("byte_count"),
            decode_utf8(col("content")).alias("body"),
        )
    )
    rejected_df = parsed_df.filter(isnull("run_ts")).select(
        "file_path", "byte_count", lit(RejectReason.BAD_PATH).alias("error")
    )
    return payloads_df.unionByName(rejected_df, allowMissingColumns=True)


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` breadth-first on the executors.

    Spark's own file index skips names that start with ``_`` or ``.``, and fails on colons.
    """
    file_dfs = []
    dirs_df = spark.sql("SELECT '' AS file_path")
    while not dirs_df.isEmpty():
        partitioned_df = dirs_df.repartition(num_shuffle_partitions(spark), "file_path")
        entries_df = materialize(
            partitioned_df.mapInArrow(partial(list_folders, root=root), ENTRY_SCHEMA)
        )
        file_dfs.append(entries_df.filter(~col("is_folder")))
        dirs_df = entries_df.filter("is_folder").select("file_path")
    return reduce(DataFrame.unionByName, file_dfs)
