"""Jobs that build archive tables from raw files: responses, bars and historical exports."""

import logging
from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, max_by, regexp_replace, struct, xxhash64
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.operators import bars
from pricelake.operators.grouping import collect_distinct_days
from pricelake.sources.day_table import DayTable
from pricelake.sources.json_files import JSON_ARRAYS, JsonFormat, read_json
from pricelake.sources.landing import scan_payloads
from pricelake.sources.outcomes import RunOutcomes
from pricelake.sources.scratch import materialize

logger = logging.getLogger(__name__)

RESPONSE_SCHEMA = "file_path STRING, feed_id BIGINT, run_ts TIMESTAMP_NTZ, byte_count BIGINT, body STRING"


def response_archive(spark: SparkSession, path: str) -> DayTable:
    """Return the table of ingested response files, partitioned by run date."""
    sort_columns = ["run_ts", "feed_id"]
    return DayTable(
        spark, path, RESPONSE_SCHEMA, "run_ts", sort_columns, rows_per_file=100_000
    )


def load_responses(
    landing_dir: str, archive: DayTable, audit: str, since: datetime | None = None
) -> RunOutcomes:
    """Load a landing directory into the response archive and quarantine files with invalid paths.

    Rows are upserted by file path, so the load is idempotent. The many small files are read only
    once; all later steps read this run's Parquet audit output.
    """
    outcomes = RunOutcomes(archive.spark, audit, "landing")
    outcomes.write(scan_payloads(archive.spark, landing_dir, since).hint("rebalance"))
    incoming = outcomes.accepted().select(*archive.columns)
    days = collect_distinct_days(incoming, "run_ts")
    unchanged = archive.read(days).join(incoming, "file_path", "left_anti")
    archive.replace_days(days, unchanged.unionByName(incoming))
    outcomes.finish(outcomes.reasons())
    return outcomes


def to_payloads(responses: DataFrame) -> DataFrame:
    """Convert archived responses to document collector payloads, keyed by a hash of the file path.

    A leading byte order mark is stripped because it is encoding metadata, not document content.
    """
    return responses.select(
        xxhash64("file_path").alias("payload_id"),
        "feed_id",
        "run_ts",
        regexp_replace("body", r"\A\uFEFF", "").alias("body"),
        lit(None).cast("string").alias("fetch_error"),
    )


def bar_archive(spark: SparkSession, path: str) -> DayTable:
    """Return the table holding the latest revision of each bar, partitioned by bar date."""
    return DayTable(spark, path, bars.ARCHIVE_SCHEMA, "bar_ts", bars.ARCHIVE_KEY)


def archive_bars(raw_bars: DataFrame, archive: DayTable) -> int:
    """Merge bars from any runs into a new or existing archive and return the written row count."""
    incoming = bars.to_archive_rows(raw_bars)
    days = collect_distinct_days(incoming, "bar_ts")
    merged = bars.merge_archive_rows(archive.read(days).unionByName(incoming))
    return archive.replace_days(days, merged)


def restore_prices(
    exports: Mapping[date, str], store: DayTable, layout: JsonFormat = JSON_ARRAYS
) -> DataFrame:
    """Rebuild the price history from overlapping exports, given as ``{export date: path}``.

    Rows are deduplicated by key, keeping the one from the latest export, and loaded into ``store``.
    The returned rows also include that ``export_day`` and the key's occurrence count in ``copies``.
    """
    schema = StructType.fromDDL(schemas.SECURITY_PRICES)
    export_dfs = [
        read_json(store.spark, path, schema, layout).withColumn("export_day", lit(day))
        for day, path in exports.items()
    ]
    latest_values = max_by(struct(*schemas.PRICE_VALUES, "export_day"), "export_day")
    restored = materialize(
        reduce(DataFrame.unionByName, export_dfs)
        .groupBy(*schemas.PRICE_KEY)
        .agg(latest_values.alias("newest"), count("*").cast("int").alias("copies"))
        .select(*schemas.PRICE_KEY, "newest.*", "copies")
    )
    logger.info(
        "restored %d prices from %d exports", store.load(restored), len(exports)
    )
    return restored
