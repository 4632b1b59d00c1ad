"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricelake.session import session_settings
from pricelake.sources.files import Location, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are not needed once a table is written, so delete them to free disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    If unset, local sessions fall back to a temporary directory. Cluster sessions raise an error,
    because executors cannot read each other's local files.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.match(r"local(-cluster)?(\[|$)", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted when the application exits, and return its path."""
    folder = OwnedFolder(Location(spark, scratch_root(spark)), prefix)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    This truncates lineage like a reliable checkpoint, but keeps column pruning and size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table after the ``with`` block, for streaming jobs."""
    spark = rows.sparkSession
    folder = OwnedFolder(Location(spark, scratch_root(spark)), "table")
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


def _write_and_read(rows: DataFrame, scratch_dir: str) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode("append").parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)
