"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes. Prices compress so well that a single task can end up
sorting many millions of rows, so steps that sort or hash all rows set their own partition count.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from pricelake.session import task_slots

TASK_ROWS_SETTING = "spark.pricelake.taskRows"

_DEFAULT_TASK_ROWS = 500_000


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the configured soft limit on rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count rounded up to a multiple of task slots, or None if one suffices."""
    num_tasks = row_count / max_rows_per_task(spark)
    num_slots = task_slots(spark)
    return num_slots * math.ceil(num_tasks / num_slots) if num_tasks > 1 else None


def repartition_if_needed(
    df: DataFrame, num_partitions: int | None, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys``, or leave partitioning to Spark if ``num_partitions`` is None."""
    return df if num_partitions is None else df.repartition(num_partitions, *keys)
