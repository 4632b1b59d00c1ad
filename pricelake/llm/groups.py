"""Skew-tolerant joins of group aggregates to rows, where one group may be a third of the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
)

from pricelake.sources.scratch import materialize

_SALT_BUCKETS = 1024


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table with a unique ``row`` id that is stable across retries."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def add_salt(df: DataFrame, salt_by: str = "row") -> DataFrame:
    """Add a ``salt`` column that distributes the rows of a group across many tasks."""
    return df.withColumn("salt", pmod(F.hash(salt_by), lit(_SALT_BUCKETS)))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, salt_by: str = "row"
) -> DataFrame:
    """Add group aggregates to every row, like a window partitioned by the non-null ``keys``.

    Groups are partially aggregated before the shuffle and joined back on key and salt. Aggregates
    are replicated only for the salts their group uses, so the replicas never outnumber the rows.
    """
    salted = add_salt(df, salt_by)
    groups = salted.groupBy(*keys).agg(*aggregates, collect_set("salt").alias("salt"))
    return salted.join(
        groups.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")
