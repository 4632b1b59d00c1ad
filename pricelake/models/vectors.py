"""Build a sparse return vector per security and partition the vectors into task-sized blocks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from pricelake.analytics.daily import MIN_RETURNS, plausible_returns
from pricelake.operators.joins import lookup

BLOCK_SIZE = 1024


def return_vectors(prices: DataFrame) -> DataFrame:
    """Collect each security's returns into the parallel arrays ``days`` and ``returns``.

    ``moves`` counts the non-zero returns. Array length is bounded by the number of calendar days.
    """
    entry = struct(
        unix_date("value_day").alias("days"), col("daily_return").alias("returns")
    )
    return (
        plausible_returns(prices)
        .groupBy("security_id")
        .agg(
            collect_list(entry).alias("entries"),
            count_if(col("daily_return") != 0).alias("moves"),
        )
        .select("security_id", "entries.days", "entries.returns", "moves")
    )


def moving_vectors(prices: DataFrame) -> DataFrame:
    """Return the vectors with enough non-zero returns to have a meaningful direction."""
    return return_vectors(prices).filter(col("moves") >= MIN_RETURNS).drop("moves")


def assign_blocks_by_group(
    df: DataFrame, group_sizes: DataFrame, group_col: str, block_size: int
) -> DataFrame:
    """Hash-partition each group's securities into blocks of about ``block_size``.

    ``group_sizes`` holds each group's ``count``. Adds the block index ``block`` and the group's
    block count ``blocks``.
    """
    block_counts = group_sizes.select(
        group_col, ceil(col("count") / block_size).cast("int").alias("blocks")
    )
    block_index = pmod(xxhash64("security_id"), col("blocks")).cast("int")
    return lookup(df, block_counts, group_col, "inner").withColumn("block", block_index)
