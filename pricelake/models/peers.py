"""Pairwise return correlations within peer groups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, size

from pricelake.analytics.daily import MIN_RETURNS
from pricelake.models.kernels import correlate_tile
from pricelake.models.vectors import BLOCK_SIZE, assign_blocks_by_group, return_vectors
from pricelake.operators.parameters import get_current_values
from pricelake.schemas import Parameter


def peer_correlations(
    prices: DataFrame,
    parameter_log: DataFrame,
    as_of: date,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each subgroup's correlation matrix, with one row per entry above the diagonal.

    A correlation requires at least 20 dates on which both securities have a return. To avoid a
    self-join on returns, each matrix is split into tiles (pairs of blocks) computed by matrix
    multiplication. A large subgroup is therefore spread over many tasks of bounded size.
    """
    peers = get_current_values(
        parameter_log, as_of, subgroup=Parameter.SUBGROUP
    ).dropna()
    vectors = (
        return_vectors(prices)
        .filter(size("days") >= MIN_RETURNS)
        .join(peers, "security_id")
    )
    tiles = (
        assign_blocks_by_group(
            vectors, peers.groupBy("subgroup").count(), "subgroup", block_size
        )
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
    )
    return tiles.groupBy("subgroup", "low_block", "high_block").applyInArrow(
        lambda tile: correlate_tile(tile, MIN_RETURNS),
        "security_id BIGINT, peer_id BIGINT, subgroup STRING, common_days BIGINT, "
        "correlation DOUBLE",
    )
