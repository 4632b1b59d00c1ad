"""Find securities with near-duplicate return series using locality-sensitive hashing (LSH).

Each return vector gets a random-hyperplane signature (Charikar, 2002). Candidate generation
shuffles only ids and signatures, bucketed by a subset of the signature bits. Vectors are fetched
only for pairs whose full signatures are similar, once per tile of candidate pairs.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pricelake.models.kernels import (
    SIGNATURE_BITS,
    add_buckets,
    match_signatures,
    cosines,
    compute_signatures,
)
from pricelake.models.vectors import BLOCK_SIZE, assign_blocks_by_group, moving_vectors
from pricelake.operators.grouping import max_row_per_key
from pricelake.operators.joins import lookup
from pricelake.session import task_slots
from pricelake.sources.scratch import materialize

# Expected fraction of matching bits for two securities correlated only through the market.
_TYPICAL_BIT_AGREEMENT = 0.62
_MAX_KEY_BITS = 44
# Number of securities along each side of a tile of pairs.
_TILE_SIDE = 16_384


def find_similar_series(
    prices: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.04,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Match each security to another whose returns have cosine similarity at least ``threshold``.

    The false negative rate is about ``miss_rate`` for pairs at the threshold and much lower for
    more similar pairs. Reported similarities are exact, and bucket sizes are not capped.

    Large buckets are split into blocks. Each security is first compared with its nearest neighbour
    in its own block, which resolves large clusters of duplicates in linear time. Only securities
    that remain unmatched are then compared with all similar signatures across all blocks.
    """
    vectors = materialize(moving_vectors(prices))
    bucketed = assign_lsh_buckets(vectors, threshold, miss_rate, block_size)
    local_blocks = bucketed.withColumns(
        {"seeks": lit(True), "hosts": lit(True), "party": lit(0)}
    )
    nearest = _find_candidate_pairs(local_blocks, threshold, nearest_only=True)
    scored = materialize(
        _compute_exact_similarity(
            max_row_per_key(nearest, ["security_id"], ["agreement"]), vectors
        )
    )
    is_match = col("similarity") >= threshold

    # Skip a security's own block if the first pass found no candidate there.
    start_offset = isnull("similarity").cast("int")
    unmatched = materialize(
        bucketed.join(scored, "security_id", "left")
        .filter(~is_match.eqNullSafe(True) & (start_offset < col("blocks")))
        .select(*bucketed.columns, start_offset.alias("step"))
    )
    if not unmatched.isEmpty():
        candidates = _find_candidate_pairs(
            _route_queries_to_blocks(unmatched, bucketed, block_size),
            threshold,
            nearest_only=False,
        )
        scored = scored.unionByName(
            _compute_exact_similarity(candidates.distinct(), vectors)
        )
    return max_row_per_key(
        scored.filter(is_match), ["security_id"], ["similarity", "twin_id"]
    )


def assign_lsh_buckets(
    vectors: DataFrame, threshold: float, miss_rate: float, block_size: int
) -> DataFrame:
    """Return each security's ``signature`` with its ``bucket`` and ``block`` in every hash table.

    Key length grows with the number of securities to keep a typical bucket at a quarter of a block.
    """
    target_buckets = max(4 * vectors.count() / block_size, 1)
    num_bits = min(
        math.ceil(math.log(target_buckets, 1 / _TYPICAL_BIT_AGREEMENT)), _MAX_KEY_BITS
    )
    collision_prob = _collision_probability(threshold) ** num_bits
    num_tables = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    rng = np.random.default_rng(0)
    bit_indices = np.array(
        [rng.choice(SIGNATURE_BITS, num_bits, replace=False) for _ in range(num_tables)]
    )
    schema = "security_id BIGINT, signature BINARY, bucket BIGINT"
    bucketed = materialize(
        vectors.mapInArrow(
            lambda batches: add_buckets(compute_signatures(batches), bit_indices),
            schema,
        )
    )
    bucket_sizes = materialize(
        bucketed.groupBy("bucket").count().filter(col("count") > 1)
    )
    return assign_blocks_by_group(bucketed, bucket_sizes, "bucket", block_size)


def _collision_probability(cosine: float) -> float:
    """Return the probability that two vectors lie on the same side of a random hyperplane."""
    return 1 - math.acos(cosine) / math.pi


def _route_queries_to_blocks(
    queries: DataFrame, hosts: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each query to the blocks of its bucket, starting at offset ``step`` from its own.

    Queries are salted into batches (``party``) of about ``block_size``, and the target rows in
    ``hosts`` are replicated to every batch.
    """
    batch_counts = queries.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("parties")
    )
    batch_counts = materialize(batch_counts)
    routed_queries = (
        lookup(queries, batch_counts, "bucket", "inner")
        .withColumn("party", pmod(F.hash("security_id"), col("parties")))
        .withColumn("step", explode(sequence("step", col("blocks") - 1)))
        .withColumn("block", pmod(col("block") + col("step"), col("blocks")))
        .withColumns({"seeks": lit(True), "hosts": lit(False)})
        .drop("step")
    )
    replicated_targets = (
        lookup(hosts, batch_counts, "bucket", "inner")
        .withColumn("party", explode(sequence(lit(0), col("parties") - 1)))
        .withColumns({"seeks": lit(False), "hosts": lit(True)})
    )
    return routed_queries.unionByName(replicated_targets)


def _find_candidate_pairs(
    blocks: DataFrame, threshold: float, nearest_only: bool
) -> DataFrame:
    """Find pairs with enough matching signature bits.

    The cutoff is three standard deviations below the expected count for a pair at ``threshold``.
    """
    p = _collision_probability(threshold)
    min_agreement = SIGNATURE_BITS * p - 3 * math.sqrt(SIGNATURE_BITS * p * (1 - p))
    return blocks.groupBy("bucket", "block", "party").applyInArrow(
        lambda block: match_signatures(block, min_agreement, nearest_only),
        "security_id BIGINT, twin_id BIGINT, agreement SMALLINT",
    )


def _compute_exact_similarity(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each pair's exact ``similarity``, shuffling a vector once per tile that needs it."""
    id_cols = ["security_id", "twin_id"]
    num_slots = task_slots(pairs.sparkSession)
    pairs = materialize(pairs.select(*id_cols))
    counts = pairs.agg(*map(approx_count_distinct, id_cols)).first()
    grid_rows, grid_cols = (
        max(math.ceil(n / _TILE_SIDE), math.isqrt(num_slots)) for n in counts
    )
    row, column = (
        pmod(xxhash64(id_col), lit(n))
        for id_col, n in zip(id_cols, (grid_rows, grid_cols))
    )
    tile = (row * grid_cols + column).alias("tile")
    tile_members = pairs.select(
        tile, explode(array(*id_cols)).alias("security_id")
    ).distinct()
    tile_vectors = lookup(
        tile_members, vectors, "security_id", "inner"
    ).withColumnRenamed("tile", "sent_to")
    num_partitions = max(grid_rows * grid_cols, num_slots)
    return (
        pairs.select(*id_cols, tile)
        .repartition(num_partitions, "tile")
        .groupBy("tile")
        .cogroup(tile_vectors.repartition(num_partitions, "sent_to").groupBy("sent_to"))
        .applyInArrow(cosines, "security_id BIGINT, twin_id BIGINT, similarity DOUBLE")
    )
