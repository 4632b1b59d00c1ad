"""Allocate exact block quotas to shards using only built-in Spark functions.

The root holds every source's quota. Each node allocates blocks to the left half of its shards by a
multivariate hypergeometric draw, and the remainder to the right half. This is equivalent to
shuffling all blocks and splitting them into equal shards, but never materializes the block list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from pricelake.functions.control import let
from pricelake.llm.corpus import uniform

_LEVELS_PER_STAGE = 6
# Beyond this many standard deviations from the mean, probability is negligible in double precision.
_TAIL_DEVIATIONS = 9


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split (``key``, ``blocks``) quotas into (``shard``, ``key``, ``first``, ``blocks``) ranges.

    A key's ranges cover its quota exactly once, and shard sizes differ by at most one block. A node
    is one row with an entry per key, so this suits thousands of keys rather than millions.
    """
    entry = struct("key", lit(0).cast("long").alias("first"), col("blocks"))
    nodes = quotas.filter(col("blocks") > 0).agg(
        lit(0).alias("low"),
        lit(num_shards).alias("high"),
        sort_array(collect_list(entry)).alias("holdings"),
    )
    children = inline(_split_node(seed))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(children).filter(col("low") < col("high"))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(2**level, num_shards), "low")
    return nodes.select(col("low").alias("shard"), inline("holdings"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items taken without replacement.

    Iterates over the possible values and selects one by probability-weighted reservoir sampling.
    """
    mean = draws * (successes / population)
    margin = _TAIL_DEVIATIONS * (sqrt(mean * (1 - successes / population)) + 1)
    lower = greatest(draws + successes - population, floor(mean - margin), lit(0))
    upper = least(draws, successes, ceil(mean + margin))

    def build_state(weight: Column, total: Column, choice: Column) -> Column:
        return struct(
            weight.alias("weight"), total.alias("total"), choice.alias("choice")
        )

    def update_reservoir(acc: Column, value: Column) -> Column:
        # Normalize weights by the running total to avoid overflow.
        probability = acc["weight"] / (acc["total"] + acc["weight"])
        is_selected = uniform(xxhash64(seed, value)) < probability
        remaining_failures = population - successes - draws + value + 1
        ratio = (
            (successes - value) / (value + 1) * ((draws - value) / remaining_failures)
        )
        return build_state(
            probability * ratio,
            lit(1.0),
            when(is_selected, value).otherwise(acc["choice"]),
        )

    initial = build_state(lit(1.0), lit(0.0), lower)
    return aggregate(sequence(lower, upper), initial, update_reservoir)["choice"]


def _split_node(seed: int) -> Column:
    low = col("low")
    high = col("high")
    quotas = col("holdings")
    middle = shiftright(low + high, 1)
    total = aggregate(quotas["blocks"], lit(0).cast("long"), lambda a, b: a + b)

    def build_state(population: Column, draws: Column, drawn: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_next_key(state: Column, blocks: Column) -> Column:
        population = state["population"]
        draws = state["draws"]
        drawn = state["drawn"]
        key_seed = xxhash64(lit(seed), low, high, size(drawn))
        return let(
            sample_hypergeometric(population, blocks, draws, key_seed),
            lambda n: build_state(
                population - blocks, draws - n, concat(drawn, array(n))
            ),
        )

    def build_entry(quota: Column, offset: Column | int, blocks: Column) -> Column:
        first = quota["first"] + offset
        return struct(
            quota["key"].alias("key"), first.alias("first"), blocks.alias("blocks")
        )

    def build_node(first_shard: Column, end_shard: Column, entries: Column) -> Column:
        non_empty = F.filter(entries, lambda entry: entry["blocks"] > 0)
        return struct(
            first_shard.alias("low"),
            end_shard.alias("high"),
            non_empty.alias("holdings"),
        )

    def build_children(drawn: Column) -> Column:
        left = zip_with(quotas, drawn, lambda quota, n: build_entry(quota, 0, n))
        right = zip_with(
            quotas, drawn, lambda quota, n: build_entry(quota, n, quota["blocks"] - n)
        )
        return array(build_node(low, middle, left), build_node(middle, high, right))

    left_blocks = call_function("div", total * (middle - low), high - low)
    initial = build_state(total, left_blocks, array().cast("array<long>"))
    return let(
        aggregate(quotas["blocks"], initial, sample_next_key)["drawn"], build_children
    )
