"""Mix data sources to target weights using only built-in Spark functions.

A word budget is allocated to sources by weight. Each source meets its target with full epochs plus
a randomly sampled partial epoch; documents are never truncated. The resulting stream is divided
into a quota of blocks, which a splitting tree distributes across shards. Each shard gets a disjoint
range of a permutation of the source's blocks, and its rows are then put in random order. All
randomness comes from hashing the seed and document id, so results are deterministic regardless of
input partitioning.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricelake.llm.corpus import uniform, word_count, nest_document
from pricelake.llm.splitting_tree import split_quotas
from pricelake.operators.joins import lookup, size_aware_lookup
from pricelake.sources.scratch import materialize

_BLOCKS_PER_SHARD = 256
_CELL_DOCUMENTS = 256
_PAGE_CELLS = 4096
# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_PERMUTING_PRIME = 2**31 - 1


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(array(*map(lit, weights)), source_index % len(weights))


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Column:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(others))


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. ``weight`` is an expression over ``source`` and ``source_size``.

    The target word count is ``budget`` times that of the corpus. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the other sources by weight.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: float = 2.0
    shard_words: int = 2**23
    min_shards: int = 8
    seed: int = 0


class Mixture:
    """A sampling and sharding plan for a DataFrame with ``doc_id``, ``text`` and ``source``.

    Null is treated as a separate source, and sources with no words or no weight are excluded. Null
    text counts as zero words. Within a source, rows with the same id, or with a null id and the
    same text, are sampled the same number of times. Apart from per-source aggregates, no step holds
    more than one page of sampling cells or one shard.
    """

    def __init__(self, docs_df: DataFrame, config: MixtureConfig):
        self._docs, self._seed = docs_df, config.seed
        self._sizes = materialize(
            docs_df.select("doc_id", word_count().alias("size"), *self._lots())
        )
        targets_df = materialize(_compute_source_targets(self._sizes, config))
        total_words = targets_df.agg(F.sum(ceil("target"))).first()[0] or 1
        self.shards = max(
            config.min_shards, math.ceil(total_words / config.shard_words)
        )
        quota = ceil(col("target") * (self.shards * _BLOCKS_PER_SHARD / total_words))
        cutoffs_df = _plan_partial_epochs(self._sizes, targets_df)
        self._sources = materialize(
            targets_df.join(cutoffs_df, "key", "left").withColumn("quota", quota)
        )
        self._blocks = materialize(self._deal_blocks())

    def rows(self) -> DataFrame:
        """Return each sampled row as a ``doc`` struct, with its ``epoch`` and ``shard``.

        Each shard is one randomly ordered partition, so it is written as a single file.
        """
        return self._sharded(nest_document(self._docs, *self._lots())).select(
            "doc", "epoch", "shard"
        )

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards``.
        """
        assignments_df = self._sharded(self._sizes.select("key", "lot").distinct())
        doc_shards_df = assignments_df.groupBy("key", "lot").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        doc_stats_df = size_aware_lookup(
            self._sizes, self._sources.drop("picks"), "key", salt_by="lot"
        )
        shards = coalesce("shards", array())
        return lookup(doc_stats_df, doc_shards_df, ["key", "lot"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * F.size(shards)).alias("taken"),
            shards.alias("shards"),
        )

    def _lots(self) -> tuple[Column, Column]:
        """Return the source as a null-safe struct join ``key``, and the document hash ``lot``."""
        fallback_id = when(isnull("doc_id"), col("text"))
        doc_hash = xxhash64(lit(self._seed), "doc_id", fallback_id)
        return struct("source").alias("key"), doc_hash.alias("lot")

    def _deal_blocks(self) -> DataFrame:
        quotas_df = self._sources.select("key", "quota")
        ranges_df = split_quotas(
            quotas_df.toDF("key", "blocks"), self.shards, self._seed
        )
        slot = explode(sequence("first", col("first") + col("blocks") - 1))
        offset = F.hash(lit(self._seed), "key")
        block = pmod(col("slot") * _PERMUTING_PRIME + offset, col("quota"))
        slots_df = ranges_df.join(quotas_df, "key").withColumn("slot", slot)
        return slots_df.select("key", block.alias("block"), "shard")

    def _sharded(self, rows: DataFrame) -> DataFrame:
        is_sampled = (_sampling_cell() == col("last_cell")) & array_contains(
            "picks", col("lot")
        )
        extra_epoch = when(
            (_sampling_cell() < col("last_cell")) | is_sampled, 1
        ).otherwise(0)
        total_epochs = col("epochs") + coalesce(
            (col("last_cell") + 1) / col("cells"), lit(0)
        )
        relative_position = (col("epoch") + uniform(col("lot"))) / total_epochs
        block = least(floor(relative_position * col("quota")), col("quota") - 1)
        sampled_df = (
            size_aware_lookup(rows, self._sources, "key", salt_by="lot")
            .withColumn("uses", col("epochs") + extra_epoch)
            .filter(col("uses") > 0)
            .withColumn("epoch", explode(sequence(lit(0), col("uses") - 1)))
            .select(*rows.columns, "epoch", block.alias("block"))
        )
        return (
            size_aware_lookup(sampled_df, self._blocks, ["key", "block"], "inner")
            .repartitionById(self.shards, col("shard"))
            .sortWithinPartitions(xxhash64("lot", "epoch"), "key")
        )


def _compute_source_targets(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``target``, full ``epochs``, remaining words (``left``) and ``cells``.

    Uses water-filling: sources reach their limits in order of limit / weight. Assuming that any
    prefix of that order is saturated gives a candidate level (words per unit weight) for the
    remaining sources, and the true level is the highest candidate.
    """
    size, weight, limit, target = map(col, ["source_size", "weight", "limit", "target"])
    running_window = Window.orderBy(try_divide(limit, weight), "key")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = config.budget * F.sum(size).over(full_window) - (
        F.sum(limit).over(running_window) - limit
    )
    remaining_weight = F.sum(weight).over(full_window) - (
        F.sum(weight).over(running_window) - weight
    )
    return (
        sizes_df.groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            ceil(count("*") / _CELL_DOCUMENTS).alias("cells"),
        )
        .withColumn("source", col("key.source"))
        .withColumn("weight", greatest(config.weight.cast("double"), lit(0.0)))
        .withColumn(
            "limit", when(weight > 0, size * float(config.max_epochs)).otherwise(0.0)
        )
        .withColumn(
            "level", coalesce(try_divide(remaining_budget, remaining_weight), lit(0.0))
        )
        .withColumn("target", least(limit, weight * F.max("level").over(full_window)))
        .withColumn("epochs", floor(target / greatest(size, lit(1))).cast("int"))
        .withColumn("left", target - col("epochs") * size)
        .select("key", "source_size", "target", "epochs", "left", "cells")
    )


def _sampling_cell() -> Column:
    """Return the document's sampling cell, one of its source's equal-width hash ranges."""
    return floor(uniform(col("lot")) * col("cells"))


def _plan_partial_epochs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Plan each partial epoch as all cells before ``last_cell``, plus ``picks`` from that cell.

    The cutoff is located first by page and then by cell, which keeps window partitions small.
    """
    doc_cells_df = size_aware_lookup(
        sizes_df, targets_df, "key", salt_by="lot"
    ).withColumn("cell", _sampling_cell())
    doc_pages_df = doc_cells_df.withColumn("page", floor(col("cell") / _PAGE_CELLS))
    last_page_df = _find_budget_cutoff(doc_pages_df, "page")
    cell_totals_df = doc_pages_df.groupBy("key", "page", "cell").agg(
        F.sum("size").alias("size")
    )
    last_cell_df = _find_budget_cutoff(
        cell_totals_df.join(last_page_df, ["key", "page"]), "cell"
    )
    docs_by_size_desc = sort_array(collect_list(struct("size", "lot")), asc=False)
    return (
        doc_cells_df.drop("left")
        .join(last_cell_df, ["key", "cell"])
        .groupBy("key", "cell", "left", "lot")
        .agg(F.sum("size").alias("size"))
        .groupBy("key", "cell", "left")
        .agg(docs_by_size_desc.alias("members"), F.sum("size").alias("words"))
        .select(
            "key", col("cell").alias("last_cell"), _selection_sample().alias("picks")
        )
    )


def _find_budget_cutoff(rows: DataFrame, group_col: str) -> DataFrame:
    """Find the group that exhausts each source's word budget, and the budget ``left`` for it."""
    totals_df = rows.groupBy("key", group_col, "left").agg(F.sum("size").alias("size"))
    preceding_words = F.sum("size").over(
        Window.partitionBy("key").orderBy(group_col)
    ) - col("size")
    remaining_df = totals_df.withColumn("left", col("left") - preceding_words)
    return remaining_df.filter((col("left") > 0) & (col("left") <= col("size"))).drop(
        "size"
    )


def _selection_sample() -> Column:
    """Choose documents totalling about ``left`` words using selection sampling.

    Short documents are processed last to reduce the deviation from the target.
    """

    def make_state(budget: Column, remaining_words: Column, hashes: Column) -> Column:
        return struct(
            budget.alias("wanted"), remaining_words.alias("ahead"), hashes.alias("lots")
        )

    def update_state(acc: Column, doc: Column) -> Column:
        budget = acc["wanted"]
        remaining_words = acc["ahead"]
        hashes = acc["lots"]
        size, doc_hash = doc["size"], doc["lot"]
        excess_if_selected = size - budget
        shortfall_if_skipped = budget - (remaining_words - size)
        is_sampled = uniform(xxhash64(doc_hash)) * remaining_words < budget
        is_optional = (excess_if_selected <= 0) & (shortfall_if_skipped <= 0)
        should_select = when(is_optional, is_sampled).otherwise(
            excess_if_selected < shortfall_if_skipped
        )
        selected_state = make_state(
            budget - size, remaining_words - size, concat(hashes, array(doc_hash))
        )
        return when(should_select, selected_state).otherwise(
            make_state(budget, remaining_words - size, hashes)
        )

    initial_state = make_state(col("left"), col("words"), array().cast("array<long>"))
    return aggregate("members", initial_state, update_state)["lots"]
