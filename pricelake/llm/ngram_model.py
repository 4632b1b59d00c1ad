"""Train a word n-gram model on a full corpus and score documents with it.

N-grams are not pruned, so the model grows with the corpus and is never broadcast. It is stored as a
folder of bounded-size trie shards. Texts are processed in blocks, and each block sends each
distinct n-gram once to the shard that owns it: with its count for training, or as a lookup request
for scoring. A shard thus receives at most one entry per n-gram per block, however often a phrase or
document is repeated.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    when,
)

from pricelake.llm.array_files import map_arrays, write_arrays
from pricelake.llm.batches import slice_by_bytes
from pricelake.llm.corpus import document_id, text_or_empty
from pricelake.llm.groups import materialize_with_row_ids
from pricelake.llm.ngram_layout import EOS_ID, MAX_SHORT_ID, Layout, Ngrams, extend_keys
from pricelake.llm.ngram_tasks import (
    ModelMetadata,
    ExecutorTasks,
    unpack_block_tokens,
    encode_block,
)
from pricelake.llm.ngram_trie import Smoothing
from pricelake.sources.files import Location
from pricelake.sources.scratch import materialize, materialized, create_scratch_folder

SHARD_TOKENS = 2**20
BLOCK_BYTES = 6 * 2**20

# Caps the broadcast hot-context table. Contexts that do not fit are still stored in full.
_MAX_HOT_CONTEXTS = 2**19
_LOOKUPS_PER_TOKEN = 1.5


@dataclass(frozen=True)
class NgramModel:
    """A trained model: its metadata, its layout, and a DataFrame mapping ``shard`` to ``file``."""

    settings: ModelMetadata
    layout: Layout
    files: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load the model that ``train_ngram_model`` wrote to ``folder``."""
        root = Location(spark, folder).qualified()
        counts, smoothing, *layout_arrays = map(
            np.array, map_arrays(f"{root}/layout.bin")
        )
        order, num_shards, num_tokens, vocab_size = counts.tolist()
        metadata = ModelMetadata(
            order, num_shards, Smoothing(*smoothing.tolist()), num_tokens, vocab_size
        )
        manifest_df = spark.read.schema("shard long, name string").parquet(
            f"{root}/shards"
        )
        files_df = manifest_df.select(
            "shard", concat(lit(f"{root}/tries/"), "name").alias("file")
        )
        return cls(metadata, Layout(*layout_arrays), files_df)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings.

    The model is written to a new ``folder``, or to scratch space if unset, with about
    ``shard_tokens`` tokens per shard.
    """

    folder: str | None = None
    order: int = 3
    smoothing: Smoothing = Smoothing()
    shard_tokens: int = SHARD_TOKENS

    def __post_init__(self):
        if (
            self.order < 2
            or not 0 < self.smoothing.discount < 1
            or self.smoothing.strength < 0
        ):
            raise ValueError(
                "need an order from 2, a discount below 1 and no negative strength"
            )


def train_ngram_model(
    docs_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> NgramModel:
    """Train an n-gram model on the ``text`` of every row.

    Text is split on ASCII whitespace, A-Z is lower-cased, and one EOS token is added per text. Rows
    are not deduplicated, and null text contributes only the EOS token. Each task writes its shard
    under a unique file name and the manifest lists only files from successful tasks, so executor
    loss cannot corrupt the model.
    """
    return _train(docs_df, lit(True), config)[0]


def score_documents(docs_df: DataFrame, model: NgramModel) -> DataFrame:
    """Score each document with the model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the whole text. ``base_score`` is the same under the
    lowest-order model: add-one smoothed unigrams, with one pseudocount for all out-of-vocabulary
    words. Both are zero if the model was trained on an empty corpus.
    """
    return _score(_encode(docs_df, lit(False), model.layout), model)


def train_and_score(
    docs_df: DataFrame, learn_from: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[NgramModel, DataFrame]:
    """Train on the rows matching ``learn_from`` and score all rows, encoding them only once."""
    model, blocks_df = _train(docs_df, learn_from, config)
    return model, _score(blocks_df, model)


def _train(
    docs_df: DataFrame, learn_from: Column, config: TrainingConfig
) -> tuple[NgramModel, DataFrame]:
    spark = docs_df.sparkSession
    hot_threshold = config.shard_tokens // 4
    output_dir = Location(
        spark, config.folder or create_scratch_folder(spark, "ngrams")
    )
    if output_dir.names():
        raise FileExistsError(f"{output_dir.path} is not empty")
    layout, num_tokens, vocab_size = _count_words(
        docs_df.filter(learn_from), hot_threshold
    )
    blocks_df = _encode(docs_df, learn_from, layout)
    train_df = blocks_df.filter("learn").select("tokens")
    for length in range(2, config.order if len(layout.hot_contexts) else 0):
        layout = _with_hot_contexts(train_df, layout, length, hot_threshold)

    root = output_dir.qualified()
    num_shards = max(math.ceil(num_tokens / config.shard_tokens), 1)
    metadata = ModelMetadata(
        config.order, num_shards, config.smoothing, num_tokens, vocab_size
    )
    tasks = ExecutorTasks(metadata, _shared(spark, layout))
    shards_df = (
        train_df.mapInArrow(tasks.send_counts, "shard long, message binary")
        .groupBy("shard")
        .applyInArrow(
            lambda messages: tasks.build_shard(messages, f"{root}/tries"),
            "shard long, name string, hot array<struct<parent: long, child: long, n: long>>",
        )
    )
    with materialized(shards_df) as manifest_df:
        manifest_df.select("shard", "name").write.parquet(f"{root}/shards")
        layout = layout._replace(
            hot_successors=_count_successors(manifest_df.select(inline("hot")))
        )
    counts = np.array([config.order, num_shards, num_tokens, vocab_size])
    write_arrays(
        f"{root}/layout.bin", [counts, np.array(config.smoothing, float), *layout]
    )
    return NgramModel.load(spark, root), blocks_df


def _score(blocks_df: DataFrame, model: NgramModel) -> DataFrame:
    tasks = ExecutorTasks(model.settings, _shared(blocks_df.sparkSession, model.layout))
    # If the input is much larger than the training set, salt each shard's lookups across tasks.
    total_size = blocks_df.agg(F.sum("size")).first()[0] or 1
    num_salts = math.ceil(
        total_size / max(SHARD_TOKENS, model.settings.tokens) / _LOOKUPS_PER_TOKEN
    )
    requests_df = blocks_df.select("block", "tokens").mapInArrow(
        tasks.send_questions, "shard long, message binary, block long"
    )
    files_df = model.files.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    responses_df = materialize(
        requests_df.withColumn("lane", pmod(F.hash("block"), lit(num_salts)))
        .groupBy("shard", "lane")
        .cogroup(files_df.groupBy("shard", "lane"))
        .applyInArrow(
            lambda requests, file: tasks.answer(requests, file),
            "block long, shard long, message binary",
        )
    )
    scores_df = (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(
            lambda block, responses: tasks.add_up(block, responses),
            "doc_id long, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def _shared(spark: SparkSession, layout: Layout) -> Broadcast:
    return spark.sparkContext.broadcast(tuple(layout))


def _count_words(docs_df: DataFrame, hot_threshold: int) -> tuple[Layout, int, int]:
    """Return a layout with short ids and hot words, the token count and the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], BLOCK_BYTES):
                tokens, _ = Layout().tokens(batch["text"][chunk])
                yield pa.record_batch(
                    [*np.unique(tokens, return_counts=True)], ["key", "n"]
                )

    with materialized(
        _aggregate_counts(docs_df.select(text_or_empty().alias("text")), count_tokens)
    ) as counts_df:
        num_tokens, vocab_size = counts_df.agg(F.sum("n"), F.count("*")).first()
        hashed_ids, counts = _most_frequent(counts_df, MAX_SHORT_ID)
    short_ids = np.argsort(np.argsort(-counts, kind="stable")) + 1
    layout = Layout(hashed_ids[hashed_ids != EOS_ID], short_ids[hashed_ids != EOS_ID])
    is_hot = counts > hot_threshold
    layout_with_hot_words = layout.with_hot(
        extend_keys(0, layout.word_ids(hashed_ids[is_hot])), counts[is_hot]
    )
    return layout_with_hot_words, num_tokens or 0, vocab_size


def _encode(docs_df: DataFrame, learn_from: Column, layout: Layout) -> DataFrame:
    """Encode documents into a scratch table of numbered blocks of word ids.

    All documents in a block have the same ``learn`` flag.
    """
    broadcast_layout = _shared(docs_df.sparkSession, layout)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask in (batch["learn"], pc.invert(batch["learn"])):
                subset = batch.filter(mask)
                for chunk in slice_by_bytes(subset["text"], BLOCK_BYTES):
                    yield encode_block(subset[chunk], Layout(*broadcast_layout.value))

    texts_df = docs_df.select(
        document_id(),
        text_or_empty().alias("text"),
        learn_from.eqNullSafe(True).alias("learn"),
    )
    schema = "doc_ids array<long>, learn boolean, size long, tokens binary"
    return materialize_with_row_ids(
        texts_df.mapInArrow(encode_batches, schema)
    ).withColumnRenamed("row", "block")


def _with_hot_contexts(
    blocks_df: DataFrame, layout: Layout, length: int, hot_threshold: int
) -> Layout:
    """Add the hot contexts of the given length to the layout.

    Only a shorter hot context followed by a hot word can itself be hot.
    """
    broadcast_layout = _shared(blocks_df.sparkSession, layout)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_layout = Layout(*broadcast_layout.value)
        for block in (tokens for batch in batches for tokens in batch["tokens"]):
            contexts = Ngrams.windows(unpack_block_tokens(block), length)
            is_hot = np.isin(
                extend_keys(0, contexts.vocabulary), current_layout.hot_contexts
            )
            candidate_idx = np.flatnonzero(is_hot[contexts.ranks].all(axis=0))
            hot_idx, keys = current_layout.climb(contexts.take(candidate_idx))
            keys_and_counts = np.unique(keys[hot_idx[-2] >= 0], return_counts=True)
            yield pa.record_batch([*keys_and_counts], ["key", "n"])

    with materialized(
        _aggregate_counts(blocks_df, count_contexts).filter(col("n") > hot_threshold)
    ) as hot_df:
        return layout.with_hot(*_most_frequent(hot_df, _MAX_HOT_CONTEXTS))


def _aggregate_counts(rows: DataFrame, count_fn: Callable) -> DataFrame:
    return (
        rows.mapInArrow(count_fn, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _most_frequent(
    counts_df: DataFrame, max_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent keys and their counts, sorted by key.

    The minimum count is the smallest power of two that retains at most ``max_keys`` keys.
    """
    bit_length_histogram = sorted(
        counts_df.groupBy(F.length(F.bin("n"))).count().collect(), reverse=True
    )
    running_totals = np.cumsum([count for _, count in bit_length_histogram])
    cutoff_bits = max(
        (
            bits
            for (bits, _), total in zip(bit_length_histogram, running_totals)
            if total > max_keys
        ),
        default=0,
    )
    top_counts = counts_df.filter(col("n") >= 2**cutoff_bits).toArrow().sort_by("key")
    return top_counts["key"].to_numpy(), top_counts["n"].to_numpy()


def _count_successors(edges_df: DataFrame) -> np.ndarray:
    """Count the distinct words that follow each hot context.

    A hot child appears in multiple shards but is counted only once.
    """
    successor_count = when(col("child") >= 0, 1).otherwise(F.sum("n")).alias("n")
    totals_df = (
        edges_df.groupBy("parent", "child")
        .agg(successor_count)
        .groupBy("parent")
        .sum("n")
    )
    return totals_df.toArrow().sort_by("parent")[1].to_numpy()
