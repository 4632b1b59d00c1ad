"""Language identification by multinomial naive Bayes over hashed character n-grams.

Text is lower-cased, and each run of characters other than letters and marks is collapsed into one
word boundary. Training counts the n-grams of all labelled documents, with partial aggregation in
each task before the shuffle. The model is a languages-by-buckets matrix, so its size is independent
of the corpus size.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, make_valid_utf8, struct

from pricelake.llm.batches import (
    BATCH_BYTES,
    WorkerSingleton,
    slice_by_bytes,
    slice_by_weight,
    map_texts,
    lengths_to_offsets,
    segment_sums,
)
from pricelake.llm.corpus import text_or_empty

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**26

_SLICE_CHARACTERS = 2**17
_SMOOTHING = 0.1
_WORD_BOUNDARY = ord(" ")
# Unicode has no letters beyond its fourth plane.
_MAX_CODE_POINT = 0x3FFFF
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by language and bucket. The last bucket is for padding and holds zeros."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int
    bucket_bits: int


def train_language_model(
    docs_df: DataFrame, longest_ngram: int = 4, bucket_bits: int = 17
) -> LanguageModel:
    """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

    The matrix is broadcast, so exceeding ``MAX_MODEL_CELLS`` raises ``ValueError``; the defaults
    allow 512 languages. With no eligible rows, the model classifies every text as undetermined.
    """
    labelled_df = docs_df.filter(isnotnull("lang") & _has_letter()).select(
        "lang", _valid_utf8_text().alias("text")
    )
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )
    languages = sorted(doc_counts)
    hasher = WorkerSingleton(
        docs_df.sparkSession, _NgramHasher, longest_ngram, bucket_bits
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                counts = hasher.get().count(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                buckets = np.flatnonzero(counts)
                cells = (languages.index(language.as_py()) << bucket_bits) + buckets
                yield pa.record_batch({"cell": cells, "n": counts[buckets]})

    partial_counts_df = labelled_df.mapInArrow(count_ngrams, "cell long, n long")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 2**bucket_bits))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, np.log(priors), _smooth_counts(counts), longest_ngram, bucket_bits
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its text alone, without a shuffle.

    Returns ``doc_id``, ``lang_pred`` and its posterior probability ``score``. Text that is null or
    has no letters is labelled ``und`` with score 0. Ties go to the first language in code point
    order.
    """
    prediction = _predict_language(docs_df.sparkSession, model)
    return docs_df.select("doc_id", prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores above ``min_score``.

    A model with no languages cannot score text, so only rows without letters are dropped.
    """
    if not model.languages:
        return docs_df.filter(_has_letter())
    return docs_df.filter(
        _predict_language(docs_df.sparkSession, model)["score"] > min_score
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return additively smoothed log likelihoods. Unseen buckets are zero for every language."""
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    smoothed = counts[:, seen_buckets] + _SMOOTHING
    log_likelihoods = np.zeros((len(counts), counts.shape[1] + 1), np.float32)
    log_likelihoods[:, seen_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    return log_likelihoods


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    hasher = WorkerSingleton(
        spark, _NgramHasher, model.longest_ngram, model.bucket_bits
    )
    broadcast_matrix = spark.sparkContext.broadcast(model.log_likelihoods)
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    longest_ngram = model.longest_ngram

    def predict_batch(texts: pa.Array) -> pa.Array:
        log_likelihoods, letter_counts = hasher.get().multiply(
            texts, broadcast_matrix.value
        )
        log_joint = log_likelihoods + log_priors
        # Each position starts one n-gram per length, so rescale to avoid overcounting evidence.
        posterior = 1 / np.exp(
            (log_joint - log_joint.max(axis=1, keepdims=True)) / longest_ngram
        ).sum(axis=1)
        predictions = pa.array(labels).take(
            np.where(letter_counts > 0, log_joint.argmax(axis=1), len(log_priors))
        )
        scores = pa.array(np.where(letter_counts > 0, posterior, 0.0))
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    return map_texts(
        _valid_utf8_text(), predict_batch, "lang_pred string, score double"
    )


@dataclass(frozen=True)
class _SparseNgramMatrix:
    """N-gram occurrences in CSR-style form: one row per text slice, one layer per n-gram length."""

    owners: np.ndarray
    offsets: np.ndarray
    buckets: np.ndarray
    letters: np.ndarray


class _NgramHasher:
    """Hashes whole texts in slices of bounded size; the end of a slice acts as a word boundary."""

    def __init__(self, longest_ngram: int, bucket_bits: int):
        self._longest = longest_ngram
        self._bits = bucket_bits
        characters = list(map(chr, range(_MAX_CODE_POINT + 1)))
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        lowercase = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self._is_letter = categories == "L"
        self._folded = np.where(
            self._is_letter | (categories == "M"), lowercase, np.uint32(_WORD_BOUNDARY)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the n-grams in each bucket across all texts."""
        counts = np.zeros(2**self._bits + 1, np.int64)
        for chunk in slice_by_bytes(texts, BATCH_BYTES):
            for features in self._hash(texts[chunk]):
                counts += np.bincount(features.buckets.ravel(), minlength=len(counts))
        return counts[:-1]

    def multiply(
        self, texts: pa.Array, matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' n-gram counts multiplied by ``matrix.T``, and their letter counts."""
        product = np.zeros((len(matrix), len(texts)))
        letter_counts = np.zeros(len(texts), np.int64)
        for features in self._hash(texts):
            np.add.at(letter_counts, features.owners, features.letters)
            for sums, weights in zip(product, matrix):
                position_scores = weights.take(features.buckets).sum(axis=0)
                np.add.at(
                    sums,
                    features.owners,
                    segment_sums(position_scores, features.offsets, np.float64),
                )
        return product.T, letter_counts

    def _hash(self, texts: pa.Array) -> Iterator[_SparseNgramMatrix]:
        text_idx, slices = [], []
        for i, text in enumerate(texts.to_numpy(zero_copy_only=False)):
            for start in range(0, len(text), _SLICE_CHARACTERS):
                text_idx.append(i)
                slices.append(f" {text[start : start + _SLICE_CHARACTERS]} ")
        lengths = np.fromiter(map(len, slices), np.int64)
        for chunk in slice_by_weight(lengths, _SLICE_CHARACTERS):
            code_points = np.frombuffer(
                "".join(slices[chunk]).encode("utf-32-le"), "<u4"
            )
            raw_offsets = lengths_to_offsets(lengths[chunk])
            normalised = self._folded.take(code_points, mode="clip")
            keep_mask = (normalised != _WORD_BOUNDARY) | (
                np.roll(normalised, 1) != _WORD_BOUNDARY
            )
            keep_mask[raw_offsets[:-1]] = True
            offsets = lengths_to_offsets(segment_sums(keep_mask, raw_offsets))
            letter_counts = segment_sums(
                self._is_letter.take(code_points, mode="clip"), raw_offsets
            )
            buckets = self._buckets(normalised[keep_mask], offsets)
            yield _SparseNgramMatrix(
                np.array(text_idx[chunk]), offsets, buckets, letter_counts
            )

    def _buckets(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        buckets = np.empty((self._longest, len(code_points)), np.intp)
        hashes = np.zeros_like(code_points)
        crosses_slice_end = np.zeros(len(code_points), bool)
        for shift, layer in enumerate(buckets):
            hashes = (
                hashes ^ (hashes >> 15) ^ np.roll(code_points, -shift)
            ) * _HASH_MULTIPLIER
            layer[:] = hashes >> (32 - self._bits)
            layer[crosses_slice_end] = 2**self._bits
            crosses_slice_end[np.maximum(offsets[1:] - 1 - shift, offsets[:-1])] = True
        return buckets
