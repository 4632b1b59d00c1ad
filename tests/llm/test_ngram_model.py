"""Test the sharded trie against a dict-based reference model, and round-trip its encodings."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import ngram_model, queries
from pricelake.llm.array_files import (
    map_arrays,
    pack_messages,
    unpack_messages,
    write_arrays,
)
from pricelake.llm.elias_fano import EliasFano
from pricelake.llm.ngram_layout import Ngrams
from pricelake.llm.ngram_model import (
    NgramModel,
    TrainingConfig,
    score_documents,
    train_ngram_model,
)
from pricelake.llm.ngram_trie import CODEBOOK, Smoothing
from tests.comparison import data_folder
from tests.llm.samples import (
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)

NUMBERS = st.lists(
    st.integers(0, 300) | st.integers(0, 2**63 - 2), min_size=1, max_size=200
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def brute_force(train_texts, rows, order):
    def iter_token_contexts(text):
        tokens = [None, *split_words(text), None]
        for i in range(1, len(tokens)):
            yield [tuple(tokens[i - n : i]) for n in range(min(order, i + 1))], tokens[
                i
            ]

    counts_by_context = defaultdict(Counter)
    smoothing = Smoothing()
    for text in train_texts:
        for contexts, token in iter_token_contexts(text):
            for context in contexts:
                counts_by_context[context][token] += 1
    tables = {}
    for context, counts in counts_by_context.items():
        direct = CODEBOOK[
            smoothing.direct(np.array([*counts.values()]), counts.total())
        ]
        backoff = CODEBOOK[smoothing.backoff(counts.total(), len(counts))]
        tables[context] = dict(zip(counts, direct)), backoff
    denominator = counts_by_context[()].total() + len(counts_by_context[()]) + 1
    for doc_id, text in rows:
        n_tokens = n_known = base_score = score = 0
        for contexts, token in iter_token_contexts(text):
            prob = unigram_prob = (counts_by_context[()][token] + 1) / denominator
            for direct, backoff in (
                tables[ctx] for ctx in contexts[1:] if ctx in tables
            ):
                prob = direct.get(token, 0) + backoff * prob
            n_tokens = n_tokens + 1
            n_known = n_known + (token in counts_by_context[()])
            base_score = base_score + math.log10(unigram_prob)
            score = score + math.log10(prob)
        yield doc_id, n_tokens, n_known, base_score, score


def assert_scores(actual, expected):
    scores_df = actual.select("doc_id", "n_tokens", "n_known", "base_score", "score")
    for row, expected_row in zip(
        sorted_rows(scores_df), sorted_rows(expected), strict=True
    ):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


@HYPOTHESIS_SETTINGS
@given(values=NUMBERS, others=NUMBERS, shift=st.sampled_from([0, 40, 58]))
def test_elias_fano_reads_values_and_successors(values, others, shift):
    values = np.sort(values) >> shift
    targets = np.concatenate([values, values + 1, np.array(others) >> shift])
    sequence = EliasFano.encode(values)
    indices, found = sequence.successor(targets)
    assert np.array_equal(sequence.at(np.arange(len(values))), values)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert found.tolist() == [target in values for target in targets]


def test_elias_fano_is_compact_and_memory_mapped(tmp_path):
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**16))
    write_arrays(str(tmp_path / "sequence"), EliasFano.encode(values))
    assert 8 * (tmp_path / "sequence").stat().st_size / len(values) < 8 + 2 + 2
    mapped = EliasFano(*map_arrays(f"file:{tmp_path}/sequence"))
    assert not any(array.flags.owndata or array.flags.writeable for array in mapped)
    assert np.array_equal(mapped.at(np.arange(len(values))), values)


@HYPOTHESIS_SETTINGS
@given(parts=st.lists(NUMBERS, min_size=1, max_size=4))
def test_message_packing_round_trip(parts):
    column = np.concatenate(parts)
    offsets = np.cumsum([0, *map(len, parts)])
    unpacked, unpacked_offsets = unpack_messages(
        pack_messages([column, column // 3], offsets), 2
    )
    assert np.array_equal(unpacked, [column, column // 3]) and np.array_equal(
        unpacked_offsets, offsets
    )


def test_long_ngrams_are_sorted_without_overflow():
    ngrams = np.random.default_rng(0).integers(0, 2**62, (8, 500))[
        :, np.arange(900) % 500
    ]
    ngrams[::2] >>= 45
    (vocabulary, ranks), inverse_indices = Ngrams.of(ngrams).distinct()
    distinct = vocabulary[ranks]
    assert np.array_equal(distinct, np.unique(ngrams, axis=1))
    assert np.array_equal(distinct[:, inverse_indices], ngrams)


def test_quantised_context_probabilities_sum_to_approximately_one():
    counts = 1 + 5000 // np.arange(1, 400)
    smoothing = Smoothing()
    direct = CODEBOOK[smoothing.direct(counts, counts.sum())].sum()
    assert direct + CODEBOOK[
        smoothing.backoff(counts.sum(), len(counts))
    ] == pytest.approx(1, 0.02)


@pytest.mark.parametrize("order, shard_tokens", [(2, 10**6), (3, 400), (4, 400)])
def test_scores_are_independent_of_shard_layout(
    spark, tmp_path, monkeypatch, order, shard_tokens
):
    monkeypatch.setattr(ngram_model, "MAX_SHORT_ID", 50)
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 5000)
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 2000)
    texts = [generate_text(n, 30).replace(" ", " Of the ", 10) for n in range(100)] + [
        None,
        "one",
    ] * 60
    config = TrainingConfig(str(tmp_path), order, shard_tokens=shard_tokens)
    train_ngram_model(documents(spark, enumerate(texts)), config)
    model = NgramModel.load(spark, str(tmp_path))
    rows = [*edge_case_rows(), (1, texts[1]), (2, "of the unknown of of the the one")]
    scored_df = score_documents(with_clashing_columns(documents(spark, rows)), model)
    assert_scores(scored_df, brute_force(texts, rows, order))


def test_skewed_context_is_balanced_across_shards(spark, tmp_path):
    rows = [(n, " ".join(f"of the w{n}x{m}" for m in range(50))) for n in range(200)]
    train_ngram_model(
        documents(spark, rows), TrainingConfig(str(tmp_path), shard_tokens=3000)
    )
    sizes = [file.stat().st_size for file in (tmp_path / "tries").iterdir()]
    assert len(sizes) == 11 and max(sizes) < 1.3 * min(sizes)
    with pytest.raises(FileExistsError):
        train_ngram_model(documents(spark, rows), TrainingConfig(str(tmp_path)))


def test_handles_empty_training_and_scoring_input(spark):
    model = train_ngram_model(documents(spark, []))
    assert_scores(
        score_documents(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
    assert score_documents(documents(spark, []), model).collect() == []


def test_query_matches_brute_force_and_beats_unigram_baseline_on_held_out_texts(spark):
    data_dir = data_folder("sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scored_df = queries.ngram_scores(spark, data_dir)
    assert_scores(scored_df, brute_force(train_texts, rows, 3))
    held_out = scored_df.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(train_texts)
    assert held_out[0].train_tokens == sum(
        len(split_words(text)) + 1 for text in train_texts
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
