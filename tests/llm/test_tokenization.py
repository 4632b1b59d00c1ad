"""Test that segmented encoding matches the tokenizer libraries' whole-text encoding."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricelake.llm import queries, tokenization
from pricelake.llm.batches import slice_by_weight
from pricelake.llm.tokenization import (
    Encoder,
    count_tokens,
    split_segments,
    resolve_tokenizer_path,
)
from tests.comparison import data_folder, get_physical_plan
from tests.llm.samples import (
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\u180e\u3000\u0301▁aeΣİ'7.!中\U0001f600"
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<s>", "'ll", "word"])
).map("".join)


@cache
def whole_text_encoder(name):
    path = resolve_tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def segment_encoder(name):
    return Encoder(Path(name).suffix, Path(resolve_tokenizer_path(name)).read_bytes())


def assert_encodings_match(encoder, reference_encode, texts):
    ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [reference_encode(text) for text in texts]
    assert lengths.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_segmented_encoding_matches_whole_text_encoding(name, texts):
    assert_encodings_match(segment_encoder(name), whole_text_encoder(name), texts)


def test_segments_split_at_start_of_whitespace_runs():
    segments, offsets = split_segments(pa.array(["a b  c\nd", "", "é f\xa0 g"]), b" \n")
    assert [segment.decode() for segment in segments.to_pylist()] == [
        *("a", " b", "  c", "\nd"),
        *("é", " f\xa0 g"),
    ]
    assert offsets.tolist() == [0, 4, 4, 6]


def test_unrecognized_tokenizer_config_falls_back_to_whole_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    encoder = Encoder(".json", json.dumps(config).encode())
    assert_encodings_match(
        encoder, lambda text: tokenizer.encode(text).ids, ["one\ntwo three"]
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMO_BYTES", 100)
    for seed in range(3):
        texts = [generate_text(seed, 200)]
        assert_encodings_match(
            segment_encoder(TOKENIZER_FILES[1]),
            whole_text_encoder(TOKENIZER_FILES[1]),
            texts,
        )
    assert len(segment_encoder(TOKENIZER_FILES[1])._segments) <= 200


def test_batches_are_balanced_by_weight():
    weights = np.array([1] * 90 + [500] + [10] * 30)
    batches = list(slice_by_weight(weights, 100))
    assert np.array_equal(
        np.concatenate([weights[batch] for batch in batches]), weights
    )
    assert (
        all(weights[batch][:-1].sum() < 100 for batch in batches) and len(batches) <= 9
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_count_tokens_handles_edge_cases(spark, name):
    rows = edge_case_rows()
    encode = whole_text_encoder(name)
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, rows)), resolve_tokenizer_path(name), 50
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert sorted_rows(counts_df) == sorted_rows(expected)
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(name)).collect() == []
    )


def test_token_counts_query_covers_all_documents_without_shuffle(spark):
    folder = data_folder("sf0.001")
    encode = whole_text_encoder(queries.COUNTING_TOKENIZER)
    docs = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    expected_counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(encode(doc["text"])))
        for doc in docs
    ]
    counts_df = queries.token_counts(spark, folder)
    assert sorted_rows(counts_df) == sorted_rows(
        (*row, row[2] > 2048) for row in expected_counts
    )
    assert "Exchange" not in get_physical_plan(counts_df)
