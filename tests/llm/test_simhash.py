"""Test SimHash connected components against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pricelake.llm import queries
from pricelake.llm.golay import fuzzy_keys, nearby_codewords
from pricelake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from pricelake.session import session_settings
from tests.comparison import data_folder
from tests.llm.samples import (
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)


def compute_reference_simhash(text):
    words = split_words(text)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def compute_reference_components(ids, fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.array([np.inf if doc_id is None else doc_id for doc_id in ids], float)
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, np.inf).min(axis=1)
    ):
        labels = next_labels
    return [None if np.isinf(label) else int(label) for label in labels]


def test_each_word_has_one_or_six_nearby_codewords():
    codewords = nearby_codewords(np.arange(2048))
    assert Counter(len(set(row)) for row in codewords.tolist()) == {
        1: 1 + 23 + 253,
        6: 1771,
    }


def test_fingerprints_within_two_bits_share_a_fuzzy_key():
    flip_masks = np.array(
        [signed(1 << a | 1 << b) for a in range(64) for b in range(a + 1)]
    )
    for value in np.random.default_rng(0).integers(-(2**63), 2**63, 40):
        keys, row_indices = fuzzy_keys(value ^ flip_masks)
        assert len(
            set(row_indices[np.isin(keys, fuzzy_keys(np.array([value]))[0])])
        ) == len(flip_masks)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_components_match_reference_for_skewed_buckets_and_chains(spark, distance):
    rng = random.Random(distance)
    bucket_base = rng.getrandbits(64)
    chain_base = rng.getrandbits(64)
    skewed_bucket = [bucket_base ^ rng.getrandbits(18) << 46 for _ in range(700)]
    chain = [chain_base ^ (1 << 2 * step) - 1 for step in range(12)]
    near_zero = [
        sum(1 << bit for bit in bits) for bits in combinations([0, 30, 50, 63], 2)
    ]
    fingerprints = [*skewed_bucket, *chain, *near_zero, 1, 2**64 - 1, *[0] * 400]
    ids = rng.sample(range(5000), len(fingerprints))
    fingerprints_df = spark.createDataFrame(
        zip(ids, map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        components_df = group_fingerprints(fingerprints_df, distance).select(
            "doc_id", "component_id"
        )
        assert sorted_rows(components_df) == sorted_rows(
            zip(ids, compute_reference_components(ids, fingerprints, distance))
        )


def test_fingerprints_and_components_match_reference_for_edge_cases(spark):
    ids, texts = zip(*edge_case_rows())
    fingerprints = [compute_reference_simhash(text) for text in texts]
    actual_df = find_near_duplicates(
        with_clashing_columns(documents(spark, edge_case_rows()))
    )
    expected = zip(
        ids,
        map(signed, fingerprints),
        compute_reference_components(ids, fingerprints, 2),
    )
    assert sorted_rows(actual_df.drop("component_size")) == sorted_rows(expected)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 5000)
    other_text = generate_text(2, 300)
    candidates = (f"{text} {generate_text(n, 10)}" for n in range(100))
    near_duplicate = next(
        candidate
        for candidate in candidates
        if (
            compute_reference_simhash(candidate) ^ compute_reference_simhash(text)
        ).bit_count()
        == 2
    )
    rows = [
        (None, text),
        (7, text),
        (3, near_duplicate),
        (7, other_text),
        (7, other_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (9, None), (8, ""), (5, "alone")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[2],
        (5, "alone"),
        rows[3],
        (8, ""),
    ]


def test_accepts_empty_input_and_rejects_unsupported_distance(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="from 0 to 2"):
        find_near_duplicates(documents(spark, []), max_distance=3)


def test_near_duplicates_query_matches_brute_force(spark):
    folder = data_folder("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    ids = [doc.doc_id for doc in docs]
    fingerprints = [compute_reference_simhash(doc.text) for doc in docs]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        compute_reference_components(ids, fingerprints, 2),
    )
    actual_df = queries.near_duplicates(spark, folder).drop("component_size")
    assert sorted_rows(actual_df) == sorted_rows(expected)
