"""Test multi-index hashing against a brute-force Hamming distance search."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pricelake.llm import queries
from pricelake.llm.hamming_search import MultiIndex, find_nearest_codes, binary_quantise
from tests.comparison import data_folder
from tests.llm.samples import sorted_rows, with_clashing_columns


def brute_force(query_rows, rows, k):
    def to_int(code):
        return int.from_bytes(code, "little")

    valid_rows = {row for row in rows if None not in row}
    for query_id, code in {row for row in query_rows if None not in row}:
        ranked = sorted(
            ((to_int(code) ^ to_int(other)).bit_count(), row_id)
            for row_id, other in valid_rows
        )
        yield from (
            (query_id, rank, row_id, distance)
            for rank, (distance, row_id) in enumerate(ranked[:k], 1)
        )


def make_codes_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "id long, code binary"))


@pytest.mark.parametrize("width", [1, 8, 17])
def test_neighbours_are_exact_with_ties_and_duplicates(spark, width):
    rng = random.Random(width)
    hot_code = rng.randbytes(width)
    rows = [(n, hot_code if n % 3 == 0 else rng.randbytes(width)) for n in range(900)]
    rows += [
        rows[1],
        (None, hot_code),
        (900, None),
        (901, b""),
        (902, hot_code[:1]),
        (902, hot_code),
    ]
    query_rows = rows[::25] + rows[-6:]
    actual = find_nearest_codes(
        make_codes_df(spark, query_rows), make_codes_df(spark, rows), 7, shard_rows=200
    )
    assert sorted_rows(actual) == sorted_rows(brute_force(query_rows, rows, 7))


@pytest.mark.parametrize("asking, rows", [(2, 3), (0, 3), (2, 0)])
def test_handles_fewer_than_k_rows(spark, asking, rows):
    asking, rows = (
        [(n, bytes([255 * (n % 2)] * 4)) for n in range(count)]
        for count in (asking, rows)
    )
    actual = find_nearest_codes(
        make_codes_df(spark, asking), make_codes_df(spark, rows), k=5
    )
    assert sorted_rows(actual) == sorted_rows(brute_force(asking, rows, 5))


def test_search_stops_once_radius_covers_kth_distance(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 2**64, (5000, 1), np.uint64)
    codes[1] = codes[0] ^ 0b111
    index = MultiIndex(codes, segments=4, k=2)
    probe_sizes = []
    probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: probe_sizes.append(len(args[2])) or probe(*args)
    )
    assert [array.tolist() for array in index.search(codes[:1])] == [
        [0, 0],
        [0, 1],
        [0, 3],
    ]
    assert probe_sizes == [1, 1, 1, 1]


def test_neighbour_from_earlier_round_bounds_search_radius(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 2**64, (5000, 1), np.uint64)
    codes[1:3] = codes[0] ^ np.array([[0b011], [0b110]], np.uint64)
    index = MultiIndex(codes, segments=4, k=10)
    probe_sizes = []
    probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: probe_sizes.append(len(args[2])) or probe(*args)
    )
    actual = index.search(codes[:1], reach=2, winning_rows=2)
    assert [array.tolist() for array in actual] == [[0, 0], [0, 1], [0, 2]]
    assert probe_sizes == [1, 1, 1]


def test_tie_breaking_is_exact_across_rounds_of_small_shards(spark):
    rng = random.Random(0)
    rows = [(n - 20, bytes([rng.randrange(16)])) for n in range(40)]
    actual = find_nearest_codes(
        make_codes_df(spark, rows), make_codes_df(spark, rows), 5, shard_rows=3
    )
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, rows, 5))


def test_binary_quantise_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -3.0, 5.0], [], None]
    df = spark.createDataFrame(zip(vectors), "vector array<float>")
    actual = [row[0] for row in df.select(binary_quantise(col("vector"))).collect()]
    assert actual == [bytes([0b10000110, 0b10000000]), None, None]


def test_query_has_full_recall(spark):
    data_dir = data_folder("sf0.1")
    records = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    rows = [
        (record["vec_id"], np.packbits(np.array(record["embedding"]) > 0).tobytes())
        for record in records
    ]
    expected = brute_force([row for row in rows if row[0] % 20 == 0], rows, 10)
    assert sorted_rows(queries.nearest_embeddings(spark, data_dir)) == sorted_rows(
        expected
    )
