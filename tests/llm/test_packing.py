"""Test that packing preserves all tokens, leaves no gaps and uses a near-minimal sequence count."""

import random
import weakref
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricelake.llm import queries
from pricelake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack,
)
from pricelake.llm.tokenization import broadcast_encoder, resolve_tokenizer_path
from tests.comparison import data_folder
from tests.llm.samples import (
    documents,
    sorted_rows,
    edge_case_rows,
    with_clashing_columns,
)
from tests.llm.test_tokenization import whole_text_encoder


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*whole_text_encoder(queries.PACKING_TOKENIZER)(text or ""), 0]
        ends = list(range(len(token_ids), 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def checked_loads(rows, capacity):
    loads = defaultdict(int)
    for row in sorted(rows, key=lambda piece: (piece.offset, piece.length or 0)):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length or 0
    assert max(loads.values()) <= capacity
    return sorted(loads.values())


def test_best_fit_bin_loads_match_linear_search():
    lengths = random.Random(1).choices(range(101), k=500)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 100), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths), 100)
    assert sorted(filter(None, np.bincount(bin_ids, lengths))) == sorted(loads)


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="between 0 and 10"):
        best_fit_decreasing(np.array([3, 11]), 10)


def test_edge_case_rows_round_trip(spark):
    rows = [
        *edge_case_rows(),
        (1, "a" + " a" * 62),
        (2, "a" + " a" * 63),
        (3, "a" + " a" * 126),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    packed = pack(
        tokenize_and_split(docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 64),
        64,
    )
    pieces = packed.collect()
    checked_loads(pieces, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    actual = [
        (
            *row[:4],
            bytes(
                sequences[row.sequence_id][
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in pieces
    ]
    assert sorted_rows(actual) == sorted_rows(expected_pieces(rows, 64))


def test_underfull_bins_merge_across_multiple_levels(spark):
    items = spark.range(0, 24, 1, 24).selectExpr(
        "id", "4 AS length", "'mine' AS load", "1 offset"
    )
    packed = pack(items, capacity=100, window_items=4, shuffle=False).collect()
    assert checked_loads(packed, 100) == [96]
    assert sorted((row.id, row.load) for row in packed) == [
        (n, "mine") for n in range(24)
    ]


def test_tree_merge_terminates_when_bins_cannot_merge(spark):
    items = spark.range(0, 40, 1, 4).selectExpr(
        "CASE WHEN id > 1 THEN 60 WHEN id = 1 THEN 45 END"
    )
    packed = pack(items.toDF("length"), capacity=100, window_items=4).collect()
    assert len(packed) == 40 and checked_loads(packed, 100) == [45] + [60] * 38


def test_empty_input_returns_no_pieces(spark):
    pieces = tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    assert pack(pieces).collect() == []


def test_query_packs_all_documents_near_optimally(spark):
    data_dir = data_folder("sf0.001")
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    pieces = expected_pieces(zip(docs["doc_id"], docs["text"]), 2048)
    packed = queries.packed_pieces(spark, data_dir).collect()
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert sorted_rows(row[:5] for row in packed) == sorted_rows(expected)
    loads = checked_loads(packed, 2048)
    assert len(loads) < sum(loads) / 2048 + 2


def test_released_encoder_is_freed_and_rebuilt(spark):
    encoder = broadcast_encoder(
        spark, resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    original_ref = weakref.ref(encoder.get())
    assert encoder.get() is original_ref()
    encoder.release()
    assert original_ref() is None
    assert encoder.get() is not None
