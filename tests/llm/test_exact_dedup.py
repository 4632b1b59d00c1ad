"""Test exact deduplication against Python and SQL reference implementations."""

import hashlib
import re
from collections import defaultdict

import duckdb

from pricelake.llm import exact_dedup, queries, sieve
from pricelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_same_rows, data_folder
from tests.llm.samples import (
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LONG_TEXT = generate_text(1, 500)
ROWS = [
    *edge_case_rows(),
    (1, LONG_TEXT + " x"),
    (2, LONG_TEXT + " y"),
    (3, LONG_TEXT.replace(" ", " \t\n") + "\rx"),
    (4, LONG_TEXT + " x "),
    (5, LONG_TEXT.upper() + " X"),
    (None, "one"),
    *((100 + n, "the same notice") for n in range(40)),
]


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda id_: (id_ is None, id_ or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (id_, ids[0], len(ids), i == 0, digest) for i, id_ in enumerate(ids)
        )


def test_duplicate_groups_match_brute_force(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    assert sorted_rows(find_exact_duplicates(docs, report_digests=True)) == sorted_rows(
        brute_force(ROWS)
    )


def test_keeps_one_complete_row_per_group_when_bitmap_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_BITMAP_WORDS", 1)
    docs = with_clashing_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs)
    rows = sorted_rows(deduped_df)
    assert deduped_df.dtypes == docs.dtypes and set(rows) <= set(sorted_rows(docs))
    assert [row[:1] for row in rows] == sorted_rows(
        expected[:1] for expected in brute_force(ROWS) if expected[3]
    )


def test_candidate_filter_requires_matching_length_and_prefix(spark):
    docs = documents(spark, [(1, "abcX"), (2, "abcY"), (3, "xyzX"), (4, "abcXY")])
    unique_df, candidates_df = exact_dedup._build_candidate_filter(
        docs, prefix_characters=3
    ).split(docs)
    assert sorted_rows(candidates_df.select("doc_id")) == [(1,), (2,)]
    assert sorted_rows(unique_df.select("doc_id")) == [(3,), (4,)]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(exact_dedup.DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)
