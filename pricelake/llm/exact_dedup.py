"""Exact deduplication by progressive refinement.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. A
first pass computes each text's length and prefix hash. Documents with a unique length are ruled
out, then those with a unique length and prefix. Only the remaining candidates are hashed in full.
That SHA-256 determines equality; a matching prefix alone never does.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from pricelake.llm.corpus import text_or_empty, nest_document
from pricelake.llm.groups import materialize_with_row_ids, with_group_totals
from pricelake.llm.sieve import BitmapFilter, origin

PREFIX_CHARACTERS = 256

# Match only whitespace runs that are not already a single space, which avoids most replacements.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# DuckDB reference query for tests.
DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY tidy ORDER BY doc_id) = 1 AS kept,
       sha256(tidy) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS tidy
      FROM documents)
WINDOW copies AS (PARTITION BY tidy)
"""


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the whitespace-normalised text. Null is treated as empty."""
    return sha2(_normalise_whitespace(coalesce(text, lit(""))), 256)


def find_exact_duplicates(
    docs: DataFrame,
    prefix_characters: int = PREFIX_CHARACTERS,
    report_digests: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, and ``kept``.

    Exactly one row per group is kept, even among identical rows: the one with the smallest id,
    nulls last. Null and empty texts form one group. ``report_digests`` adds ``text_sha256`` for
    every document, at the cost of also hashing non-candidates. No text is shuffled.
    """
    digest = text_digest(col("doc.text"))
    digest_cols = {"text_sha256": digest} if report_digests else {}
    flagged = (
        _build_candidate_filter(docs, prefix_characters)
        .mark(docs)
        .withColumns(digest_cols)
    )
    hashed = materialize_with_row_ids(
        flagged.select(
            "doc.doc_id",
            when(col("caught"), unhex(digest)).alias("digest"),
            *digest_cols,
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row")
    candidates = with_group_totals(
        hashed.filter(isnotnull("digest")),
        ["digest"],
        F.min(sort_key).alias("keeper"),
        count("*").alias("group_size"),
    )
    unique_docs = hashed.filter(isnull("digest")).withColumns(
        {"keeper": sort_key, "group_size": lit(1)}
    )
    return candidates.unionByName(unique_docs).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper.row") == col("row")).alias("kept"),
        *digest_cols,
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged.

    Only duplicate candidates are shuffled, and each task sends only one row per group.
    """
    unique_docs, candidates = _build_candidate_filter(docs, prefix_characters).split(
        docs
    )
    sort_key = struct(isnull("doc_id"), "doc_id", xxhash64(struct("*").cast("string")))
    deduplicated = (
        nest_document(
            candidates, text_digest(col("text")).alias("digest"), sort_key.alias("rank")
        )
        .groupBy("digest")
        .agg(min_by("doc", "rank").alias("doc"))
    )
    return unique_docs.union(deduplicated.select("doc.*"))


def _normalise_whitespace(text: Column) -> Column:
    return regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def _build_candidate_filter(docs: DataFrame, prefix_characters: int) -> BitmapFilter:
    """Build a filter for documents that share both length and prefix hash with another document."""
    signatures = materialize_with_row_ids(
        docs.select(
            "doc_id", origin(docs), _normalise_whitespace(text_or_empty()).alias("text")
        ).select(
            "doc_id",
            "origin",
            octet_length("text").alias("length"),
            xxhash64(substring("text", 1, prefix_characters)).alias("prefix"),
        )
    )
    return BitmapFilter(
        _keep_duplicate_keys(
            _keep_duplicate_keys(signatures, "length"), "length", "prefix"
        )
    )


def _keep_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    with_counts = with_group_totals(df, keys, count("*").alias("members"))
    return with_counts.filter(col("members") > 1).drop("members")
