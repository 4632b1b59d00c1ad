"""An exact similarity join for strings within edit distance two that avoids a cross join.

Strings are joined on blocking keys that every matching pair is guaranteed to share, and the
distance is computed only for those candidates. Two strings within two edits become equal after
deleting at most two characters from each, so the deletion variants serve as keys. They are highly
selective even for names that share most of their words, but their number grows quadratically with
length. Long strings therefore use segment keys, based on the pigeonhole principle: two edits leave
one of three segments intact and shift it by at most two positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    substr,
    xxhash64,
)

from pricelake.operators.joins import lookup, size_aware_lookup
from pricelake.session import num_shuffle_partitions
from pricelake.sources.scratch import materialize

MAX_EDITS = 2

_LONG_TEXT_THRESHOLD = 96
_NUM_SEGMENTS = MAX_EDITS + 1


def find_fuzzy_matches(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Match two one-column tables within ``MAX_EDITS``, returning (wanted, known, distance)."""
    queries = _assign_text_ids(queries)
    references = _assign_text_ids(references)
    length = col("length")
    match_lengths = explode(sequence(length - MAX_EDITS, length + MAX_EDITS)).alias(
        "length"
    )
    references = size_aware_lookup(
        references, queries.select(match_lengths).distinct(), "length", "left_semi"
    )
    query_keys = _deletion_keys(
        queries.filter(length < _LONG_TEXT_THRESHOLD)
    ).unionByName(
        _segment_keys(queries.filter(length >= _LONG_TEXT_THRESHOLD), slack=0)
    )
    reference_keys = _deletion_keys(
        references.filter(length < _LONG_TEXT_THRESHOLD + MAX_EDITS)
    ).unionByName(
        _segment_keys(
            references.filter(length >= _LONG_TEXT_THRESHOLD - MAX_EDITS),
            slack=MAX_EDITS,
        )
    )
    key_matches = size_aware_lookup(
        reference_keys.toDF("known_id", "key"),
        query_keys.toDF("wanted_id", "key"),
        "key",
        "inner",
    )
    candidates = key_matches.select("wanted_id", "known_id").distinct()
    for side, texts in {"wanted": queries, "known": references}.items():
        text_lookup = texts.select("id", "text").toDF(f"{side}_id", side)
        candidates = lookup(candidates, text_lookup, f"{side}_id", "inner")
    distance = levenshtein("wanted", "known", MAX_EDITS).alias("distance")
    return candidates.select("wanted", "known", distance).filter(col("distance") >= 0)


def _assign_text_ids(texts: DataFrame) -> DataFrame:
    """Materialize distinct strings with an ``id`` that blocking keys carry instead of the text."""
    new_cols = {"id": monotonically_increasing_id(), "length": F.length("text")}
    return materialize(texts.toDF("text").distinct().withColumns(new_cols))


def _deletion_keys(texts: DataFrame) -> DataFrame:
    """Hash every variant with up to two characters deleted. Deleting past the end is a no-op."""

    def delete_char(text_col: str, position_col: str) -> Column:
        return overlay(text_col, lit(""), col(position_col), lit(1))

    # Repartition even small inputs, since each string explodes into hundreds of keys.
    return (
        texts.repartition(num_shuffle_partitions(texts.sparkSession), "id")
        .withColumn("first", explode(sequence(lit(1), F.length("text") + 1)))
        .withColumn("shorter", delete_char("text", "first"))
        .withColumn("second", explode(sequence("first", F.length("shorter") + 1)))
        .select("id", xxhash64(delete_char("shorter", "second")).alias("key"))
    )


def _segment_keys(texts: DataFrame, slack: int) -> DataFrame:
    """Hash the three segments of each string, varying length and offset by up to ``slack``."""
    deltas = sequence(lit(-slack), lit(slack))
    length = F.length("text") + col("growth")
    segment_len = floor(length / _NUM_SEGMENTS).cast("int")
    start = col("part") * segment_len + col("offset") + 1
    return (
        texts.withColumn("growth", explode(deltas))
        .withColumn("offset", explode(deltas))
        .withColumn("part", explode(sequence(lit(0), lit(_NUM_SEGMENTS - 1))))
        .filter(start >= 1)
        .select(
            "id",
            xxhash64(length, "part", substr("text", start, segment_len)).alias("key"),
        )
    )
