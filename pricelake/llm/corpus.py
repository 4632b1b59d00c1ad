"""Document column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_id() -> Column:
    """Cast ``doc_id`` to long, regardless of the source integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the decimal id's CRC-32 mod ``num_folds`` is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / 2.0**53


def nest_document(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``columns`` to avoid column name collisions."""
    return docs.select(struct("*").alias("doc"), *columns)
