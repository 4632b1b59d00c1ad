"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "Two  Words",
    " leading and trailing \n",
    "ÉCOLE İstanbul ΣΑΣ straße é \U0001f600 中文",
    "no\xa0break\N{EM SPACE}em\u3000wide\x85next\x1cfile\x00nul",
    "12345 !!! ...",
]

# Column names that the operators use internally.
CLASHING_NAMES = """
    doc row salt word bit bits caught length prefix digest rank identity fingerprint key lot size
    epoch shard block label page item load offset sequence_id guess score spans odd.name
""".split()

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ea", "ly", "sh"],
    "de": ["sch", "ung", "keit", "ß", "ei", "tz", "ü"],
    "ru": ["ов", "ни", "ст", "ая", "ще", "ко", "ы"],
}


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate random words, each made of one to three syllables of ``language``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(full_rows, num_partitions), DOCUMENT_SCHEMA
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with internal names; operators must neither read nor drop them."""
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 60_000)], first_id))
    return [*rows, rows[5], (None, "a text that has no id")]


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of an iterable or DataFrame as tuples, sorted with a null-safe key."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
