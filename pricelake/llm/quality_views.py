"""Feature vectors for the quality classifier's text and metadata views."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    isnotnull,
    length,
    lit,
    log1p,
    lower,
    nvl,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from pricelake.functions.control import let
from pricelake.llm.batches import (
    to_byte_buffer,
    hash_words,
    map_texts,
    lengths_to_offsets,
    segment_sums,
    split_words,
)
from pricelake.llm.corpus import text_or_empty

_WORD_BUCKETS = 64
_CATEGORY_BUCKETS = 32
# Scale up ratio features so that regularisation penalises them less than hashed features.
_SHARE_SCALE = 10.0

_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    b".,;:'\"?-()",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(0x80, 0x100)),
]


def text_view() -> Column:
    """Return character-class, repetition, length and hashed-word features of the full ``text``."""
    return map_texts(text_or_empty(), _extract_text_features, "array<float>")


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract one compact ``page`` struct per ``doc_id`` from ``url`` and ``html``.

    Features cover the URL, title and markup, but not the body text. Multiple pages for a document
    are deduplicated by keeping the minimum struct.
    """
    url = coalesce("url", lit(""))
    html = coalesce("html", lit(""))
    parsed = pages.filter(isnotnull("doc_id")).select(
        "doc_id",
        url.alias("url"),
        lower(regexp_extract(url, r"//([^/?#:]*+)", 1)).alias("host"),
        regexp_extract(html, r"(?i)<title[^<>]*+>([^<]*+)", 1).alias("title"),
        octet_length(html).alias("bytes"),
        regexp_count(html, lit(r"<[aA]\s")).alias("links"),
        regexp_count(html, lit(r"<[pP][\s>]")).alias("paragraphs"),
    )

    def title_char_ratio(pattern: str) -> Column:
        return (
            _SHARE_SCALE * regexp_count("title", lit(pattern)) / (length("title") + 1)
        )

    title_words = split(lower("title"), r"\s+")
    features = [
        lit(1),
        F.col("url").startswith("https"),
        F.col("url").contains("?"),
        F.col("host").contains("-"),
        log1p(regexp_count("url", lit("/"))),
        title_char_ratio(r"\p{Lu}"),
        title_char_ratio(r"[^\p{L}\p{N}\s.,]"),
        _SHARE_SCALE * (1 - size(array_distinct(title_words)) / size(title_words)),
        log1p("bytes"),
        log1p("links"),
        log1p("paragraphs"),
    ]
    page = struct(
        substring_index("host", ".", -3).alias("site"),
        substring_index("host", ".", -1).alias("zone"),
        struct(*(feature.cast("float") for feature in features)).alias("measures"),
    )
    return parsed.groupBy("doc_id").agg(F.min(page).alias("page"))


def metadata_view(df: DataFrame) -> Column:
    """Encode ``source``, ``lang``, ``n_chars`` and ``page`` as a vector, with nulls as zero."""
    page_features = [
        F.col("page.measures")[name] for name in df.select("page.measures.*").columns
    ]
    numeric_features = array(
        *(nvl(col, lit(0.0)) for col in [log1p("n_chars"), *page_features])
    )
    category_buckets = [
        when(isnotnull(name), pmod(F.hash(lit(name), name), lit(_CATEGORY_BUCKETS)))
        for name in ("source", "lang", "page.site", "page.zone")
    ]

    def multi_hot_encode(buckets: Column) -> Column:
        all_buckets = sequence(lit(0), lit(_CATEGORY_BUCKETS - 1))
        return transform(
            all_buckets, lambda bucket: array_contains(buckets, bucket).cast("double")
        )

    hashed_features = let(array_compact(array(*category_buckets)), multi_hot_encode)
    return concat(numeric_features, hashed_features).cast("array<float>")


def _extract_text_features(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    raw_bytes = data.tobytes()
    ratios = []
    for byte_class in _BYTE_CLASSES:
        mask = raw_bytes.translate(bytes(byte in byte_class for byte in range(256)))
        ratios.append(
            segment_sums(np.frombuffer(mask, np.uint8), offsets, np.int32) / n_bytes
        )

    words, word_counts = split_words(texts)
    hashes, word_idx = hash_words(words)
    doc_idx = np.repeat(np.arange(len(texts)), word_counts)
    n_words = np.maximum(word_counts, 1)
    is_repeat = (np.diff(word_idx, prepend=-1) == 0) & (
        np.diff(doc_idx, prepend=-1) == 0
    )
    is_distinct = np.diff(np.sort(doc_idx << 32 | word_idx), prepend=-1) > 0
    ratios += [
        segment_sums(mask, lengths_to_offsets(word_counts)) / n_words
        for mask in (is_repeat, is_distinct)
    ]
    flat_idx = (
        doc_idx * _WORD_BUCKETS + (hashes % _WORD_BUCKETS).astype(np.int64)[word_idx]
    )
    bag_of_words = np.bincount(flat_idx, minlength=len(texts) * _WORD_BUCKETS).reshape(
        len(texts), -1
    )

    log_lengths = [np.log10(n_words), np.log(n_bytes / n_words)]
    features = np.column_stack(
        [
            *_SHARE_SCALE * np.array(ratios),
            *log_lengths,
            bag_of_words / n_words[:, None],
        ]
    )
    row_offsets = np.arange(len(texts) + 1, dtype=np.int32) * features.shape[1]
    return pa.ListArray.from_arrays(row_offsets, features.astype(np.float32).ravel())
