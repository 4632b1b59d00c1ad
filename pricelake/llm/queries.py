"""Entry points that take ``(spark, data_dir)`` and run each operator with production parameters.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
)

from pricelake.llm.corpus import in_fold
from pricelake.llm.exact_dedup import find_exact_duplicates
from pricelake.llm.hamming_search import find_nearest_codes, binary_quantise
from pricelake.llm.language_id import identify_languages, train_language_model
from pricelake.llm.mixing import Mixture, MixtureConfig, cycling_weights
from pricelake.llm.ngram_model import train_and_score
from pricelake.llm.packing import SEQUENCE_TOKENS, tokenize_and_split, pack
from pricelake.llm.quality import co_train, build_document_views, score_quality
from pricelake.llm.secret_scan import scan_secrets
from pricelake.llm.simhash import find_near_duplicates
from pricelake.llm.tokenization import count_tokens, resolve_tokenizer_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"

_PATTERN_KINDS = ("assign", "access", "hex")


def training_mixture_config() -> MixtureConfig:
    """Configure source weights cycling 3, 1, 2, a 150% word budget and at most two epochs each."""
    return MixtureConfig(cycling_weights(3, 1, 2), budget=1.5, max_epochs=2)


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    docs = _read(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    model, scores = train_and_score(docs, learn_from=~is_held_out)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.settings.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the labels.

    Pages are joined to documents on the id at the end of the URL path.
    """
    is_held_out = in_fold(0, 5)
    page_doc_id = regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:\.html?|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    views = build_document_views(
        _read(spark, data_dir, "documents"),
        _read(spark, data_dir, "pages").select(
            page_doc_id.alias("doc_id"), "url", "html"
        ),
        _read(spark, data_dir, "labels").filter(~is_held_out),
    )
    return score_quality(views, co_train(views)).withColumn("held_out", is_held_out)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents longer than a training sequence."""
    counts = count_tokens(
        _read(spark, data_dir, "documents"), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as text, with counts and a digest of pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return scan_secrets(_read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*_PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by Hamming distance on sign bits."""
    embeddings = _read(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", binary_quantise(col("embedding"))).toDF(
        "id", "code"
    )
    return find_nearest_codes(codes.filter(col("id") % 20 == 0), codes, k=10)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_exact_duplicates(
        _read(spark, data_dir, "documents"), report_digests=True
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = tokenize_and_split(
        _read(spark, data_dir, "documents"), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = _read(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(_read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and output shards in the training mixture."""
    return Mixture(
        _read(spark, data_dir, "documents"), training_mixture_config()
    ).report()


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
