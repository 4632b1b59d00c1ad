"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first four return rows of ``docs`` with all columns unchanged, regardless of their names. Every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from pricelake.llm.exact_dedup import drop_exact_duplicates
from pricelake.llm.language_id import filter_by_language_score, train_language_model
from pricelake.llm.mixing import Mixture
from pricelake.llm.packing import pack_documents
from pricelake.llm.queries import PACKING_TOKENIZER, training_mixture_config
from pricelake.llm.simhash import drop_near_duplicates
from pricelake.llm.tokenization import resolve_tokenizer_path
from pricelake.sources.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores low in every trained language.

    The model is trained on rows with a ``lang`` label; unlabeled rows are scored the same way.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per SimHash cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times according to the mixture config, into shuffled shards."""
    return Mixture(docs, training_mixture_config()).rows().select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, including repeats, with its token ``ids`` and position.

    Mixing has already shuffled the documents, so they are packed in their existing partitions.
    """
    chunks = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, writing each result to the checkpoint directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
