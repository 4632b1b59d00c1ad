"""Test the duplicate candidate filter with one broadcast bitmap and multiple stored bitmaps."""

import pytest
from pyspark.sql.functions import col

from pricelake.llm import sieve
from pricelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from pricelake.llm.sieve import BitmapFilter, origin
from pricelake.llm.simhash import drop_near_duplicates
from tests.llm.samples import sorted_rows


def round_trip_parquet(df, output_dir, num_files):
    df.repartition(num_files).write.parquet(str(output_dir / "documents"))
    return df.sparkSession.read.parquet(str(output_dir / "documents"))


def get_matched_ids(docs, is_member):
    members = docs.select("doc_id", origin(docs)).filter(is_member)
    return {row.doc_id for row in BitmapFilter(members).split(docs)[1].collect()}


def test_multiple_bitmaps_reduce_false_positives_from_saturation(
    spark, tmp_path, monkeypatch
):
    docs = round_trip_parquet(spark.range(8000).toDF("doc_id"), tmp_path, 40)
    members = set(range(0, 8000, 2))
    is_member = col("doc_id") % 2 == 0
    monkeypatch.setattr(sieve, "_BITMAP_WORDS", 32)
    single_bitmap_ids = get_matched_ids(docs, is_member)
    monkeypatch.setattr(sieve, "MEMBERS_PER_BITMAP", 128)
    multi_bitmap_ids = get_matched_ids(docs, is_member)
    assert members <= single_bitmap_ids and members <= multi_bitmap_ids
    assert len(single_bitmap_ids - members) > 3000
    assert len(multi_bitmap_ids - members) < 1000


def test_finds_duplicates_across_files_and_bitmaps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sieve, "MEMBERS_PER_BITMAP", 8)
    texts = [
        " ".join(f"word{n}x{position}" for position in range(30)) for n in range(40)
    ]
    unique_rows = [
        *((n, text, "a", "b") for n, text in enumerate(texts)),
        (40, None, None, None),
    ]
    duplicates = [(100 + n, texts[n % 5], "c", "d") for n in range(30)]
    edge_cases = [
        unique_rows[7],
        unique_rows[7],
        (None, texts[9], "e", "f"),
        (41, "", "g", "h"),
    ]
    schema = "doc_id long, text string, origin string, _metadata string"
    docs = round_trip_parquet(
        spark.createDataFrame(unique_rows + duplicates + edge_cases, schema),
        tmp_path,
        8,
    )
    assert docs.select(origin(docs)).distinct().count() == 8
    assert sorted_rows(drop_exact_duplicates(docs)) == sorted_rows(unique_rows)
    assert sorted_rows(drop_near_duplicates(docs)) == sorted_rows(unique_rows)
    retained_ids_df = find_exact_duplicates(docs).filter("kept").select("doc_id")
    assert sorted_rows(retained_ids_df) == sorted_rows(row[:1] for row in unique_rows)


def test_no_false_negatives_without_file_metadata(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sieve, "MEMBERS_PER_BITMAP", 2)
    range_df = spark.range(20).toDF("doc_id")
    parquet_df = round_trip_parquet(range_df, tmp_path, 2)
    for docs in (
        range_df,
        parquet_df.union(parquet_df),
        parquet_df.mapInArrow(lambda batches: batches, parquet_df.schema),
    ):
        assert get_matched_ids(docs, col("doc_id") < 6) == set(range(6))
