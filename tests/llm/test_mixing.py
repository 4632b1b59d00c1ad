"""Test mixture targets against iterative redistribution, and the splitting tree's distribution."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id

from pricelake.llm import mixing, queries
from pricelake.llm.mixing import Mixture, MixtureConfig, named_weights
from pricelake.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.comparison import data_folder, get_physical_plan
from tests.llm.samples import (
    documents,
    sorted_rows,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)


def redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = dict(zip(names, [3, 1, 2] * len(names)))
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name for name, weight in weights.items() if scale * weight > 2 * sizes[name]
        ]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(report, docs, tolerance):
    source_by_id = {doc.doc_id: doc.source for doc in docs}
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    targets = redistributed_targets(sizes)
    word_counts = [(doc.doc_id, len(split_words(doc.text))) for doc in docs]
    assert sorted_rows(row[:2] for row in report) == sorted_rows(word_counts)
    for row in report:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, abs=tolerance)


def test_samples_follow_hypergeometric_distribution(spark):
    sizes = (lit(size).cast("long") for size in (20, 7, 15))
    counts = dict(
        spark.range(20_000)
        .groupBy(sample_hypergeometric(*sizes, col("id")))
        .count()
        .collect()
    )
    expected_pmf = {
        k: math.comb(7, k) * math.comb(13, 15 - k) / math.comb(20, 15)
        for k in range(2, 8)
    }
    assert {k: n / 20_000 for k, n in counts.items()} == pytest.approx(
        expected_pmf, abs=0.012
    )

    sizes = (lit(size).cast("long") for size in (10**6, 10**5, 5 * 10**5))
    samples_df = spark.range(300).select(
        sample_hypergeometric(*sizes, col("id")).alias("k")
    )
    mean, stddev = samples_df.agg(avg("k"), F.stddev("k")).first()
    assert mean == pytest.approx(50_000, abs=30) and stddev == pytest.approx(
        150, rel=0.15
    )


@pytest.mark.parametrize("shards", [1, 75])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = {"hot": 5000, "medium": 2500, "single": 1, "none": 0}
    quotas_df = spark.createDataFrame(quotas.items(), "key string, blocks long")
    block_ids = defaultdict(list)
    shard_sizes = Counter()
    for shard, key, start, num_blocks in split_quotas(
        quotas_df, shards, seed=1
    ).collect():
        block_ids[key] += range(start, start + num_blocks)
        shard_sizes[shard] += num_blocks
        assert key == "single" or num_blocks == pytest.approx(
            quotas[key] / shards, abs=20
        )
    assert all(
        sorted(block_ids[key]) == list(range(quota)) for key, quota in quotas.items()
    )
    assert (
        len(shard_sizes) == shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_skewed_source_meets_target_across_many_pages(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(mixing, "_CELL_DOCUMENTS", 30)
    monkeypatch.setattr(mixing, "_PAGE_CELLS", 4)
    rng = random.Random(0)
    sources = rng.choices(["hot", "Z", "a", "é", None], [10, 1, 4, 5, 3], k=2000)
    rows = [
        (n, "w " * rng.randint(0, 30), None, source) for n, source in enumerate(sources)
    ]
    docs = documents(spark, [*rows, (-1, None, None, "wordless")])
    report = Mixture(docs, queries.training_mixture_config()).report().collect()
    assert_meets_targets(report, docs.collect(), tolerance=5)


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [(*row, None, "odd") for row in edge_case_rows()]
    rows += [(n, "w " * 500, None, None if n % 2 else "unwanted") for n in range(200)]
    config = MixtureConfig(named_weights({"odd": 1, None: 1}), budget=0.8, min_shards=3)
    docs = with_clashing_columns(documents(spark, rows))
    mixture = Mixture(docs, config)
    mixed = mixture.rows().withColumn("partition", spark_partition_id()).collect()
    remixed_df = Mixture(
        with_clashing_columns(documents(spark, rows[::-1], 5)), config
    ).rows()
    assert [row[:3] for row in mixed] == [tuple(row) for row in remixed_df.collect()]

    assert {tuple(row.doc) for row in mixed} <= set(sorted_rows(docs))
    assert {row.doc.source for row in mixed} == {"odd", None}
    assert {(row.shard, row.partition) for row in mixed} == {(0, 0), (1, 1), (2, 2)}
    reported = [
        (row.doc_id, shard)
        for row in mixture.report().collect()
        for shard in row.shards
    ]
    assert sorted_rows(reported) == sorted_rows(
        (row.doc.doc_id, row.shard) for row in mixed
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        Mixture(documents(spark, []), queries.training_mixture_config())
        .report()
        .collect()
        == []
    )


def test_query_meets_targets_without_python_udfs(spark):
    data_dir = data_folder("sf0.01")
    report = queries.source_mixture(spark, data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    assert_meets_targets(report.collect(), docs, tolerance=60)
    assert not re.search("Python|Arrow|RDD", get_physical_plan(report))
