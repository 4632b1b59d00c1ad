"""Test each corpus pipeline stage on the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from pricelake.sources.scratch import materialize
from tests.comparison import data_folder
from tests.llm.samples import (
    SYLLABLES,
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import checked_loads, expected_pieces


def stage_results(spark, docs):
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        results[name] = docs.collect()
    return results


def test_each_stage_produces_expected_rows(spark):
    clean_rows = [
        (n, generate_text(n, 3000, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    dirty_rows = [
        (100, "404 - ?!"),
        (101, clean_rows[0][1].replace(" ", "\n")),
        (102, clean_rows[3][1].upper()),
    ]
    docs = documents(
        spark, [*clean_rows, clean_rows[5], *dirty_rows, *edge_case_rows()]
    )
    results = stage_results(spark, with_clashing_columns(docs))
    id_counts = {
        name: Counter(row.doc_id for row in rows if row.doc_id in range(1000))
        for name, rows in results.items()
    }
    assert id_counts["language_id"] == Counter([*range(60), 5, 101, 102])
    assert id_counts["exact_dedup"] == Counter([*range(60), 102])
    assert id_counts["near_dedup"] == Counter(range(60))
    assert (
        id_counts["mix_sources"].keys() <= set(range(60))
        and max(id_counts["mix_sources"].values()) == 2
    )
    pieces = expected_pieces(
        [(row.doc_id, row.text) for row in results["mix_sources"]], 2048
    )
    assert sorted_rows(row[:5] for row in results["pack_sequences"]) == sorted_rows(
        pieces
    )
    checked_loads(results["pack_sequences"], 2048)


def test_empty_input_returns_no_rows_at_any_stage(spark):
    assert not any(stage_results(spark, documents(spark, [])).values())


def test_sample_corpus_has_high_packing_efficiency(spark):
    loads = checked_loads(
        corpus_pipeline.run(spark, data_folder("sf0.01")).collect(), 2048
    )
    assert sum(loads) > 0.98 * 2048 * len(loads)
