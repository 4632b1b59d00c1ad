"""Test the quality classifier: held-out accuracy, the effect of co-training and edge cases."""

import numpy as np
import pytest

from pricelake.llm import queries
from pricelake.llm.quality import co_train, build_document_views, score_quality
from pricelake.sources.scratch import materialize
from tests.comparison import data_folder
from tests.llm.samples import (
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def make_document_views(spark, docs, pages=(), labels=()):
    return build_document_views(
        with_clashing_columns(documents(spark, docs)),
        with_clashing_columns(
            spark.createDataFrame(pages, "doc_id long, url string, html string")
        ),
        with_clashing_columns(
            spark.createDataFrame(labels, "doc_id long, quality int")
        ),
    )


def test_text_view_learns_unseen_spam_from_metadata_pseudo_labels(spark):
    good = [0.0, 0.0]
    known_spam = [5.0, 0.0]
    unseen_spam = [2.0, 5.0]
    conflicting = [0.0, -5.0]
    rows = [(good, [0.0], 1)] * 100 + [(known_spam, [5.0], 0)] * 100
    rows += [(good, [0.0], None)] * 200 + [
        (unseen_spam, [5.0], None),
        (conflicting, [5.0], None),
    ] * 200
    schema = "doc_id long, text array<float>, metadata array<float>, label int"
    views = materialize(
        spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    )
    baseline = co_train(views, exchanges=0)
    co_trained = co_train(views, exchanges=2, pseudo_labels_per_exchange=100)
    assert (
        baseline.views["text"](np.array(unseen_spam))
        > 0
        > co_trained.views["text"](np.array(unseen_spam))
    )
    assert (co_trained.views["text"](np.array([good, conflicting])) > 0).all()
    assert co_trained.views["metadata"](np.array([5.0])) < -3
    assert all(0 < count <= 200 for count in co_trained.pseudo_labels.values())


def test_edge_case_rows_get_valid_probabilities(spark):
    texts = [
        (n, generate_text(n, 50) if n % 3 else "$$$ BUY!! " * n) for n in range(1, 40)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(1, 31)] + [
        (1, 0),
        (2, 1),
        (31, None),
        (None, 0),
    ]
    pages = [(2, "https://a.example/2", "<title>T</title>")] * 2 + [
        (3, None, None),
        (None, "", ""),
    ]
    rows = texts + edge_case_rows()
    views = make_document_views(spark, rows, pages, labels)
    assert views.filter("label IS NOT NULL").count() == 29
    scored = score_quality(views, co_train(views, exchanges=1)).collect()
    assert sorted_rows(row[:1] for row in scored) == sorted_rows(
        row[:1] for row in rows
    )
    assert all(0 <= score <= 1 for row in scored for score in row[1:4])
    assert all(
        row.keep == (row.doc_id % 3 > 0) for row in scored if row.doc_id in range(40)
    )


@pytest.mark.parametrize("labels, least", [([], 0.5), ([(1, 1)], 0.6)])
def test_keeps_all_documents_when_there_are_no_negative_labels(spark, labels, least):
    views = make_document_views(spark, [(1, "some words"), (2, None)], labels=labels)
    scored = score_quality(views, co_train(views, exchanges=1)).collect()
    assert [(row.keep, row.score >= least) for row in scored] == [(True, True)] * 2


def test_empty_input_returns_no_scores(spark):
    views = make_document_views(spark, [])
    assert score_quality(views, co_train(views)).collect() == []


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = data_folder("sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    accuracy, brier_score = held_out_df.selectExpr(
        "avg(int(int(keep) = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert accuracy > 0.95 and brier_score < 0.04
