"""Test language identification: held-out accuracy, reference naive Bayes scores and edge cases."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from pricelake.llm import language_id, queries
from pricelake.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.comparison import data_folder
from tests.llm.samples import (
    SYLLABLES,
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    invalid_rows = [
        (90, None, "xx"),
        (91, "123", "yy"),
        (92, "words without a language"),
    ]
    return train_language_model(
        with_clashing_columns(documents(spark, rows + invalid_rows))
    )


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    def count_ngrams(text):
        padded = f" {text} "
        return Counter(
            padded[i : i + n] for n in (1, 2) for i in range(len(padded) - n + 1)
        )

    counts = {
        "aa": count_ngrams("abc ab") + count_ngrams("ab"),
        "bb": count_ngrams("bcd"),
    }
    vocabulary = counts["aa"] + counts["bb"]
    log_joint = {"aa": math.log(2 / 3), "bb": math.log(1 / 3)}
    for lang, lang_counts in counts.items():
        for ngram, count in count_ngrams("bc z").items():
            if ngram in vocabulary:
                likelihood = (lang_counts[ngram] + 0.1) / (
                    lang_counts.total() + 0.1 * len(vocabulary)
                )
                log_joint[lang] += count * math.log(likelihood)

    train_df = documents(
        spark, [(1, "ABC, ab!", "aa"), (2, "ab", "aa"), (3, "bcd", "bb")], 1
    )
    trained_model = train_language_model(train_df, longest_ngram=2, bucket_bits=20)
    prediction = identify_languages(
        documents(spark, [(4, "Bc  7 z")]), trained_model
    ).first()
    assert prediction.lang_pred == max(log_joint, key=log_joint.get)
    margin = abs(log_joint["aa"] - log_joint["bb"])
    assert prediction.score == pytest.approx(1 / (1 + math.exp(-margin / 2)), rel=1e-5)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = edge_case_rows()
    predictions = identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert sorted_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sorted_rows(expected)
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions
    )


def test_prediction_uses_full_text_and_ignores_other_columns(spark, model):
    text = generate_text(1, 40_000, "en") + " " + generate_text(2, 90_000, "de")
    assert (
        identify_languages(documents(spark, [(1, text, "ru")]), model).first().lang_pred
        == "de"
    )


def test_ties_resolve_alphabetically_and_are_filtered_out(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "aa")])
    tied_model = train_language_model(docs)
    assert sorted_rows(identify_languages(docs, tied_model)) == [
        (1, "aa", 0.5),
        (2, "aa", 0.5),
    ]
    assert filter_by_language_score(docs, tied_model).collect() == []


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark, model):
    docs = documents(spark, [(1, "some words"), (2, "42")])
    empty_model = train_language_model(documents(spark, []))
    assert sorted_rows(identify_languages(docs, empty_model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert [
        row.doc_id for row in filter_by_language_score(docs, empty_model).collect()
    ] == [1]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_ngrams_do_not_cross_document_boundaries():
    hasher = language_id._NgramHasher(longest_ngram=4, bucket_bits=12)
    texts = ["a", "", "?", "bc de", "f"]
    expected = sum(hasher.count(pa.array([text])) for text in texts)
    assert (hasher.count(pa.array(texts)) == expected).all()


def test_held_out_accuracy_exceeds_threshold(spark):
    data_dir = data_folder("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.document_languages(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
