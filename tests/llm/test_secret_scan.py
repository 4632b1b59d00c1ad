"""Test secret spans against Python regexes, and sliding-window entropy against recomputation.

All credentials in this file are fake.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from pricelake.llm import queries
from pricelake.llm.secret_scan import CHARACTER_CLASSES, peak_entropy, scan_secrets
from tests.comparison import data_folder, get_physical_plan
from tests.llm.samples import (
    documents,
    sorted_rows,
    edge_case_rows,
    with_clashing_columns,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
HIGH_ENTROPY_TOKEN = "qZ7x-Lm2Vt9R_kW4yJp8NsG3"


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match.groups()[-1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts, **options):
    spans_by_id = dict(
        scan_secrets(documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [tuple(span) for span in spans_by_id[doc_id]] for doc_id in range(len(texts))
    ]


def test_pattern_spans_match_python_regexes(spark):
    fragments = [
        *"==:\"'  \né\U0001f600K",
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "secret=",
    ]
    fragments += ["AKIA", "Q7X2M9Z", "0a1b2c3d", "deadbeef", "x.y-z_"]
    rng = random.Random(0)
    fuzzed = ["".join(rng.choices(fragments, k=120)) for _ in range(300)]
    rows = [
        *edge_case_rows(),
        *enumerate([*fuzzed, "\U0001f600 0123456789abcdef " * 5000]),
    ]
    scanned = scan_secrets(with_clashing_columns(documents(spark, rows))).collect()
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind in PATTERNS])
        for doc_id, spans in scanned
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == PATTERNS.keys()


@pytest.mark.parametrize(
    "of", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_peak_entropy_matches_brute_force(spark, of):
    def entropy(window):
        return -sum(
            n / of.window * math.log2(n / of.window) for n in Counter(window).values()
        )

    rng = random.Random(1)
    alphabets = [rng.sample(of.alphabet, rng.randint(1, 20)) for _ in range(60)]
    texts = [
        "".join(rng.choices(alphabet, k=of.window + n))
        for n, alphabet in enumerate(alphabets)
    ]
    peak = peak_entropy(col("text"), of.alphabet, of.window)
    for text, actual in (
        documents(spark, enumerate(texts)).select("text", peak).collect()
    ):
        windows = (text[i : i + of.window] for i in range(len(text) - of.window + 1))
        assert actual == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_entropy_scan_detects_secrets_missed_by_patterns(spark):
    texts = [
        f"é {HIGH_ENTROPY_TOKEN}.",
        "x" * 3000 + HIGH_ENTROPY_TOKEN + "x" * 3000,
        "9F3A7C1E5B8D2046FA39C7E1",
        f"token={HIGH_ENTROPY_TOKEN}",
        "aB1aB1aB1aB1aB1aB1aB1aB1",
    ]
    assert scan_secret_spans(spark, texts) == [
        [("entropy_base64", 2, 26)],
        [("entropy_base64", 0, 6024)],
        [("entropy_hex", 0, 24)],
        [("assign", 0, 30)],
        [],
    ]


def test_detects_high_entropy_substring_at_any_offset_in_long_token(spark):
    texts = ["x" * offset + HIGH_ENTROPY_TOKEN[:20] for offset in range(230, 270)]
    texts.append(HIGH_ENTROPY_TOKEN * 200_000)
    assert scan_secret_spans(spark, texts) == [
        [("entropy_base64", 0, len(text))] for text in texts
    ]


def test_allow_list_suppresses_only_entropy_spans(spark):
    false_positives = [
        "quickBrownFoxJumpsOverLazyDog" * 2000,
        "usr/lib64/python3/site-packages/WIDGET_v2",
        "9f3a7c1e-5b8d-4206-ba39-c7e1d04f6285",
        f"sha256-{HIGH_ENTROPY_TOKEN}",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
    ]
    assert not any(scan_secret_spans(spark, false_positives))
    assert all(scan_secret_spans(spark, false_positives, allow_list=[]))
    assert scan_secret_spans(spark, ["AKIAEXAMPLEEXAMPLE"]) == [[("access", 0, 18)]]
    assert scan_secret_spans(spark, []) == []


def test_query_hashes_pattern_spans_without_python_udfs_or_shuffles(spark):
    data_dir = data_folder("sf0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    result = queries.secret_spans(spark, data_dir)
    for row in result.collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
    assert not texts and not re.search(
        "Python|Arrow|Exchange", get_physical_plan(result)
    )
