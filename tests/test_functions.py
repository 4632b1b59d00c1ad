"""Tests for column expressions, using Python's decoding and date handling as the reference."""

import random
import time
from datetime import date, datetime, timedelta, timezone
from urllib.parse import unquote

from pyspark.sql import functions as F

from pricelake.functions import numbers, text, times
from tests.builders import INF, NAN, make_df


def evaluate(spark, column_fn, data_type, values):
    """Apply a column expression to each value and collect the results."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def generate_random_texts(fragments, count=3000, longest=8):
    """Generate random, mostly malformed strings or bytes by concatenating ``fragments``."""
    rng = random.Random(1)
    empty = fragments[0][:0]
    return [
        empty.join(rng.choices(fragments, k=rng.randint(0, longest)))
        for _ in range(count)
    ]


def scan_page(page):
    """Extract text from HTML using substring search, as a reference for ``html_to_text``."""

    def replace_tags(source, open_tag, close_tag, replacement):
        result = ""
        while (start := source.lower().find(open_tag)) >= 0:
            end = source.find(">", start)
            if end >= 0 and close_tag:
                close_index = source.lower().find(close_tag, end)
                end = close_index + len(close_tag) - 1 if close_index >= 0 else -1
            if end > start + 1:
                result = result + source[:start] + replacement
                source = source[end + 1 :]
            else:
                result = result + source[: start + 1]
                source = source[start + 1 :]
        return result + source

    page = replace_tags(
        replace_tags(page, "<script", "</script>", " "), "<style", "</style>", " "
    )
    page = replace_tags(page, "<", None, "\n").replace("&amp;", "&").replace("\t", " ")
    while "  " in page:
        page = page.replace("  ", " ")
    return page


def test_percent_decode_matches_stdlib(spark):
    fragments = [
        "%",
        "+",
        "A",
        "5E",
        "%25",
        "%5e",
        "%C3",
        "%A4",
        "%ED",
        "%A0",
        "%F0%9F",
        "%93",
        "é",
    ]
    values = generate_random_texts(fragments)
    assert evaluate(spark, text.percent_decode, "STRING", values) == list(
        map(unquote, values)
    )
    assert evaluate(spark, text.percent_decode, "STRING", [None]) == [None]


def test_decode_utf8_replaces_invalid_bytes_per_unicode_recommendation(spark):
    values = generate_random_texts(
        [bytes([byte]) for byte in b"A\x80\x9f\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff"]
    )
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, text.decode_utf8, "BINARY", values) == expected


def test_html_to_text_matches_reference_implementation(spark):
    fragments = [
        "<script",
        "</SCRIPT>",
        "<Style ",
        "</style>",
        "<",
        ">",
        "<p>",
        "&amp;",
        "amp;",
    ]
    pages = generate_random_texts(
        [*fragments, " ", "\t", "\n", "\xa0", "x", "\x03", "$1", "\\", "📈"], longest=12
    )
    assert evaluate(spark, text.html_to_text, "STRING", pages) == list(
        map(scan_page, pages)
    )
    assert evaluate(spark, text.html_to_text, "STRING", [None]) == [None]


def test_unclosed_markup_takes_linear_time(spark):
    pages = ["<script>" * 200_000, "<style " * 200_000, "<" * 2_000_000]
    start_time = time.monotonic()
    assert evaluate(spark, text.html_to_text, "STRING", pages) == [
        "\n" * 200_000,
        *pages[1:],
    ]
    assert time.monotonic() - start_time < 60


def test_currency_codes_are_normalized(spark):
    raw_codes = ["GBp", "EURO", " usd", "", None, "kč"]
    expected = ["GBP", "EUR", " US", None, None, "KČ"]
    assert evaluate(spark, text.currency_code, "STRING", raw_codes) == expected


def test_only_finite_and_null_prices_are_storable(spark):
    prices = [0.0, -1.5, None, NAN, INF, -INF]
    assert (
        evaluate(spark, numbers.is_storable, "DOUBLE", prices)
        == [True] * 3 + [False] * 3
    )


def test_array_median(spark):
    arrays = [[3.0], [4.0, 1.0], [5.0, 1.0, 2.0], []]
    assert evaluate(spark, numbers.array_median, "ARRAY<DOUBLE>", arrays) == [
        3,
        2.5,
        2,
        None,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 44, 59, 120_000),
        datetime(1969, 12, 31, 23, 59, 1),
    ]
    expected_iso = [ts.isoformat() for ts in timestamps]
    assert evaluate(spark, times.iso_text, "TIMESTAMP_NTZ", timestamps) == expected_iso
    floored = evaluate(
        spark, lambda col: times.floor_minutes(col, 15), "TIMESTAMP_NTZ", timestamps
    )
    assert floored == [datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 45)]


def test_timezone_aware_datetime_is_converted_to_naive_utc():
    aware_ts = datetime(2025, 3, 15, 0, 30, tzinfo=timezone(timedelta(hours=1)))
    assert times.to_naive_utc(aware_ts) == datetime(2025, 3, 14, 23, 30)


def test_weekdays_between_matches_brute_force_count(spark):
    start_dates = [date(1969, 12, 27) + timedelta(days=n) for n in range(14)]
    date_ranges = [
        (start, start + timedelta(days=n))
        for start in start_dates
        for n in range(1, 17)
    ]
    counts_df = make_df(spark, "a DATE, b DATE", date_ranges).select(
        times.weekdays_between(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in counts_df.collect()] == [
        sum((a + timedelta(days=n)).weekday() < 5 for n in range(1, (b - a).days))
        for a, b in date_ranges
    ]
