"""The extractors against other parsers, on made-up responses that are damaged at random."""

import json
import math
import random

import pyarrow.parquet as pq
import pytest

from pricelake import schemas
from pricelake.operators import documents
from pricelake.queries.sql import load_statement
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql
from tests.test_documents import build_archive

JSON_VALUES = [
    "12",
    "12.0",
    "60",
    "0",
    "-1.5e1",
    "1e999",
    "NaN",
    '"12"',
    '" .5"',
    '""',
    '"x"',
]
JSON_VALUES += [
    "null",
    "true",
    "false",
    "[]",
    "[0]",
    "{}",
    '{"a": 1}',
    '"FIXED"',
    '"\\u0031"',
]
JSON_VALUES += ['{"a":1,"a":2}', r'"[{\"durationInMonths\": 12, \"rate\": 9}]"']
JSON_VALUES += ['": null"', '"_"', "[ ]"]

FILLERS = [
    " ",
    "\n",
    "\xa0",
    "\t",
    "<td>",
    "<",
    "x",
    "é",
    "1",
    "'",
    ",5",
    ".25",
    "0.0",
    "-",
]
FRAGMENTS = {
    "rate_feed": [
        "<item>",
        "<cb:value>",
        "7",
        "</cb:value><cb:rateName>",
        "A b",
        "</cb:rateName>",
    ],
    "fund_page": [
        "A b",
        "\n",
        "7.5",
        "%",
        "(-1,2)",
        "30.04.2024",
        "NAV Datum",
        "29.02.202",
        "4",
    ],
    "coin_page": [
        "A",
        " b",
        "7.5",
        "\n",
        "8,5Verwendeter Kurs von:",
        "01.02.2024",
        " 23:59:59",
    ],
}


def maybe_mutate_text(chance, text):
    """``text``, one time in three with a character dropped, replaced or added."""
    if chance.random() < 2 / 3:
        return text
    place = chance.randrange(len(text) + 1)
    return (
        text[:place]
        + chance.choice(["", *'{}[]",:0 \\'])
        + text[place + chance.randrange(2) :]
    )


def generate_json_object(chance, **choices):
    """A JSON object in which each key occurs mostly once, but also twice or not at all."""
    fields = [
        f'"{key}": {chance.choice(values)}'
        for key, values in choices.items()
        for _ in range(chance.choices([0, 1, 2], [1, 12, 2])[0])
    ]
    return "{" + ", ".join(fields) + "}"


def try_parse_json(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def parse_price(value):
    if value is None:
        return None, "no_price"
    try:
        price = math.nan if isinstance(value, bool) else float(value)
    except (TypeError, ValueError):
        price = math.nan
    return (price, None) if math.isfinite(price) else (None, "bad_number")


def is_list_of_objects(value):
    return isinstance(value, list) and all(isinstance(item, dict) for item in value)


def test_quotes_agree_with_the_standard_parser(spark):
    chance = random.Random(16)
    bodies = [
        maybe_mutate_text(
            chance,
            generate_json_object(
                chance, last=JSON_VALUES, previousLast=JSON_VALUES, other=JSON_VALUES
            ),
        )
        for _ in range(4000)
    ]

    def expected(body):
        fields = try_parse_json(body)
        if not isinstance(fields, dict):
            return None, "bad_payload"
        return parse_price(fields.get("last" if fields.get("last") else "previousLast"))

    found = documents.extract_quotes(
        *build_archive(spark, "quote", [(None, body) for body in bodies])
    )
    for body, row in zip(
        bodies,
        collect_sorted_rows(found, "payload_id", "price_lc", "error"),
        strict=True,
    ):
        assert row[1:] == expected(body), body


def test_repeated_keys_inside_a_value_harm_only_that_value(spark):
    twice = '{"a":1,"a":2}'
    rate = '{"durationInMonths": 12, "rate": 1.5}'
    endings = [f'5, "previousLast": {twice}', f'{twice}, "last": 5', twice]
    cases = [(None, f'{{"last": {it}}}') for it in endings]
    found = documents.extract_quotes(*build_archive(spark, "quote", cases))
    expected = [(0, 5.0, None), (1, 5.0, None), (2, None, "bad_number")]
    assert collect_sorted_rows(found, "payload_id", "price_lc", "error") == expected

    lists = [
        f'[{rate}, {{"durationInMonths": 60, "rate": {twice}}}]',
        f'[{rate}], "variants": {json.dumps(f"[{rate}]")}',
    ]
    cases = [("FIXED", f'[{{"type": "FIXED", "variants": {it}}}]') for it in lists]
    terms = make_df(
        spark, schemas.TERMS, [(n, months, "A") for n in (0, 1) for months in (12, 60)]
    )
    found = documents.extract_term_rates(
        *build_archive(spark, "term_rates", cases), terms
    )
    expected = [
        (0, 12, 1.5, None),
        (0, 60, None, "bad_number"),
        (1, None, None, "bad_payload"),
    ]
    assert (
        collect_sorted_rows(found, "payload_id", "months", "price_lc", "error")
        == expected
    )


def test_term_rates_agree_with_the_standard_parser(spark):
    chance = random.Random(17)

    def some(make):
        return "[" + ", ".join(make() for _ in range(chance.randrange(4))) + "]"

    def variant():
        return generate_json_object(
            chance, durationInMonths=JSON_VALUES[:3] * 9 + JSON_VALUES, rate=JSON_VALUES
        )

    def product():
        lists = [some(variant)] * 100 + JSON_VALUES
        return generate_json_object(
            chance, type=['"FIXED"'] * 30 + JSON_VALUES, variants=lists
        )

    def expected(body):
        products = try_parse_json(body)
        if not is_list_of_objects(products):
            return [(None, None, "bad_payload")]
        lists = [it.get("variants") for it in products if it.get("type") == "FIXED"]
        if not lists:
            return [(None, None, "no_match")]
        if not is_list_of_objects(lists[0]) or any(
            "durationInMonths" not in it for it in lists[0]
        ):
            return [(None, None, "bad_payload")]
        offers = {
            n: [it for it in lists[0] if it["durationInMonths"] == n] for n in (12, 60)
        }
        return [
            (n, *parse_price(its[-1].get("rate"))) for n, its in offers.items() if its
        ]

    bodies = [maybe_mutate_text(chance, some(product)) for _ in range(3000)]
    terms = [(n, months, "Name") for n in range(len(bodies)) for months in (12, 60)]
    extracted = documents.extract_term_rates(
        *build_archive(spark, "term_rates", [("FIXED", body) for body in bodies]),
        make_df(spark, schemas.TERMS, terms),
    )
    found = [[] for _ in bodies]
    for payload_id, *values in collect_sorted_rows(
        extracted, "payload_id", "months", "price_lc", "error"
    ):
        found[payload_id].append(tuple(values))
    for body, rows in zip(bodies, found):
        assert rows == expected(body), body


@pytest.mark.parametrize(
    ("kind", "extractor"),
    [
        ("rate_feed", documents.extract_feed_rates),
        ("fund_page", documents.extract_fund_navs),
        ("coin_page", documents.extract_coin_bids),
    ],
)
def test_patterns_agree_with_another_regex_engine(spark, tmp_path, kind, extractor):
    chance = random.Random(18)

    def noisy(fragment):
        noise = chance.choices(FILLERS, k=chance.choice([0, 0, 0, 1, 2]))
        return (fragment if chance.random() < 0.8 else "") + "".join(noise)

    fragments = [*FRAGMENTS[kind], "</item>"] * 2
    cases = [("A b", "".join(map(noisy, fragments))) for _ in range(2000)]
    payloads, feeds = build_archive(spark, kind, cases)
    pq.write_table(payloads.toArrow(), tmp_path / "payloads.parquet")
    pq.write_table(feeds.toArrow(), tmp_path / "feeds.parquet")
    expected = run_sql(str(tmp_path), load_statement(extractor.__name__))
    assert 200 < expected["error"].null_count < 1800
    assert_same_rows(extractor(payloads, feeds), expected)
