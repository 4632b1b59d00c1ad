"""Test the document extractors on synthetic responses, many of them deliberately malformed."""

from datetime import datetime

from pricelake import schemas
from pricelake.operators import documents
from tests.builders import at, make_df, collect_sorted_rows, tables

NAV_DATE_HTML = "<dt>NAV Datum</dt><dd>12.01.2024</dd>"
NAV_TIME = datetime(2024, 1, 12, 18)
QUOTE_TIME_HTML = "<p>Verwendeter Kurs von: 15.01.2024 09:30:12</p>"
QUOTE_TIME = datetime(2024, 1, 15, 9, 30, 12)


def build_archive(spark, feed_kind, cases):
    """Build one feed and one duplicated payload for each (selector, body, expected) case."""
    payloads = [(n, n, at(), case[1]) for n, case in enumerate(cases)]
    feeds = [
        (n, feed_kind, case[0], "Name", "CHF", "desk") for n, case in enumerate(cases)
    ]
    return make_df(spark, schemas.PAYLOADS, payloads * 2), make_df(
        spark, schemas.FEEDS, feeds
    )


def check(spark, extractor, feed_kind, cases):
    """Assert that each case yields its expected error code or tuple of extracted values."""
    actual = collect_sorted_rows(extractor(*build_archive(spark, feed_kind, cases)))
    assert len(actual) == len(cases)
    for (_, _, *values, error), (_, body, expected) in zip(actual, cases):
        assert (error or tuple(values)) == expected, body and body[:200]
        assert error is None or set(values) == {None}


def item(name, value, opening_tag="<item>"):
    return f"{opening_tag}<cb:value>{value}</cb:value><cb:rateName>{name}</cb:rateName></item>"


def row(label, *cells):
    return "".join(f"<td>{cell}</td>" for cell in (label, *cells))


def test_extract_feed_rates(spark):
    cases = [
        ("R10", item(" R10 ", "\n-0,125 "), (-0.125,)),
        ("R10", item("R100", "9") + item("R10", "0") + item("R10", "2"), (0.0,)),
        ("R10", item("R10", "n/a") + item("R10", "2"), "no_price"),
        ("R10", item("R10", "n/a</cb:value><cb:value>.5"), (0.5,)),
        ("R10", item("R10", "1", '<item id="1">'), "no_match"),
        ("R10", item("r10", "1"), "no_match"),
        ("R10", item("R10", "1")[:-1], "no_match"),
        ("R.0", item("R10", "1") + item("R.0", "3"), (3.0,)),
        (r"a\E(b", item(r"a\E(b", "4"), (4.0,)),
        (" R10", item("  R10", "5"), (5.0,)),
        (None, item("", "1"), "no_match"),
        ("R10", item("R10", "1,234.5"), "bad_number"),
        ("R10", item("R10", "9" * 400), "bad_number"),
        ("R10", item("R5", "1") * 20_000 + item("R10", "7"), (7.0,)),
        ("R10", "<item>" * 100_000, "no_match"),
        ("R10", None, "fetch_failed"),
    ]
    check(spark, documents.extract_feed_rates, "rate_feed", cases)


def test_extract_quotes(spark):
    falsy_values = ["0", "-0.0", "0e7", "null", "false", '""', "[ ]", "{}"]
    cases = [
        (None, f'{{"last": {value}, "previousLast": 8.5}}', (8.5, True))
        for value in falsy_values
    ]
    cases += [
        (None, '{"last": "0", "previousLast": 8.5}', (0.0, False)),
        (None, '{"previousLast": 0, "inner": {"last": 1}}', (0.0, True)),
        (None, '{"last": 1, "last": -2E+1}', (-20.0, False)),
        (None, ' {"last": " 1.5 ", "other": {"a": 1, "a": 2}}\n', (1.5, False)),
        (None, '{"Last": 1}', "no_price"),
        (None, '{"last": 0, "previousLast": null}', "no_price"),
        (None, None, "fetch_failed"),
    ]
    invalid_numbers = [
        "true",
        '"n/a"',
        '"NaN"',
        '"1d"',
        '"0x1p3"',
        '"false"',
        "1e999",
        "[1]",
        '{"a": 1}',
    ]
    cases += [(None, f'{{"last": {value}}}', "bad_number") for value in invalid_numbers]
    invalid_payloads = [
        "",
        "null",
        "5",
        '[{"last": 1}]',
        '{"last": 1',
        '{"last": 1} x',
        "{'last': 1}",
    ]
    cases += [
        (None, body, "bad_payload") for body in [*invalid_payloads, '{"last": 1}}']
    ]
    check(spark, documents.extract_quotes, "quote", cases)


def test_extract_fund_navs(spark):
    header = "<p>-0.20% (-0.20) 11.01.2024</p>"
    cases = [
        (
            "CHF",
            f"<b>CHF</b><i>2'048,75</i>{header}{NAV_DATE_HTML}",
            (2048.75, NAV_TIME),
        ),
        ("CHF", f"<b>CHF</b> <i>98.10</i>{header}", (98.1, datetime(2024, 1, 11, 18))),
        ("CHF", f"<b>CHF</b><i>1,234.56</i>{NAV_DATE_HTML}", (1.234, NAV_TIME)),
        (
            "CHF",
            f"<b>éCHF</b><i>1.0</i><b>(CHF</b><i>2.0</i>{NAV_DATE_HTML}",
            (2.0, NAV_TIME),
        ),
        ("CHF", f"<script>CHF\n1.0</script>CHF\n3.0{NAV_DATE_HTML}", (3.0, NAV_TIME)),
        (
            "CHF",
            "CHF" + " \n" * 200_000 + f"x CHF\n4.0{NAV_DATE_HTML}",
            (4.0, NAV_TIME),
        ),
        ("CHF", f"<b>CHF 98.10</b>{NAV_DATE_HTML}", "no_price"),
        ("CHF", f"<b>CHF</b><i>98</i>{NAV_DATE_HTML}", "no_price"),
        (None, f"<b>CHF</b><i>98.10</i>{NAV_DATE_HTML}", "no_price"),
        ("CHF", "<b>CHF</b><i>98.10</i>", "no_date"),
        ("CHF", f"<b>CHF</b><i>98.10</i>{header}NAV Datum 31.02.2024", "bad_date"),
        ("CHF", "<b>CHF</b><i>98.10</i>NAV Datum01.01.0000", "bad_date"),
        ("CHF", f"<b>CHF</b><i>0.00</i>{NAV_DATE_HTML}", "non_positive"),
        ("CHF", None, "fetch_failed"),
    ]
    check(spark, documents.extract_fund_navs, "fund_page", cases)


def test_extract_coin_bids(spark):
    label = "20 Fr. Taler"
    newer_time_html = "<p>Verwendeter Kurs von: 16.01.2024 08:00:00</p>"
    price_html = row(label, "Gold 900", "1'401.50", "1'433.00")
    split_time_html = "Verwendeter Kurs von:<b>15.01.2024</b><b>09:30:12</b>"
    cases = [
        (
            label,
            row("10 Fr. Taler", "2.0", "3.0") + price_html + QUOTE_TIME_HTML,
            (1401.5, QUOTE_TIME),
        ),
        (label, newer_time_html + price_html + QUOTE_TIME_HTML, (1401.5, QUOTE_TIME)),
        (label, price_html + split_time_html, (1401.5, QUOTE_TIME)),
        (label, row("20 Fr.Taler", "5,5", "6,5") + QUOTE_TIME_HTML, (5.5, QUOTE_TIME)),
        (
            label,
            row(label, "-", "-") + row("Other", "7.0", "8.0") + QUOTE_TIME_HTML,
            (7.0, QUOTE_TIME),
        ),
        (
            "1/2 (fine) oz",
            row("1/2 (fine) oz", "1.5", "2.5") + QUOTE_TIME_HTML,
            (1.5, QUOTE_TIME),
        ),
        (label, row("20 Frx Taler", "1.0", "2.0") + QUOTE_TIME_HTML, "no_price"),
        (label, row(label, "1.0 2.0") + QUOTE_TIME_HTML, "no_price"),
        (label, row(label, "1" * 300_000) + QUOTE_TIME_HTML, "no_price"),
        (None, price_html + QUOTE_TIME_HTML, "no_price"),
        (label, price_html, "no_date"),
        (label, price_html + QUOTE_TIME_HTML.replace(":12", ":60"), "bad_date"),
        (label, price_html + QUOTE_TIME_HTML.replace("09:", "24:"), "bad_date"),
        (label, row(label, "0.00", "1.00") + QUOTE_TIME_HTML, "non_positive"),
    ]
    check(spark, documents.extract_coin_bids, "coin_page", cases)


def test_extract_term_rates(spark):
    def make_fixed_product(*variants):
        variants_json = ", ".join(
            f'{{"durationInMonths": {variant}}}' for variant in variants
        )
        return f'{{"type": "FIXED", "variants": [{variants_json}]}}'

    def make_error_rows(error):
        return [(None, None, error)]

    one_year_product = make_fixed_product('12, "rate": 1')
    cases = [
        (
            [
                make_fixed_product(
                    '12, "rate": 1.1', '24, "rate": 1.2', '12.0, "rate": "1.3"'
                )
            ],
            [(12, 1.3, None)],
        ),
        (
            [
                make_fixed_product(
                    '12, "rate": 1, "rate": -2', '"60", "rate": 3', "null"
                )
            ],
            [(12, -2.0, None)],
        ),
        (
            [make_fixed_product("12", '60, "rate": "ask"')],
            [(12, None, "no_price"), (60, None, "bad_number")],
        ),
        (
            ['{"variants": 5}', one_year_product, make_fixed_product('12, "rate": 9')],
            [(12, 1.0, None)],
        ),
        ([make_fixed_product()], []),
        ([make_fixed_product('12.5, "rate": 1', '1e30, "rate": 1')], []),
        ([], make_error_rows("no_match")),
        ([one_year_product.replace("FIXED", "fixed")], make_error_rows("no_match")),
        ([one_year_product, "1"], make_error_rows("bad_payload")),
        ([one_year_product, "null"], make_error_rows("bad_payload")),
        (['{"type": "FIXED"}', one_year_product], make_error_rows("bad_payload")),
        (['{"type": "FIXED", "variants": "[]"}'], make_error_rows("bad_payload")),
        (
            ['{"type": "FIXED", "variants": [{"rate": 1}]}'],
            make_error_rows("bad_payload"),
        ),
        (['{"type": "FIXED", "variants": [null]}'], make_error_rows("bad_payload")),
    ]
    cases = [
        ("FIXED", f"[{', '.join(products)}]", expected) for products, expected in cases
    ]
    cases += [
        ("FIXED", one_year_product, make_error_rows("bad_payload")),
        ("1", '[{"type": 1, "variants": []}]', make_error_rows("no_match")),
        (None, '[{"type": null, "variants": []}]', make_error_rows("no_match")),
        ("FIXED", None, make_error_rows("fetch_failed")),
    ]
    terms = [
        (n, months, f"{months} months")
        for n in range(len(cases))
        for months in (12, 60)
    ]
    extracted_df = documents.extract_term_rates(
        *build_archive(spark, "term_rates", cases), make_df(spark, schemas.TERMS, terms)
    )
    actual = collect_sorted_rows(
        extracted_df, "payload_id", "months", "price_lc", "error"
    )
    for n, (_, body, expected) in enumerate(cases):
        assert [row[1:] for row in actual if row[0] == n] == expected, body


def test_candidates_resolve_security_ids_and_timestamps(spark):
    run_ts = at(0.5)
    payload_template = (
        '[{"type": "F", "variants": [{"durationInMonths": 12, "rate": 1}, %s]}]'
    )
    inputs = tables(
        spark,
        security_master=[
            (1, None, "Index"),
            (2, None, "Index"),
            (3, None, "Fund"),
            (4, None, "1y"),
        ],
        feeds=[
            (1, "quote", None, "Index", "EUR", "a"),
            (2, "fund_page", "CHF", "Fund", "CHF", "b"),
            (3, "term_rates", "F", "Index", None, "c"),
            (4, "quote", None, "index", "EUR", "a"),
            (5, "video", None, "Index", "EUR", "a"),
        ],
        terms=[(3, 12, "1y"), (3, 60, "5y")],
        payloads=[
            (1, 1, run_ts, '{"last": 5}'),
            (2, 1, run_ts, '{"last": 5}', "timeout"),
            (3, 2, run_ts, f"CHF\n9.5{NAV_DATE_HTML}"),
            (4, 3, run_ts, payload_template % '{"durationInMonths": 60, "rate": 2}'),
            (5, 3, run_ts, "[]"),
            (6, 4, run_ts, '{"last": 5}'),
            (7, 5, run_ts, '{"last": 5}'),
            (8, 99, run_ts, '{"last": 5}'),
        ],
    )
    candidates_df = documents.build_document_candidates(
        inputs.payloads, inputs.feeds, inputs.terms, inputs.master
    )
    assert collect_sorted_rows(candidates_df.drop("run_ts")) == [
        (1, None, 2, at(0), 5.0, "EUR", "a", None),
        (2, None, 2, None, None, "EUR", "a", "fetch_failed"),
        (3, None, 3, NAV_TIME, 9.5, "CHF", "b", None),
        (4, 12, 4, at(0), 1.0, None, "c", None),
        (4, 60, None, None, None, None, "c", "unknown_name"),
        (5, None, None, None, None, None, "c", "no_match"),
        (6, None, None, None, None, "EUR", "a", "unknown_name"),
    ]
