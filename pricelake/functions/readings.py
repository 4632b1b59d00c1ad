"""Price parsers for each response format.

Every parser takes the response body, null if the fetch failed, and returns a *reading*: a struct
of ``price_lc``, ``source_ts`` (the timestamp reported in the response, if any) and ``error``.
A reading has either a price or an error, so a malformed body yields a row and never fails the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    exists,
    expr,
    get,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from pricelake.functions.control import find_first, first_matching_reason, let
from pricelake.functions.json_values import (
    as_number,
    as_plain_number,
    is_absent,
    is_blank,
    equals_string,
    parse_field,
    parse_json_strict,
)
from pricelake.functions.numbers import finite_or_null, is_finite, parse_number
from pricelake.functions.text import first_match, html_to_text, escape_regex
from pricelake.functions.times import parse_day_first
from pricelake.schemas import RejectReason

# Patterns and schemas for extracting prices and timestamps. SELECTOR is a placeholder for the
# feed's configured selector. (?U) makes \s match all Unicode whitespace, and possessive
# quantifiers keep matching linear on long runs of whitespace or digits.
_RSS_ITEM = r"(?s)<item>(?:(.*?)</item>|.*)"
_RSS_NAME = r"(?U)<cb:rateName>\s*SELECTOR\s*+</cb:rateName>"
_RSS_VALUE = r"(?U)<cb:value>\s*+([0-9,.-]++)\s*+</cb:value>"
_PRODUCTS_SCHEMA = "ARRAY<STRUCT<type: STRING, variants: STRING>>"
_VARIANTS_SCHEMA = "ARRAY<STRUCT<durationInMonths: STRING, rate: STRING>>"
_QUOTE_SCHEMA = "STRUCT<last: STRING, previousLast: STRING>"
_NAV = r"(?U)SELECTOR(?<![\p{L}\p{N}_]SELECTOR)[^\S\n]*+\n\s*+([0-9']++[.,][0-9]++)"
_NAV_DATE = r"(?U)NAV Datum\s*+([0-9]{2}\.[0-9]{2}\.[0-9]{4})"
_CHANGE_DATE = r"(?U)[0-9.,]%\s*+\([+-]?[0-9.,]++\)\s*+([0-9]{2}\.[0-9]{2}\.[0-9]{4})"
_NAV_TIME_OF_DAY = "18:00:00"
_BID_AND_ASK = r"(?U)(?<![0-9'])([0-9']++[.,][0-9]++)[^\S\n]*+\n\s*+[0-9']++[.,][0-9]"
_BID_TIME = r"(?U)Verwendeter Kurs von:\s*+([0-9]{2}\.[0-9]{2}\.[0-9]{4}\s++[0-9]{2}:[0-9]{2}:[0-9]{2})"


def feed_rate(body: Column, rate_name: Column) -> Column:
    """Parse the rate from the first RSS item named ``rate_name``. Later matches are ignored."""
    name_pattern = _build_selector_pattern(_RSS_NAME, escape_regex(rate_name))
    # An unclosed item consumes the rest of the body and is extracted as an empty string.
    items = regexp_extract_all(body, lit(_RSS_ITEM))

    def parse_item(item: Column) -> Column:
        value = first_match(item, _RSS_VALUE)
        rate = finite_or_null(parse_number(value))
        error = first_matching_reason(
            (item.isNull(), RejectReason.NO_MATCH),
            (value == "", RejectReason.NO_PRICE),
            (rate.isNull(), RejectReason.BAD_NUMBER),
        )
        return _build_reading(error, rate)

    return _guard_fetch_failure(
        body, let(find_first(items, lambda item: rlike(item, name_pattern)), parse_item)
    )


def term_rates(body: Column, product_type: Column) -> Column:
    """Parse the variants of the first ``product_type`` product into an array of (months, reading).

    A response-level failure returns a single entry with null ``months``.
    """

    def matches_type(product: Column) -> Column:
        return equals_string(product["type"], product_type)

    def parse_products(products: Column) -> Column:
        index = array_position(transform(products, matches_type), True).cast("int") - 1
        variants_json = get(products, index)["variants"]
        return (
            when(body.isNull(), _failed_term_array(RejectReason.FETCH_FAILED))
            .when(_has_nulls(products), _failed_term_array(RejectReason.BAD_PAYLOAD))
            .when(index < 0, _failed_term_array(RejectReason.NO_MATCH))
            .otherwise(
                let(parse_field(variants_json, _VARIANTS_SCHEMA), _parse_variants)
            )
        )

    return let(parse_json_strict(body, _PRODUCTS_SCHEMA), parse_products)


def quote(body: Column) -> Column:
    """Parse ``last`` from a JSON quote, falling back to ``previousLast`` when it is blank.

    The reading has an additional ``used_previous`` field.
    """

    def parse_quote(fields: Column) -> Column:
        use_previous = is_blank(fields["last"])
        raw_price = when(use_previous, fields["previousLast"]).otherwise(fields["last"])
        reading = when(
            fields.isNull(), _failed_reading(RejectReason.BAD_PAYLOAD)
        ).otherwise(_parse_json_price(raw_price))
        return let(
            _guard_fetch_failure(body, reading),
            lambda x: x.withField(
                "used_previous", when(x["error"].isNull(), use_previous)
            ),
        )

    return let(parse_json_strict(body, _QUOTE_SCHEMA), parse_quote)


def fund_nav(body: Column, heading: Column) -> Column:
    """Parse the NAV from the line below the currency ``heading`` of a fund page.

    The timestamp uses the labelled valuation date, falling back to the date after the change line.
    """
    nav_pattern = _build_selector_pattern(_NAV, escape_regex(heading))

    def extract_fields(text: Column) -> Column:
        nav_date = let(
            first_match(text, _NAV_DATE),
            lambda found: when(found != "", found).otherwise(
                first_match(text, _CHANGE_DATE)
            ),
        )
        return _page_fields(
            first_match(text, nav_pattern), nav_date, lit(_NAV_TIME_OF_DAY)
        )

    return _guard_fetch_failure(
        body, let(let(html_to_text(body), extract_fields), _parse_page_price)
    )


def coin_bid(body: Column, label: Column) -> Column:
    """Parse the bid from the first bid/ask pair after ``label`` on a coin page.

    The timestamp is the last quote time on the page. The last space in the label matches zero or
    more whitespace characters.
    """
    label_pattern = regexp_replace(escape_regex(label), r" (?=[^ ]*+\z)", r"\\s*")
    after_label_pattern = _build_selector_pattern("(?sU)SELECTOR(.*)", label_pattern)

    def extract_fields(text: Column) -> Column:
        bid = first_match(first_match(text, after_label_pattern), _BID_AND_ASK)
        return let(
            try_element_at(regexp_extract_all(text, lit(_BID_TIME)), lit(-1)),
            lambda ts: _page_fields(bid, substring(ts, 1, 10), substring(ts, -8, 8)),
        )

    return _guard_fetch_failure(
        body, let(let(html_to_text(body), extract_fields), _parse_page_price)
    )


def as_single_term(reading: Column) -> Column:
    """Wrap a single reading in the ``term_rates`` output schema, dropping any extra fields."""
    field_names = ("price_lc", "source_ts", "error")
    base_reading = let(
        reading, lambda x: struct(*(x[name].alias(name) for name in field_names))
    )
    return array(_build_term(lit(None), base_reading))


def _build_selector_pattern(template: str, selector: Column) -> Column:
    """Build a feed's regex. A null selector yields a null pattern, which matches nothing."""
    return replace(lit(template), lit("SELECTOR"), selector)


def _build_reading(
    error: Column, price: Column, source_ts: Column | None = None
) -> Column:
    return let(
        error,
        lambda reason: struct(
            when(reason.isNull(), price).alias("price_lc"),
            when(reason.isNull(), source_ts).cast("timestamp_ntz").alias("source_ts"),
            reason.alias("error"),
        ),
    )


def _failed_reading(reason: str) -> Column:
    fields = "price_lc: DOUBLE, source_ts: TIMESTAMP_NTZ, error: STRING"
    return expr(f"CAST((NULL, NULL, '{reason}') AS STRUCT<{fields}>)")


def _guard_fetch_failure(body: Column, reading: Column) -> Column:
    return when(body.isNull(), _failed_reading(RejectReason.FETCH_FAILED)).otherwise(
        reading
    )


def _parse_json_price(value: Column) -> Column:
    def validate_price(price: Column) -> Column:
        error = first_matching_reason(
            (is_absent(value), RejectReason.NO_PRICE),
            (price.isNull(), RejectReason.BAD_NUMBER),
        )
        return _build_reading(error, price)

    return let(as_number(value), validate_price)


def _page_fields(amount: Column, date_str: Column, time_str: Column) -> Column:
    return struct(
        amount.alias("amount"), date_str.alias("day"), time_str.alias("clock")
    )


def _parse_page_price(found: Column) -> Column:
    """Parse and validate scraped fields. A zero price means that the wrong cell was scraped."""
    price = parse_number(found["amount"])
    source_ts = parse_day_first(found["day"], found["clock"])
    error = first_matching_reason(
        (price.isNull(), RejectReason.NO_PRICE),
        (found["day"].isNull() | (found["day"] == ""), RejectReason.NO_DATE),
        (source_ts.isNull(), RejectReason.BAD_DATE),
        (price <= 0, RejectReason.NON_POSITIVE),
        (~is_finite(price), RejectReason.BAD_NUMBER),
    )
    return _build_reading(error, price, source_ts)


def _has_nulls(items: Column) -> Column:
    return items.isNull() | exists(items, isnull)


def _build_term(months: Column, reading: Column) -> Column:
    return struct(months.cast("int").alias("months"), reading.alias("reading"))


def _failed_term_array(reason: str) -> Column:
    return array(_build_term(lit(None), _failed_reading(reason)))


def _parse_months(duration: Column) -> Column:
    number = as_plain_number(duration)
    return let(number, lambda months: when(months.try_cast("int") == months, months))


def _parse_variants(variants: Column) -> Column:
    terms = transform(
        variants,
        lambda v: _build_term(
            _parse_months(v["durationInMonths"]), _parse_json_price(v["rate"])
        ),
    )
    return when(
        _has_nulls(variants["durationInMonths"]),
        _failed_term_array(RejectReason.BAD_PAYLOAD),
    ).otherwise(F.filter(terms, lambda term: term["months"].isNotNull()))
