"""Extract prices from archived RSS, JSON and HTML responses.

When the feeds table is small enough to broadcast, response bodies are parsed without a shuffle.
Responses are deduplicated after parsing, so only the few extracted values are shuffled.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, posexplode, struct, when

from pricelake.functions import readings
from pricelake.functions.text import html_to_text
from pricelake.operators.candidates import add_value_date
from pricelake.operators.grouping import max_row_per_key
from pricelake.operators.joins import size_aware_lookup
from pricelake.operators.securities import resolve_security_names
from pricelake.schemas import FeedKind

DOCUMENT_PRECEDENCE = ["run_ts", "payload_id", "months"]

_SELECTOR_PARSERS = {
    FeedKind.RATE_FEED: readings.feed_rate,
    FeedKind.TERM_RATES: readings.term_rates,
    FeedKind.FUND_PAGE: readings.fund_nav,
    FeedKind.COIN_PAGE: readings.coin_bid,
}


def fetched_body() -> Column:
    """Return the response body, or null if the fetch failed or returned nothing."""
    return when(isnull("fetch_error"), col("body"))


def responses(payloads: DataFrame, feeds: DataFrame, *kinds: str) -> DataFrame:
    """Join payloads to their feed configuration, keeping only the given feed kinds."""
    selected_feeds = feeds.filter(col("kind").isin(*kinds)).drop("name")
    return size_aware_lookup(
        payloads, selected_feeds, "feed_id", "inner", salt_by="payload_id"
    )


def extract_page_texts(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Convert each archived fund and coin page to the plain text that the page parsers search."""
    pages = responses(payloads, feeds, *FeedKind.PAGES)
    return pages.select(
        "payload_id", html_to_text(col("body")).alias("page_text")
    ).distinct()


def extract_feed_rates(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Extract the configured interest rate from each archived RSS response."""
    return _extract(payloads, feeds, FeedKind.RATE_FEED, "price_lc")


def extract_quotes(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Extract the last price from each archived JSON quote, falling back to the previous price."""
    return _extract(payloads, feeds, FeedKind.QUOTE, "price_lc", "used_previous")


def extract_fund_navs(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Extract the net asset value and its date from each archived fund page."""
    return _extract(payloads, feeds, FeedKind.FUND_PAGE, "price_lc", "source_ts")


def extract_coin_bids(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Extract the bid and its quote time from each archived coin page."""
    return _extract(payloads, feeds, FeedKind.COIN_PAGE, "price_lc", "source_ts")


def extract_term_rates(
    payloads: DataFrame, feeds: DataFrame, terms: DataFrame
) -> DataFrame:
    """Extract the rate for every configured term from each archived product list."""
    product_lists = responses(payloads, feeds, FeedKind.TERM_RATES)
    return label_terms(
        _explode_terms(product_lists, _parse_response(FeedKind.TERM_RATES)), terms
    ).select(
        "payload_id", "feed_id", "months", "name", "reading.price_lc", "reading.error"
    )


def label_terms(rates: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``labels`` on feed and term, dropping terms that are not configured.

    Rows without a term are always kept. They match a label row whose ``months`` is also null.
    """
    join_key = struct("feed_id", "months")
    keyed_labels = labels.withColumns({"term": join_key, "wanted": lit(True)}).drop(
        "feed_id", "months"
    )
    labelled = size_aware_lookup(
        rates.withColumn("term", join_key), keyed_labels, "term", salt_by="payload_id"
    )
    return labelled.filter(isnull("months") | col("wanted")).drop("term", "wanted")


def build_document_candidates(
    payloads: DataFrame, feeds: DataFrame, terms: DataFrame, master: DataFrame
) -> DataFrame:
    """Parse all feed kinds in one scan into prices with security IDs and value dates, or errors."""
    parsed = _explode_terms(
        responses(payloads, feeds, *FeedKind.ALL), _parse_response_terms()
    )
    targets = resolve_security_names(feeds, terms, master).select(
        "feed_id", "months", "security_id", col("error").alias("name_error")
    )
    resolved = label_terms(parsed, targets).withColumns(
        {
            "price_lc": col("reading.price_lc"),
            "error": coalesce("reading.error", "name_error"),
        }
    )
    return add_value_date(resolved, col("reading.source_ts")).select(
        "payload_id",
        "months",
        "run_ts",
        "security_id",
        "value_date",
        "price_lc",
        "currency",
        "source",
        "error",
    )


@cache
def _parse_response(kind: str) -> Column:
    """Build the parsing expression for a feed kind. Cached because this takes many JVM calls."""
    if kind == FeedKind.QUOTE:
        return readings.quote(fetched_body())
    return _SELECTOR_PARSERS[kind](fetched_body(), col("selector"))


@cache
def _parse_response_terms() -> Column:
    """Parse a response into a (months, reading) array, with one null-months entry if no terms."""
    kind = col("kind")
    terms = when(kind == FeedKind.TERM_RATES, _parse_response(FeedKind.TERM_RATES))
    for kind_name in (FeedKind.RATE_FEED, FeedKind.QUOTE, *FeedKind.PAGES):
        terms = terms.when(
            kind == kind_name, readings.as_single_term(_parse_response(kind_name))
        )
    return terms


def _extract(
    payloads: DataFrame, feeds: DataFrame, kind: str, *fields: str
) -> DataFrame:
    parsed = responses(payloads, feeds, kind).withColumn(
        "reading", _parse_response(kind)
    )
    value_cols = [f"reading.{name}" for name in (*fields, "error")]
    return parsed.select("payload_id", "feed_id", *value_cols).distinct()


def _explode_terms(df: DataFrame, terms_array: Column) -> DataFrame:
    """Explode a (months, reading) array, keeping the last entry for each duplicated term."""
    response_key = ["payload_id", "feed_id", "run_ts"]
    passthrough_cols = [*response_key, "currency", "source"]
    exploded = df.select(
        *passthrough_cols, posexplode(terms_array).alias("place", "entry")
    )
    flattened = exploded.select(*passthrough_cols, "place", "entry.*")
    return max_row_per_key(flattened, [*response_key, "months"], ["place"]).drop(
        "place"
    )
