"""Explicit table schemas and code values. Input schemas are never inferred.

All timestamps are timezone-naive (``TIMESTAMP_NTZ``) and interpreted as UTC.
"""

SECURITY_MASTER = (
    "security_id BIGINT, main_id STRING, name STRING, is_active BOOLEAN, currency STRING, "
    "comment STRING"
)
SECURITY_PRICES = "security_id BIGINT, value_date TIMESTAMP_NTZ, price_lc DOUBLE, currency STRING, source STRING"
SECURITY_PARAMETER_LOG = "security_id BIGINT, parameter_id INT, parameter_value STRING, valid_from DATE, valid_to DATE"
SECURITY_DISTRIBUTIONS = (
    "distribution_id BIGINT, security_id BIGINT, ex_date DATE, pay_date DATE, "
    "amount DECIMAL(18,6), currency STRING, distribution_type STRING"
)
SECURITY_VALUES = (
    "security_id BIGINT, value_date DATE, parameter_id INT, metric_value DECIMAL(28,6), "
    "currency STRING"
)
OBSERVATIONS = f"seq BIGINT, {SECURITY_PRICES}, run_ts TIMESTAMP_NTZ"
BARS = (
    "bar_id BIGINT, run_ts TIMESTAMP_NTZ, symbol STRING, resolution STRING, "
    "bar_ts TIMESTAMP_NTZ, close DOUBLE"
)
SYMBOLS = "symbol STRING, currency STRING"
FEEDS = "feed_id BIGINT, kind STRING, selector STRING, name STRING, currency STRING, source STRING"
TERMS = "feed_id BIGINT, months INT, name STRING"
PAYLOADS = "payload_id BIGINT, feed_id BIGINT, run_ts TIMESTAMP_NTZ, body STRING, fetch_error STRING"

STORED_TABLES = {
    "security_master": SECURITY_MASTER,
    "security_prices": SECURITY_PRICES,
    "security_parameter_log": SECURITY_PARAMETER_LOG,
    "security_distributions": SECURITY_DISTRIBUTIONS,
    "security_values": SECURITY_VALUES,
}
LANDING_TABLES = {
    "observations": OBSERVATIONS,
    "bars": BARS,
    "symbols": SYMBOLS,
    "feeds": FEEDS,
    "terms": TERMS,
    "payloads": PAYLOADS,
}
TABLES = STORED_TABLES | LANDING_TABLES

PRICE_KEY = ["security_id", "value_date"]
PRICE_VALUES = ["price_lc", "currency", "source"]
PRICE_COLUMNS = PRICE_KEY + PRICE_VALUES

# Words that are uppercased in the SQL database's column names, as in SecurityID and PriceLC.
_INITIALISMS = {"id", "lc"}


def database_name(column: str) -> str:
    """Convert a snake_case column name to its PascalCase name in the SQL database."""
    return "".join(
        word.upper() if word in _INITIALISMS else word.title()
        for word in column.split("_")
    )


class Parameter:
    """Values of ``parameter_id`` in the parameter log and the metrics table."""

    DATA_SOURCE = 20
    TICKER = 21
    EARNINGS = 30
    BOOK_VALUE = 31
    EXPORT_FLAG = 59
    PRODUCT = 60
    SUBGROUP = 61


class FeedKind:
    """Values of ``feeds.kind``: the response format of a feed."""

    RATE_FEED = "rate_feed"
    TERM_RATES = "term_rates"
    QUOTE = "quote"
    FUND_PAGE = "fund_page"
    COIN_PAGE = "coin_page"

    PAGES = (FUND_PAGE, COIN_PAGE)
    ALL = (RATE_FEED, TERM_RATES, QUOTE, FUND_PAGE, COIN_PAGE)


class RejectReason:
    """Values of the ``error`` column: why a price was rejected."""

    FETCH_FAILED = "fetch_failed"
    BAD_PAYLOAD = "bad_payload"
    NO_MATCH = "no_match"
    NO_DATA = "no_data"
    NO_PRICE = "no_price"
    BAD_NUMBER = "bad_number"
    NO_DATE = "no_date"
    BAD_DATE = "bad_date"
    NON_POSITIVE = "non_positive"
    UNKNOWN_NAME = "unknown_name"
    UNKNOWN_SECURITY = "unknown_security"
    BAD_PATH = "bad_path"
