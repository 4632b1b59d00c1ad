"""Run each extractor over the full response archive."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import documents
from pricelake.sources.tables import Tables


def extract_feed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the configured interest rate from each saved RSS response."""
    tables = Tables(spark, folder)
    return documents.extract_feed_rates(tables.payloads, tables.feeds)


def extract_term_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the named mortgage rate for each configured term from each saved product list."""
    tables = Tables(spark, folder)
    return documents.extract_term_rates(tables.payloads, tables.feeds, tables.terms)


def extract_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the last index value from each saved JSON quote, falling back to the previous one."""
    tables = Tables(spark, folder)
    return documents.extract_quotes(tables.payloads, tables.feeds)


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each saved price page to the plain text that the page extractors search."""
    tables = Tables(spark, folder)
    return documents.extract_page_texts(tables.payloads, tables.feeds)


def extract_fund_navs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the net asset value and its date from each saved fund page."""
    tables = Tables(spark, folder)
    return documents.extract_fund_navs(tables.payloads, tables.feeds)


def extract_coin_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the coin's bid price and quote time from each saved precious-metal page."""
    tables = Tables(spark, folder)
    return documents.extract_coin_bids(tables.payloads, tables.feeds)
