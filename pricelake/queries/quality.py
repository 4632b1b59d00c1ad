"""Data quality reports for the stored tables and their sources."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.quality import feeds, integrity, parameter_log, series, traffic
from pricelake.queries.workspace import AS_OF
from pricelake.sources.tables import Tables


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report unknown securities, duplicate business keys and missing values per stored table."""
    return integrity.integrity_report(Tables(spark, folder))


def currency_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices, payouts and metrics stored in a currency other than their instrument's."""
    return integrity.currency_mismatches(Tables(spark, folder))


def price_freshness(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the age of each active instrument's latest price."""
    tables = Tables(spark, folder)
    return series.price_freshness(tables.master, tables.prices, as_of.date())


def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps to backfill in each price history."""
    return series.price_gaps(Tables(spark, folder).prices)


def frozen_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of an unchanged price that cover at least five distinct dates."""
    return series.frozen_prices(Tables(spark, folder).prices)


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find isolated price outliers, such as those caused by a misparsed decimal separator."""
    return series.price_spikes(Tables(spark, folder).prices)


def rescale_minor_units(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale GBP price histories that mix pounds and pence."""
    return series.rescale_minor_units(Tables(spark, folder).prices)


def unconfigured_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize prices whose source was not configured in the parameter log on their date."""
    tables = Tables(spark, folder)
    return parameter_log.find_unconfigured_sources(tables.prices, tables.log)


def source_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-simultaneous prices from two sources that differ by more than 1%."""
    return feeds.source_disagreements(Tables(spark, folder).observations)


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's outages, with their duration and recovery time."""
    return feeds.feed_outages(Tables(spark, folder).read("payloads"))


def page_layout_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fetches in which a scraped page's markup changed."""
    tables = Tables(spark, folder)
    return feeds.page_layout_changes(tables.payloads, tables.feeds)


def approx_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival delay quantiles per source and day."""
    return traffic.estimate_arrival_delays(Tables(spark, folder).observations)


def approx_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct securities priced by each source, daily and over a trailing 30 days."""
    return traffic.estimate_source_coverage(Tables(spark, folder).prices)


def approx_busiest_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Find securities that account for roughly 1% or more of a day's price writes."""
    return traffic.estimate_busiest_securities(Tables(spark, folder).observations)
