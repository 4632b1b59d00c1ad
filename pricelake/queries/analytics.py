"""Returns, yields, conversions and rankings computed from the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import daily, payouts, performance, term_rates, valuation
from pricelake.queries.workspace import AS_OF
from pricelake.sources.tables import Tables


def daily_price_calendar(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forward-fill one price per security and calendar day over the 400-day export window."""
    return daily.forward_fill_daily_prices(Tables(spark, folder).prices, as_of.date())


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily closes, returns, moving averages and rolling volatility."""
    return daily.daily_returns(Tables(spark, folder).prices)


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exponentially weighted volatility series for each security."""
    return daily.compute_ewma_volatility(Tables(spark, folder).prices)


def period_performance(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each security's performance over standard periods and its yearly price range."""
    return performance.period_performance(Tables(spark, folder).prices, as_of.date())


def max_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each security's maximum drawdown and recovery date."""
    return performance.compute_max_drawdowns(Tables(spark, folder).prices)


def group_performance(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute flagged securities' daily breadth and median return by subgroup, product and overall."""
    tables = Tables(spark, folder)
    return performance.compute_group_performance(
        tables.prices, tables.log, as_of.date()
    )


def total_return_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a total return index for each security, with payouts reinvested."""
    tables = Tables(spark, folder)
    return payouts.compute_total_return_index(tables.prices, tables.distributions)


def trailing_payout_yields(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each active instrument's trailing 12-month payouts, yield and next ex-date."""
    tables = Tables(spark, folder)
    return payouts.trailing_payout_yields(
        tables.master, tables.prices, tables.distributions, as_of.date()
    )


def holding_irr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the internal rate of return of holding each security over its stored history."""
    tables = Tables(spark, folder)
    return payouts.compute_holding_irr(tables.prices, tables.distributions)


def prices_in_chf(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each price to Swiss francs using the stored exchange rate as of its timestamp."""
    tables = Tables(spark, folder)
    return valuation.convert_prices(tables.prices, tables.master, "CHF")


def valuation_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily price-to-earnings and price-to-book ratios."""
    tables = Tables(spark, folder)
    return valuation.compute_valuation_ratios(tables.prices, tables.values)


def term_rate_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each mortgage term's daily rate, spread over the government yield and rank."""
    tables = Tables(spark, folder)
    return term_rates.compute_term_rate_spreads(
        tables.terms, tables.master, tables.prices
    )


def fit_term_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each lender's daily rate curve and estimate the uncollected seven-year rate."""
    tables = Tables(spark, folder)
    return term_rates.fit_term_curves(tables.terms, tables.master, tables.prices)
