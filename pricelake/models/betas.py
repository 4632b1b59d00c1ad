"""Fit a market model for each security."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from pricelake.analytics.daily import MIN_RETURNS, plausible_returns
from pricelake.operators.securities import security_id_subquery

BENCHMARK = "IDX-BROAD"


def fit_benchmark_betas(
    prices: DataFrame, master: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Regress each security's returns on the benchmark's using ordinary least squares.

    Returns are paired only if they have the same start and end dates. All regressions are fitted in
    a single aggregation.
    """
    join_keys = ["previous_day", "value_day"]
    market_prices = prices.filter(
        col("security_id") == security_id_subquery(master, benchmark)
    )
    market = plausible_returns(market_prices).select(
        *join_keys,
        col("security_id").alias("market_id"),
        col("daily_return").alias("market_return")
    )
    security_return = col("daily_return")
    market_return = col("market_return")

    def has_variance(value: Column) -> Column:
        return F.min(value) < F.max(value)

    # Broadcast the market returns, which have at most one row per calendar date.
    return (
        plausible_returns(prices)
        .join(broadcast(market), join_keys)
        .filter(col("security_id") != col("market_id"))
        .groupBy("security_id")
        .agg(
            count("*").alias("pair_count"),
            regr_intercept(security_return, market_return).alias("alpha"),
            regr_slope(security_return, market_return).alias("beta"),
            when(
                has_variance(security_return), regr_r2(security_return, market_return)
            ).alias("r_squared"),
            has_variance(market_return).alias("is_determined"),
        )
        .filter((col("pair_count") >= MIN_RETURNS) & col("is_determined"))
        .drop("is_determined")
    )
