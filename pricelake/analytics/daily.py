"""Resample irregular price series into daily closes, returns and forward-filled prices."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sequence,
    sqrt,
    stddev_samp,
    to_date,
    when,
)

from pricelake.operators.prices import EXPORTED_DAYS
from pricelake.operators.sizing import repartition_if_needed, estimate_num_partitions

# The models treat an absolute daily return above this threshold as a data error.
MAX_PLAUSIBLE_RETURN = 0.5
# Minimum number of returns required to compute statistics for a security.
MIN_RETURNS = 20

_EWMA_BLOCK_SIZE = 64


def daily_window() -> WindowSpec:
    """Return a window partitioned by security and ordered by day."""
    return Window.partitionBy("security_id").orderBy("value_day")


def get_latest_per_day(
    prices: DataFrame, beside: DataFrame | None = None, **columns: str
) -> DataFrame:
    """Return the given columns from the latest row per security and ``value_day``.

    Daily rows in ``beside`` are unioned into the result. For large inputs, the result is
    repartitioned by security into enough partitions to keep downstream window tasks small.
    """
    num_partitions = estimate_num_partitions(prices.sparkSession, prices.count())
    keys = ["security_id", "value_day"]
    dated = repartition_if_needed(
        prices.withColumn("value_day", to_date("value_date")), num_partitions, *keys
    )
    daily = dated.groupBy(*keys).agg(
        *(max_by(source, "value_date").alias(name) for name, source in columns.items())
    )
    if beside is not None:
        daily = daily.unionByName(beside, allowMissingColumns=True)
    return repartition_if_needed(daily, num_partitions, "security_id")


def get_daily_closes(prices: DataFrame, beside: DataFrame | None = None) -> DataFrame:
    """Return the latest positive price (``close_price``) and its currency per security and day."""
    positive_prices = prices.filter(col("price_lc") > 0)
    return get_latest_per_day(
        positive_prices, beside, close_price="price_lc", currency="currency"
    )


def returns(prices: DataFrame) -> DataFrame:
    """Compute each close's ``daily_return`` since ``previous_day``, regardless of gap length."""
    daily_return = col("close_price") / lag("close_price").over(daily_window()) - 1
    return get_daily_closes(prices).select(
        "security_id",
        "value_day",
        "close_price",
        daily_return.alias("daily_return"),
        lag("value_day").over(daily_window()).alias("previous_day"),
    )


def plausible_returns(prices: DataFrame) -> DataFrame:
    """Compute daily returns, excluding outliers beyond ``MAX_PLAUSIBLE_RETURN`` as data errors."""
    return returns(prices).filter(F.abs("daily_return") <= MAX_PLAUSIBLE_RETURN)


def daily_returns(prices: DataFrame, span: int = 20) -> DataFrame:
    """Compute daily returns with the rolling mean close and volatility over ``span`` rows."""
    rolling_window = daily_window().rowsBetween(1 - span, 0)
    row_num = row_number().over(daily_window())
    rolling_stats = {
        f"average_{span}": when(
            row_num >= span, avg("close_price").over(rolling_window)
        ),
        f"volatility_{span}": when(
            row_num > span, stddev_samp("daily_return").over(rolling_window)
        ),
    }
    return returns(prices).drop("previous_day").withColumns(rolling_stats)


def compute_ewma_volatility(prices: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute log returns and their EWMA volatility (exponentially weighted root mean square).

    The recurrence ``v = decay * v + (1 - decay) * r**2`` unrolls into a running sum of terms scaled
    by powers of ``decay``. Those powers would overflow on a long history, so the sum restarts in
    each block, and the final values of preceding blocks are folded in to cover the full history.
    """
    log_return = log(col("close_price") / lag("close_price").over(daily_window()))
    log_returns = (
        get_daily_closes(prices)
        .select("security_id", "value_day", log_return.alias("log_return"))
        .dropna(subset="log_return")
        .withColumn("number", row_number().over(daily_window()) - 1)
    )
    row_index = col("number")
    offset = pmod(row_index, lit(_EWMA_BLOCK_SIZE))
    block_window = Window.partitionBy("security_id", row_index - offset).orderBy(
        "value_day"
    )
    term = when(row_index == 0, 1.0).otherwise(1 - decay) * col("log_return") ** 2
    block_variance = F.sum(term * F.pow(decay, -offset)).over(block_window) * F.pow(
        decay, offset
    )

    preceding_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    block_ends = collect_list(when(offset == _EWMA_BLOCK_SIZE - 1, col("own"))).over(
        preceding_window
    )
    prior_variance = aggregate(
        "block_ends", lit(0.0), lambda acc, x: acc * decay**_EWMA_BLOCK_SIZE + x
    )
    volatility = sqrt(col("own") + prior_variance * F.pow(decay, offset + 1))
    return (
        log_returns.withColumn("own", block_variance)
        .withColumn("block_ends", block_ends)
        .select(
            "security_id", "value_day", "log_return", volatility.alias("volatility")
        )
    )


def effective_dates(first_day: Column, last_day: Column) -> Column:
    """Return the dates in ``[first_day, last_day]`` when a daily row is its security's latest."""
    start = greatest("value_day", first_day)
    end = least(date_sub(lead("value_day").over(daily_window()), 1), last_day)
    return when(start <= end, sequence(start, end))


def forward_fill_daily_prices(
    prices: DataFrame, last_day: date, days: int = EXPORTED_DAYS
) -> DataFrame:
    """Return one price per security and calendar date, forward-filling missing days."""
    valid_prices = prices.filter(
        col("price_lc").isNotNull() & (to_date("value_date") <= last_day)
    )
    daily = get_latest_per_day(
        valid_prices, price_lc="price_lc", currency="currency", priced_at="value_date"
    )
    fill_dates = effective_dates(lit(last_day - timedelta(days=days)), lit(last_day))
    return (
        daily.withColumn("days", fill_dates)
        .withColumn("value_day", explode("days"))
        .withColumn("age_days", datediff("value_day", to_date("priced_at")))
        .drop("days")
    )
