"""Compare mortgage rates across lenders."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    log,
    regr_intercept,
    regr_slope,
)

from pricelake.analytics.daily import effective_dates, get_latest_per_day
from pricelake.operators.joins import lookup
from pricelake.operators.ordered import GroupOrder, running_sum
from pricelake.operators.securities import security_id_subquery, resolve_security_ids
from pricelake.sources.scratch import materialize

GOVERNMENT_YIELD = "GOV-10Y"
MIN_CURVE_TERMS = 3


def get_daily_term_rates(
    terms: DataFrame, master: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the latest ``rate`` per configured term and day, including zero and negative rates."""
    resolved = resolve_security_ids(terms, master)
    valid_terms = materialize(
        resolved.select("security_id", "feed_id", "months").dropna()
    )
    # Spark pushes a semi-join below the aggregate whenever it can do so without a shuffle.
    matched_rates = _get_daily_rates(prices).join(
        valid_terms, "security_id", "left_semi"
    )
    rates = lookup(matched_rates, valid_terms, "security_id", "inner")
    return rates.select("feed_id", "months", "value_day", "rate")


def compute_term_rate_spreads(
    terms: DataFrame,
    master: DataFrame,
    prices: DataFrame,
    benchmark: str = GOVERNMENT_YIELD,
) -> DataFrame:
    """Compute each daily term rate's spread to the latest benchmark yield and ascending rank."""
    rates = materialize(get_daily_term_rates(terms, master, prices))
    benchmark_ticks = prices.filter(
        col("security_id") == security_id_subquery(master, benchmark)
    )
    yields = (
        _get_daily_rates(benchmark_ticks)
        .withColumn("last_day", rates.agg(F.max("value_day")).scalar())
        .withColumn("days", effective_dates(col("value_day"), col("last_day")))
        .select(explode("days").alias("value_day"), col("rate").alias("gov_yield"))
    )
    # Many lenders can share the same rate, so rank the distinct rates.
    rate_keys = ["months", "value_day", "rate"]
    order = GroupOrder.of(rates, ["months", "value_day"], ["rate"])
    running_counts = order.running(
        rates.groupBy(*rate_keys).count(), so_far=running_sum(col("count"))
    )
    ranks = running_counts.select(
        *rate_keys, (col("so_far") - col("count") + 1).alias("place")
    )
    # The yields have one row per calendar date, so they are small enough to broadcast.
    joined = lookup(rates, ranks, rate_keys).join(
        broadcast(yields), "value_day", "left"
    )
    return joined.select(
        *rates.columns,
        "gov_yield",
        (col("rate") - col("gov_yield")).alias("spread"),
        col("place").cast("int").alias("lender_rank"),
    )


def fit_term_curves(
    terms: DataFrame, master: DataFrame, prices: DataFrame, months: int = 84
) -> DataFrame:
    """Fit ``base_rate + slope * ln(years)`` per lender and day, and evaluate it at ``months``."""
    rate = col("rate")
    log_years = log(col("months") / 12)
    curves = (
        get_daily_term_rates(terms.filter(col("months") > 0), master, prices)
        .groupBy("feed_id", "value_day")
        .agg(
            count("*").cast("int").alias("term_count"),
            regr_intercept(rate, log_years).alias("base_rate"),
            regr_slope(rate, log_years).alias("slope"),
        )
        .filter(col("term_count") >= MIN_CURVE_TERMS)
    )
    fitted_rate = col("base_rate") + col("slope") * math.log(months / 12)
    return curves.withColumn(f"rate_{months}", fitted_rate)


def _get_daily_rates(prices: DataFrame) -> DataFrame:
    return get_latest_per_day(
        prices.filter(col("price_lc").isNotNull()), rate="price_lc"
    )
