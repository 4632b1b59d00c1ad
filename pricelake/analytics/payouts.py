"""Returns and yields that take payouts into account."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    exp,
    first,
    last,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    transform,
    when,
)

from pricelake.analytics.daily import daily_window, get_daily_closes
from pricelake.operators.grouping import max_row_per_key
from pricelake.operators.securities import filter_active_securities

MONEY_TYPE = "decimal(28,6)"
INDEX_BASE_VALUE = 100.0
DAYS_PER_YEAR = 365

_NEWTON_STEPS = 30


def distinct_payouts(distributions: DataFrame) -> DataFrame:
    """Deduplicate payouts, including those re-entered under a new ``distribution_id``."""
    return distributions.drop("distribution_id").distinct()


def aggregate_payouts(distributions: DataFrame) -> DataFrame:
    """Sum and count distinct positive payouts per security, ex-date and currency."""
    positive_payouts = distinct_payouts(distributions).filter(col("amount") > 0)
    return (
        positive_payouts.dropna(subset=["ex_date", "currency"])
        .groupBy("security_id", "ex_date", "currency")
        .agg(F.sum("amount").alias("amount"), count("*").alias("payouts"))
    )


def compute_total_return_index(
    prices: DataFrame, distributions: DataFrame
) -> DataFrame:
    """Compute a base-100 total return index per security, with payouts reinvested.

    A payout is reinvested at the first close on or after its ex-date, provided that close is in the
    same currency and is not the security's first.
    """
    payouts = aggregate_payouts(distributions).withColumnRenamed("ex_date", "value_day")
    is_close = col("close_price").isNotNull()
    # In descending date order, the last non-null close is the first on or after the ex-date.
    backfill_window = Window.partitionBy("security_id").orderBy(
        desc("value_day"), is_close.desc()
    )
    close = when(is_close, struct("value_day", "close_price", "currency"))
    eligible_amount = when(col("currency") == col("close.currency"), col("amount"))
    daily = (
        get_daily_closes(prices, beside=payouts)
        .withColumn("close", last(close, ignorenulls=True).over(backfill_window))
        .dropna(subset="close")
        .groupBy("security_id", "close.value_day", "close.close_price")
        .agg(F.sum(eligible_amount).alias("payout"))
    )
    price = col("close_price")
    has_prior_close = row_number().over(daily_window()) > 1
    payout = coalesce(when(has_prior_close, col("payout")), lit(0)).cast(MONEY_TYPE)
    # The daily price ratios telescope, so only the units from reinvested payouts need compounding.
    units = exp(F.sum(log1p(col("payout") / price)).over(daily_window()))
    index = INDEX_BASE_VALUE * (price / first(price).over(daily_window())) * units
    return daily.withColumn("payout", payout).withColumn("return_index", index)


def trailing_payout_yields(
    master: DataFrame, prices: DataFrame, distributions: DataFrame, day: date
) -> DataFrame:
    """Compute trailing 12-month payouts, yield and the next ex-date for each active security."""
    as_of, ex_date = lit(day), col("ex_date")
    valid_prices = prices.filter(
        (col("price_lc") > 0) & (to_date("value_date") <= as_of)
    )
    latest_prices = max_row_per_key(
        valid_prices.drop("source"), ["security_id"], ["value_date"]
    ).join(filter_active_securities(master), "security_id", "left_semi")
    trailing_amount = when(
        (ex_date > add_months(as_of, -12)) & (ex_date <= as_of), col("amount")
    )
    payouts_by_currency = (
        distinct_payouts(distributions)
        .groupBy("security_id", col("currency").alias("paid_in"))
        .agg(
            count(trailing_amount).alias("payouts"),
            F.sum(trailing_amount).alias("amount"),
            F.min(when(ex_date > as_of, ex_date)).alias("next_ex_date"),
        )
    )
    is_same_currency = coalesce(col("paid_in") == col("currency"), lit(False))

    def sum_if(condition: Column, col_name: str) -> Column:
        return coalesce(F.sum(when(condition, col(col_name))), lit(0))

    return (
        latest_prices.join(payouts_by_currency, "security_id", "left")
        .groupBy("security_id", "price_lc", "currency")
        .agg(
            sum_if(is_same_currency, "payouts").alias("payout_count"),
            sum_if(is_same_currency, "amount").cast(MONEY_TYPE).alias("payout_sum"),
            sum_if(~is_same_currency, "payouts").alias("other_currency_count"),
            (sum_if(is_same_currency, "amount") / col("price_lc")).alias(
                "payout_yield"
            ),
            F.min("next_ex_date").alias("next_ex_date"),
        )
    )


def compute_holding_irr(
    prices: DataFrame, distributions: DataFrame, min_days: int = 90
) -> DataFrame:
    """Compute the annual growth factor (1 + IRR) from first to last close, including payouts.

    Payouts are first summed per date, so each inflow array is bounded by the number of days.
    """
    holdings = (
        get_daily_closes(prices)
        .groupBy("security_id")
        .agg(
            F.min("value_day").alias("first_day"),
            F.max("value_day").alias("last_day"),
            min_by("close_price", "value_day").alias("cost"),
            max_by("close_price", "value_day").alias("proceeds"),
            max_by("currency", "value_day").alias("currency"),
        )
        .filter(datediff("last_day", "first_day") >= min_days)
    )

    def build_inflow(amount_col: str, date_col: str) -> Column:
        log_size = log(col(amount_col).cast("double")) - log("cost")
        years = datediff(date_col, "first_day") / DAYS_PER_YEAR
        return struct(log_size.alias("log_size"), years.alias("years"))

    in_holding_period = (col("ex_date") > col("first_day")) & (
        col("ex_date") <= col("last_day")
    )
    cash_flows = (
        holdings.join(
            aggregate_payouts(distributions), ["security_id", "currency"], "left"
        )
        .groupBy("security_id", "currency", "first_day", "last_day", "cost", "proceeds")
        .agg(
            collect_list(
                when(in_holding_period, build_inflow("amount", "ex_date"))
            ).alias("inflows"),
            F.sum(when(in_holding_period, col("payouts")).otherwise(0)).alias(
                "payout_count"
            ),
        )
        .withColumn(
            "inflows", array_append("inflows", build_inflow("proceeds", "last_day"))
        )
    )
    annual_factor = exp(_solve_log_growth_rate(col("inflows"))).alias("annual_factor")
    return cash_flows.select(
        "security_id", "first_day", "last_day", "payout_count", annual_factor
    )


def _solve_log_growth_rate(inflows: Column) -> Column:
    """Solve for the rate ``x`` at which the cost-normalized inflows have a present value of 1.

    The log present value is convex and decreasing in ``x``, so Newton's method converges from any
    initial guess below the root. The initial guess is the highest rate implied by a single inflow,
    where no term exceeds 1 and nothing can overflow.
    """

    def apply_newton_step(rate: Column, _: Column) -> Column:
        def accumulate(acc: Column, flow: Column) -> Column:
            present_value = exp(flow["log_size"] - rate * flow["years"])
            return array(acc[0] + present_value, acc[1] + present_value * flow["years"])

        def update_rate(acc: Column) -> Column:
            return rate + log(acc[0]) * acc[0] / acc[1]

        return aggregate(inflows, array(lit(0.0), lit(0.0)), accumulate, update_rate)

    initial_rate = array_max(
        transform(inflows, lambda flow: flow["log_size"] / flow["years"])
    )
    return aggregate(
        array_repeat(lit(0), _NEWTON_STEPS), initial_rate, apply_newton_step
    )
