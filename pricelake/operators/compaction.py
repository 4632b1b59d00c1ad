"""Compact intraday prices to each security's daily high, low and last rows.

Price ties are broken by the latest timestamp, and null prices sort below all numbers. One row can
fill several roles, so one to three complete rows are retained per security and day.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    inline,
    isnull,
    least,
    max_by,
    size,
    struct,
    to_date,
    when,
)

from pricelake.functions.times import descending_time_key, is_on_dates
from pricelake.operators.ordered import GroupOrder, rank
from pricelake.schemas import PRICE_COLUMNS, PRICE_KEY, PRICE_VALUES

ROLES = ("high", "low", "last")
ROLE_FLAGS = ", ".join(f"is_{role} BOOLEAN" for role in ROLES)


def role_sort_key(role: str, price: Column, timestamp: Column) -> Column:
    """Return a sort key whose maximum identifies the row for ``role``."""
    if role == "high":
        return struct(price.alias("price"), timestamp.alias("time"))
    if role == "low":
        return struct(
            price.isNull().alias("missing"),
            (-price).alias("depth"),
            timestamp.alias("time"),
        )
    return timestamp


def role_aggregates(value: Column) -> list[Column]:
    """Return aggregates that select ``value`` from the ``high``, ``low`` and ``last`` rows."""
    price = col("price_lc")
    timestamp = col("value_date")
    return [
        max_by(value, role_sort_key(role, price, timestamp)).alias(role)
        for role in ROLES
    ]


def high_low_last(prices: DataFrame) -> DataFrame:
    """Return each day's retained rows, flagged with ``is_high``, ``is_low`` and ``is_last``.

    Uses an aggregate instead of a window, so each task shuffles at most three rows per security
    and day.
    """
    flags = [
        (col("value_date") == col(role)["value_date"]).alias(f"is_{role}")
        for role in ROLES
    ]
    return _select_retained_rows(prices).select(*PRICE_COLUMNS, *flags)


def compact_prices(
    prices: DataFrame, days: Collection[date] | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Compact the given days (all days by default), leaving other days unchanged.

    ``carried`` lists additional columns to pass through.
    """
    return compact_and_count(prices, days, carried).drop("removed")


def compact_and_count(
    prices: DataFrame, days: Collection[date] | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Like ``compact_prices``, but add a ``removed`` row count to each compacted day's last row."""
    if days is not None:
        is_selected = is_on_dates("value_date", days)
        unchanged = prices.filter(~is_selected).select(*PRICE_COLUMNS, *carried)
        compacted = compact_and_count(prices.filter(is_selected), carried=carried)
        return compacted.unionByName(unchanged, allowMissingColumns=True)
    removed_count = col("rows") - size(array_distinct(array(*ROLES)))
    removed = when(col("value_date") == col("last.value_date"), removed_count)
    return _select_retained_rows(prices, carried).select(
        *PRICE_COLUMNS, *carried, removed.alias("removed")
    )


def _select_retained_rows(prices: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    aggregated = prices.groupBy("security_id", to_date("value_date")).agg(
        *role_aggregates(struct("value_date", *PRICE_VALUES, *carried)),
        count("*").alias("rows"),
    )
    distinct_rows = inline(array_distinct(array(*ROLES)))
    return aggregated.select("security_id", "rows", *ROLES, distinct_rows)


def rank_high_low_last(prices: DataFrame) -> DataFrame:
    """Rank rows for each role per security and day, and flag those that compaction would remove."""
    day_key = ["security_id", "value_day"]
    df = prices.select(
        *PRICE_KEY,
        "price_lc",
        to_date("value_date").alias("value_day"),
        isnull("price_lc").alias("missing"),
        (-col("price_lc")).alias("depth"),
        descending_time_key(col("value_date")).alias("age"),
    )
    price_orders = {
        "rn_high": ["missing", "depth", "age"],
        "rn_low": ["price_lc", "age"],
    }
    time_order = GroupOrder.of(df, day_key, ["age"])
    # Regular groups share one shuffle for all three windows. Skewed groups are re-split for each.
    regular, skewed = time_order.split(df)
    ranked = GroupOrder(day_key, time_order.order).running(regular, rn_last=rank())
    for name, order in price_orders.items():
        ranked = GroupOrder(day_key, order).running(ranked, **{name: rank()})
    if time_order.cuts is not None:
        ranked_skewed = time_order.running(skewed, rn_last=rank())
        for name, order in price_orders.items():
            ranked_skewed = GroupOrder.of(skewed, day_key, order).running(
                ranked_skewed, **{name: rank()}
            )
        ranked = ranked.unionByName(ranked_skewed)
    ranks = [col(f"rn_{role}").cast("int") for role in ROLES]
    return ranked.select(
        *PRICE_KEY, "price_lc", *ranks, (least(*ranks) > 1).alias("would_remove")
    )
