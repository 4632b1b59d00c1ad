"""Detect stale, missing, frozen and misparsed prices in the stored series."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    size,
    struct,
    to_date,
    try_divide,
    when,
)

from pricelake.functions.numbers import array_median
from pricelake.functions.times import weekdays_between
from pricelake.operators.joins import lookup
from pricelake.operators.ordered import GroupOrder, running_max, running_sum
from pricelake.operators.prices import last_value_dates
from pricelake.operators.securities import filter_active_securities
from pricelake.schemas import PRICE_KEY

SPIKE_WINDOW_RADIUS = 5
SPIKE_MIN_NEIGHBOURS = 4
MINOR_UNITS = 100


def price_freshness(
    master: DataFrame, prices: DataFrame, as_of_date: date, max_age_days: int = 4
) -> DataFrame:
    """Return each active instrument's latest price age and status (fresh, stale, future, never)."""
    latest_dates = last_value_dates(prices.dropna(subset="price_lc"))
    age = datediff(lit(as_of_date), to_date("last_value_date"))
    status = (
        when(age.isNull(), "never")
        .when(age < 0, "future")
        .when(age > max_age_days, "stale")
        .otherwise("fresh")
    )
    return (
        filter_active_securities(master)
        .join(latest_dates, "security_id", "left")
        .select(
            "security_id",
            "last_value_date",
            age.alias("age_days"),
            status.alias("status"),
        )
    )


def price_gaps(prices: DataFrame) -> DataFrame:
    """Find consecutive price dates with at least one missing weekday between them."""
    price_dates = (
        prices.dropna(subset="price_lc")
        .select("security_id", to_date("value_date").alias("priced_after"))
        .distinct()
    )
    previous_date = lag("priced_after").over(
        Window.partitionBy("security_id").orderBy("priced_after")
    )
    missing_weekdays = weekdays_between(col("priced_before"), col("priced_after"))
    return (
        price_dates.select(
            "security_id", previous_date.alias("priced_before"), "priced_after"
        )
        .withColumn("missing_weekdays", missing_weekdays)
        .filter(col("missing_weekdays") > 0)
    )


def frozen_prices(prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Find streaks of an unchanged price that cover at least ``min_days`` distinct dates.

    These indicate a stale fallback close being stored repeatedly with new timestamps.
    """
    ticks, order = _get_ordered_ticks(prices, col("price_lc").isNotNull())
    previous_tick = lag(struct("value_date", "price_lc"))
    next_price = lead("price_lc")
    with_neighbours = order.neighbours(
        ticks, previous=previous_tick.over, following=next_price.over
    )
    is_streak_start = ~col("price_lc").eqNullSafe(col("previous.price_lc"))
    if min_days > 1:
        # Drop prices that differ from both neighbours early, as they can only cover one date.
        with_neighbours = with_neighbours.filter(
            ~is_streak_start | (col("price_lc") == col("following"))
        )
    is_new_day = is_streak_start | (
        to_date("value_date") != to_date("previous.value_date")
    )
    return (
        order.running(
            with_neighbours,
            first_time=running_max(when(is_streak_start, col("value_date"))),
        )
        .groupBy("security_id", "first_time")
        .agg(
            F.max("value_date").alias("last_time"),
            F.max("price_lc").alias("price_lc"),
            count("*").alias("row_count"),
            count_if(is_new_day).alias("day_count"),
        )
        .filter(col("day_count") >= min_days)
    )


def price_spikes(prices: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find prices more than ``factor`` times above or below the median of their neighbours."""
    ticks, order = _get_ordered_ticks(prices, col("price_lc") > 0)

    def get_neighbour_prices(window: WindowSpec) -> Column:
        offsets = [
            offset
            for offset in range(-SPIKE_WINDOW_RADIUS, SPIKE_WINDOW_RADIUS + 1)
            if offset
        ]
        return array(*(lag("price_lc", offset).over(window) for offset in offsets))

    price = col("price_lc")
    median = col("neighbour_median")

    def is_outlier(low: Column, high: Column) -> Column:
        return (price > low * factor) | (price < high / factor)

    return (
        order.neighbours(ticks, around=get_neighbour_prices)
        # Min and max bound the median, so this pre-filter drops nearly every row without a sort.
        .filter(is_outlier(array_min("around"), array_max("around")))
        .withColumn("around", array_compact("around"))
        .filter(size("around") >= SPIKE_MIN_NEIGHBOURS)
        .withColumn("neighbour_median", array_median(col("around")))
        .filter(is_outlier(median, median))
        .select(*PRICE_KEY, price, median, (price / median).alias("ratio"))
    )


def rescale_minor_units(prices: DataFrame, currency: str = "GBP") -> DataFrame:
    """Rescale price histories that mix pounds and pence to their most frequent unit.

    The bar source reports pence as ``GBp``, which is stored as ``GBP`` with the price unscaled. A
    price change by a factor between 50 and 200 is treated as a unit change.
    """
    price = col("price_lc")
    previous = col("previous")
    ticks, order = _get_ordered_ticks(
        prices, (col("currency") == currency) & (price > 0)
    )

    def is_unit_change(ratio: Column) -> Column:
        return ratio.between(MINOR_UNITS / 2, MINOR_UNITS * 2)

    level_delta = (
        when(is_unit_change(price / previous), 1)
        .when(is_unit_change(previous / price), -1)
        .otherwise(0)
    )
    with_previous = order.neighbours(ticks, previous=lag(price).over)
    with_levels = order.running(with_previous, level=running_sum(level_delta))
    modal_levels = (
        with_levels.groupBy("security_id", "level")
        .count()
        .groupBy("security_id")
        .agg(max_by("level", struct("count", -col("level"))).alias("usual_level"))
    )
    unit_shift = (col("level") - col("usual_level")).cast("int")
    rescaled_price = try_divide(price, F.pow(float(MINOR_UNITS), unit_shift))
    return lookup(with_levels, modal_levels, "security_id").select(
        *PRICE_KEY,
        price,
        unit_shift.alias("unit_shift"),
        rescaled_price.alias("price_fixed")
    )


def _get_ordered_ticks(
    prices: DataFrame, condition: Column
) -> tuple[DataFrame, GroupOrder]:
    """Return the ticks matching ``condition`` and their time ordering within each security."""
    ticks = prices.filter(condition).select(*PRICE_KEY, "price_lc")
    return ticks, GroupOrder.of(ticks, ["security_id"], ["value_date"])
