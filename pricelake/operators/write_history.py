"""Derive a change log and point-in-time prices from the log of price writes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnull,
    lead,
    struct,
    to_date,
    when,
)

from pricelake.functions.numbers import is_finite
from pricelake.functions.times import is_on_dates
from pricelake.operators.grouping import collect_distinct_days
from pricelake.operators.ordered import GroupOrder, previous, running_sum
from pricelake.operators.prices import price_values_struct, filter_valid_writes
from pricelake.schemas import PRICE_COLUMNS, PRICE_KEY


def build_price_change_log(prices: DataFrame, observations: DataFrame) -> DataFrame:
    """Classify each write as insert, update or unchanged, and add the previous price and source.

    The existing row is added to its key's history with a null ``seq``, so it sorts before any write.
    """
    writes = filter_valid_writes(observations).select("seq", *PRICE_COLUMNS)
    existing_prices = prices.filter(
        is_on_dates("value_date", collect_distinct_days(writes, "value_date"))
    )
    order = GroupOrder.of(writes, PRICE_KEY, ["seq"])
    is_write = col("seq").isNotNull()
    old_values = col("previous.values")
    history = order.running(
        writes.distinct().unionByName(existing_prices, allowMissingColumns=True),
        previous=previous(struct("seq", price_values_struct().alias("values"))),
        write_number=running_sum(is_write.cast("int")),
    )
    change_kind = when(old_values.isNull(), "insert").when(
        old_values == price_values_struct(), "unchanged"
    )
    return history.filter(is_write).select(
        "seq",
        *PRICE_KEY,
        change_kind.otherwise("update").alias("change_kind"),
        "price_lc",
        old_values["price_lc"].alias("old_price"),
        old_values["source"].alias("old_source"),
        col("write_number").cast("int"),
    )


def prices_as_known(observations: DataFrame) -> DataFrame:
    """Return each security's latest price as of each collection day's end, without look-ahead."""
    writes = observations.filter(is_finite("price_lc")).withColumn(
        "run_day", to_date("run_ts")
    )
    daily_latest = writes.groupBy("security_id", "run_day").agg(
        F.max(struct("value_date", "seq", "price_lc")).alias("latest")
    )
    window = Window.partitionBy("security_id").orderBy("run_day")
    running_latest = daily_latest.withColumns(
        {
            "latest": F.max("latest").over(window),
            "next_day": lead("run_day").over(window),
            "report_days": writes.agg(collect_set("run_day")).scalar(),
        }
    )
    forward_fill_days = F.filter(
        "report_days",
        lambda day: (day >= col("run_day"))
        & (isnull("next_day") | (day < col("next_day"))),
    )
    return running_latest.select(
        explode(forward_fill_days).alias("known_day"),
        "security_id",
        "latest.value_date",
        "latest.price_lc",
        "latest.seq",
    )
