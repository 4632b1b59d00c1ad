"""Performance metrics for securities and security groups."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lit,
    max_by,
    struct,
    to_date,
    trunc,
    when,
)

from pricelake.analytics.daily import daily_window, get_daily_closes, returns
from pricelake.operators.ordered import GroupOrder, group_size, rank
from pricelake.operators.parameters import get_current_values
from pricelake.schemas import Parameter
from pricelake.sources.scratch import materialize

ALL_GROUPS = "*"


def period_performance(prices: DataFrame, day: date) -> DataFrame:
    """Compute each security's 1-week, 1-month, YTD and 1-year returns, and 1-year high and low.

    All base prices are computed in a single aggregation over the ticks.
    """
    price = col("price_lc")
    price_date = to_date("value_date")
    as_of = lit(day)
    base_dates = {
        "change_week": date_sub(as_of, 7),
        "change_month": add_months(as_of, -1),
        "change_ytd": date_sub(trunc(as_of, "year"), 1),
        "change_year": add_months(as_of, -12),
    }

    def price_as_of(cutoff: Column) -> Column:
        return max_by(price, when(price_date <= cutoff, col("value_date")))

    trailing_year_price = when(price_date > base_dates["change_year"], price)
    return (
        prices.filter((price > 0) & (price_date <= as_of))
        .groupBy("security_id")
        .agg(
            price_as_of(as_of).alias("last_price"),
            *(
                (price_as_of(as_of) / price_as_of(base) - 1).alias(name)
                for name, base in base_dates.items()
            ),
            F.max(trailing_year_price).alias("high_year"),
            F.min(trailing_year_price).alias("low_year"),
        )
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each security's maximum drawdown, with its peak, trough and recovery dates."""
    close = col("close_price")
    day = col("value_day")
    drawdown = struct((close / col("peak")).alias("ratio"), day.alias("day"), "peak")
    with_drawdown = (
        get_daily_closes(prices)
        .withColumn("peak", F.max(close).over(daily_window()))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("security_id")))
    )
    ratio = col("worst.ratio")
    peak = col("worst.peak")
    trough_day = when(ratio < 1, col("worst.day"))
    return with_drawdown.groupBy("security_id").agg(
        F.max(1 - ratio).alias("drawdown"),
        F.max(when((day < trough_day) & (close == peak), day)).alias("peak_day"),
        F.max(trough_day).alias("trough_day"),
        F.min(when((day > trough_day) & (close >= peak), day)).alias("recovery_day"),
    )


def compute_group_performance(
    prices: DataFrame, parameter_log: DataFrame, day: date
) -> DataFrame:
    """Compute daily breadth and exact median return of flagged securities at three rollup levels.

    Spark's ``median`` would hold all of a day's returns in one task's memory. Instead, returns are
    ranked with a partitioned sort that can spill to disk, and the middle values are averaged.
    """
    groups = get_current_values(
        parameter_log,
        day,
        flag=Parameter.EXPORT_FLAG,
        product=Parameter.PRODUCT,
        subgroup=Parameter.SUBGROUP,
    )
    flagged = groups.filter(col("flag") == "1").fillna("unknown")
    flagged_returns = materialize(
        returns(prices)
        .dropna(subset="daily_return")
        .join(flagged, "security_id")
        .select("security_id", "value_day", "daily_return", "product", "subgroup")
    )

    def build_level(name: str, product: Column, subgroup: Column) -> Column:
        return struct(
            lit(name).alias("group_level"),
            product.alias("product"),
            subgroup.alias("subgroup"),
        )

    wildcard = lit(ALL_GROUPS)
    levels = array(
        build_level("subgroup", col("product"), col("subgroup")),
        build_level("product", col("product"), wildcard),
        build_level("all", wildcard, wildcard),
    )
    members = flagged_returns.select(
        "security_id", "value_day", "daily_return", inline(levels)
    )
    group_keys = ["value_day", "group_level", "product", "subgroup"]
    order = GroupOrder.of(members, group_keys, ["daily_return", "security_id"])
    daily_return = col("daily_return")
    is_median_row = (2 * col("place") - col("size")).between(0, 2)
    return (
        order.running(members, place=rank(), size=group_size())
        .groupBy(*group_keys)
        .agg(
            count("*").alias("members"),
            count_if(daily_return > 0).alias("risers"),
            count_if(daily_return < 0).alias("fallers"),
            avg(when(is_median_row, daily_return)).alias("median_return"),
        )
    )
