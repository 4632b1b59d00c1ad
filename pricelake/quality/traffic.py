"""Approximate ingestion statistics computed with mergeable sketches.

Each task shuffles one fixed-size sketch per group, so these reports cost a single scan regardless
of data skew across sources or securities.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    to_date,
    when,
)

from pricelake.functions.times import seconds_between

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Tracking this many securities keeps the count error within 0.1% of the day's rows.
_TRACKED_SECURITIES = 4096


def estimate_arrival_delays(observations: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles per source and run date.

    The delay is the seconds from ``value_date`` to ``run_ts``. Use it to decide how long a day
    must stay open for late-arriving rows.
    """
    delay = seconds_between(col("value_date"), col("run_ts"))
    daily_stats = observations.groupBy(
        "source", to_date("run_ts").alias("run_day")
    ).agg(
        count("*").alias("row_count"),
        F.max(delay).alias("max_delay"),
        percentile_approx(delay, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: col("quantiles")[i] for i, name in enumerate(["p50", "p90", "p99"])
    }
    return daily_stats.withColumns(quantile_cols).drop("quantiles")


def estimate_source_coverage(prices: DataFrame) -> DataFrame:
    """Estimate the distinct securities priced by each source, daily and over a trailing 30 days.

    One HyperLogLog sketch is built per source and day; the 30-day count unions those sketches.
    """
    group_cols = ["source", "value_day"]
    daily_sketches = (
        prices.dropna(subset="price_lc")
        .fillna({"source": "unknown"})
        .groupBy("source", to_date("value_date").alias("priced_on"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("security_id", _REGISTER_BITS).alias("sketch"),
        )
    )
    window_end_dates = sequence("priced_on", date_add("priced_on", 29))
    is_same_day = col("priced_on") == col("value_day")
    return (
        daily_sketches.withColumn("securities", hll_sketch_estimate("sketch"))
        .withColumn("value_day", explode(window_end_dates))
        .groupBy(*group_cols)
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("row_count"),
            F.max(when(is_same_day, col("securities"))).alias("securities_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("securities_30d"),
        )
        .dropna(subset="row_count")
    )


def estimate_busiest_securities(
    observations: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find securities with at least ``min_share`` of a day's writes using a frequent-items sketch.

    The threshold is lowered to 75% of ``min_share`` to avoid false negatives.
    """
    threshold = 0.75 * min_share
    k = math.ceil(1 / threshold)
    max_tracked = max(_TRACKED_SECURITIES, 30 * k)
    top_k = call_function("approx_top_k", col("security_id"), lit(k), lit(max_tracked))
    return (
        observations.groupBy(to_date("run_ts").alias("run_day"))
        .agg(top_k.alias("top"), count("*").alias("day_rows"))
        .select(
            "run_day", inline("top").alias("security_id", "estimated_rows"), "day_rows"
        )
        .filter(col("estimated_rows") >= threshold * col("day_rows"))
    )
