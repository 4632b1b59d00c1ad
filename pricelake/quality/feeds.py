"""Monitor feeds for outages, page layout changes and price discrepancies between sources."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    col,
    count_if,
    explode,
    lag,
    max_by,
    split,
    struct,
    when,
)

from pricelake.functions.numbers import exceeds_tolerance, is_finite
from pricelake.functions.text import extract_tag_names
from pricelake.functions.times import gap_exceeds, period_number
from pricelake.operators.documents import fetched_body, responses
from pricelake.operators.joins import as_of_join, lookup
from pricelake.operators.ordered import GroupOrder, preceding_max
from pricelake.schemas import PRICE_KEY, FeedKind
from pricelake.sources.scratch import materialize


def feed_outages(payloads: DataFrame) -> DataFrame:
    """Return each feed's sequences of consecutive failed runs, with their recovery times.

    A run succeeds if any attempt does, including a retry. Runs are grouped by their last preceding
    success, so each group holds one sequence of failures and the successful run that ended it.
    """
    run_ts = col("run_ts")
    succeeded = col("succeeded")
    runs = materialize(
        payloads.groupBy("feed_id", run_ts).agg(
            bool_or(fetched_body().isNotNull()).alias("succeeded")
        )
    )
    order = GroupOrder.of(runs, ["feed_id"], ["run_ts"])
    return (
        order.running(runs, last_success=preceding_max(when(succeeded, run_ts)))
        .groupBy("feed_id", "last_success")
        .agg(
            F.min(when(~succeeded, run_ts)).alias("first_failed"),
            F.max(when(~succeeded, run_ts)).alias("last_failed"),
            count_if(~succeeded).alias("failed_runs"),
            F.max(when(succeeded, run_ts)).alias("recovered_at"),
        )
        .filter(col("failed_runs") > 0)
        .drop("last_success")
    )


def page_layout_changes(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return scraped pages whose set of tag names differs from that of the feed's previous page."""
    pages = responses(payloads, feeds, *FeedKind.PAGES).filter(
        fetched_body().isNotNull()
    )
    layout = array_join(extract_tag_names(col("body")), ",").alias("layout")
    layouts = materialize(
        pages.select("payload_id", "feed_id", "run_ts", layout).distinct()
    )
    order = GroupOrder.of(layouts, ["feed_id"], ["run_ts", "payload_id"])

    def subtract_tags(left: str, right: str) -> Column:
        return array_join(array_except(split(left, ","), split(right, ",")), ",")

    return (
        order.neighbours(layouts, previous=lag(struct("payload_id", "layout")).over)
        .filter(col("layout") != col("previous.layout"))
        .select(
            "payload_id",
            "feed_id",
            "run_ts",
            col("previous.payload_id").alias("previous_payload_id"),
            subtract_tags("layout", "previous.layout").alias("added_tags"),
            subtract_tags("previous.layout", "layout").alias("removed_tags"),
        )
    )


def source_disagreements(
    observations: DataFrame,
    tolerance: float = 0.01,
    max_age: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return prices that differ by more than ``tolerance`` from another source's most recent price.

    Only the last write per security, timestamp and source is used. The other source's price may be
    at most ``max_age`` older.
    """
    writes = observations.filter(is_finite("price_lc"))
    source_counts = (
        writes.select("security_id", "source").distinct().groupBy("security_id").count()
    )
    quotes = materialize(
        lookup(
            writes, source_counts.filter(col("count") > 1), "security_id", "left_semi"
        )
        .groupBy(*PRICE_KEY, "source")
        .agg(max_by("price_lc", "seq").alias("price_lc"))
    )
    other_quotes = quotes.withColumnsRenamed(
        {"source": "other_source", "price_lc": "other_price"}
    )

    # Compare each price only with sources that have a quote in the same or previous time bucket.
    quote_time = col("value_date")
    bucket = period_number(quote_time, max_age)
    eligible_buckets = explode(array(bucket, bucket + 1)).alias("period")
    active_sources = other_quotes.select(
        "security_id", eligible_buckets, "other_source"
    ).distinct()
    candidate_pairs = lookup(
        quotes.withColumn("period", bucket),
        active_sources,
        ["security_id", "period"],
        "inner",
    )
    cross_source_pairs = materialize(
        candidate_pairs.filter(col("source") != col("other_source")).drop("period")
    )

    matched = as_of_join(
        cross_source_pairs,
        other_quotes,
        ["security_id", "other_source"],
        "value_date",
        "other",
    )
    other_time = col("other.value_date")
    other_price = col("other.other_price")
    price = col("price_lc")
    is_recent = ~gap_exceeds(other_time, quote_time, max_age)
    return matched.filter(
        is_recent & exceeds_tolerance(price, other_price, tolerance)
    ).select(
        *PRICE_KEY,
        "source",
        "other_source",
        price,
        other_time.alias("other_time"),
        other_price
    )
