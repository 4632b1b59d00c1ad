"""Query and upsert into the price series, which is keyed by security and timestamp."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from pricelake.functions.numbers import is_storable
from pricelake.functions.times import to_naive_utc, is_on_dates, time_literal
from pricelake.operators.grouping import collect_distinct_days, max_row_per_key
from pricelake.schemas import PRICE_COLUMNS, PRICE_KEY, PRICE_VALUES, RejectReason

EXPORTED_DAYS = 400


def filter_valid_writes(writes: DataFrame) -> DataFrame:
    """Return the writes with a storable price: a finite number or null."""
    return writes.filter(is_storable("price_lc"))


def filter_invalid_writes(writes: DataFrame) -> DataFrame:
    """Return distinct writes with a NaN or infinite price, with the reject reason in ``error``."""
    rejected = writes.filter(~is_storable("price_lc")).distinct()
    return rejected.withColumn("error", lit(RejectReason.BAD_NUMBER))


def deduplicate_writes(
    writes: DataFrame, precedence: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the write with the highest ``precedence`` for each key, in the price series schema."""
    projected = writes.select(*dict.fromkeys([*PRICE_COLUMNS, *precedence]))
    return max_row_per_key(projected, PRICE_KEY, precedence).select(*PRICE_COLUMNS)


def upsert_prices(
    prices: DataFrame, writes: DataFrame, precedence: Sequence[str] = ("seq",)
) -> DataFrame:
    """Insert new keys and overwrite existing ones, even with null values.

    Only the writes are deduplicated, which collapses hot keys before the shuffle. As long as their
    keys are small enough to broadcast, the existing rows are neither shuffled nor sorted.
    """
    updates = deduplicate_writes(writes, precedence)
    unchanged = prices.join(updates, PRICE_KEY, "left_anti")
    return unchanged.select(*PRICE_COLUMNS).unionByName(updates)


def filter_by_day(prices: DataFrame, day: date) -> DataFrame:
    """Return the rows whose value date falls on ``day``."""
    return prices.filter(is_on_dates("value_date", [day]))


def filter_trailing_prices(
    prices: DataFrame, as_of: datetime, days: int = EXPORTED_DAYS
) -> DataFrame:
    """Return the rows at or after ``as_of`` minus ``days``, including future-dated rows."""
    return prices.filter(
        col("value_date") >= time_literal(as_of - timedelta(days=days))
    )


def last_value_dates(prices: DataFrame) -> DataFrame:
    """Return the latest timestamp for each security as ``last_value_date``."""
    return prices.groupBy("security_id").agg(
        F.max("value_date").alias("last_value_date")
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest row for each security, even if its price is null, omitting the source."""
    projected = prices.select(*PRICE_KEY, "price_lc", "currency")
    return max_row_per_key(projected, ["security_id"], ["value_date"])


def diff_prices(old: DataFrame, new: DataFrame, how: str = "full") -> DataFrame:
    """Return the keys that were added, removed or changed between two versions of the series.

    With ``how="right"``, keys missing from ``new`` are treated as unchanged.
    """

    def pack_values(prices: DataFrame, name: str) -> DataFrame:
        return prices.select(*PRICE_KEY, price_values_struct().alias(name))

    before, after = col("before"), col("after")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        pack_values(old, "before")
        .join(pack_values(new, "after"), PRICE_KEY, how)
        .filter(~before.eqNullSafe(after))
        .select(
            *PRICE_KEY,
            change_kind.alias("change_kind"),
            "after.*",
            before["price_lc"].alias("old_price")
        )
    )


def compute_export_changes(
    read_days: Callable[[Collection[date]], DataFrame],
    writes: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute the changes to the previous day's price export from ``writes`` and expired rows.

    ``read_days`` loads the stored prices for the given dates. It is called only for the dates
    affected by the writes and those containing the hours that left the export window.
    """
    exported_writes = filter_trailing_prices(writes, as_of)
    one_day = timedelta(days=1)
    existing = read_days(collect_distinct_days(exported_writes, "value_date"))
    cutoff = to_naive_utc(as_of) - timedelta(days=EXPORTED_DAYS)
    expiry_candidates = filter_trailing_prices(
        read_days([cutoff.date() - one_day, cutoff.date()]), as_of - one_day
    )
    expired = expiry_candidates.filter(col("value_date") < time_literal(cutoff))
    removed = diff_prices(expired, expired.limit(0))
    return diff_prices(
        existing, deduplicate_writes(exported_writes), "right"
    ).unionByName(removed)


def price_values_struct() -> Column:
    """Return the non-key columns as a struct, so their values compare null-safely."""
    return struct(*PRICE_VALUES)
