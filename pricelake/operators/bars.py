"""Transformations for the price bars saved by each ticker run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
)

from pricelake.functions.numbers import finite_or_null, is_finite
from pricelake.functions.times import floor_minutes, time_literal
from pricelake.operators.grouping import max_row_per_key

MINUTE_BARS = "1m"
DAILY_BARS = "1d"
ARCHIVE_KEY = ["symbol", "resolution", "bar_ts"]
ARCHIVE_SCHEMA = (
    "symbol STRING, resolution STRING, bar_ts TIMESTAMP_NTZ, close DOUBLE, "
    "first_run TIMESTAMP_NTZ, last_run TIMESTAMP_NTZ, revised BOOLEAN, bar_id BIGINT"
)


def filter_by_run(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Return the bars or responses saved by the run that started at ``run_ts``."""
    return df.filter(col("run_ts") == time_literal(run_ts))


def select_pricing_bars(bars: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Select the latest minute bar per run and symbol, falling back to the latest daily bar.

    All columns are kept, so the result can be re-aggregated with additional bars. ``also_by`` adds
    grouping columns derived from the run, so later filters on them are pushed down to the scan.
    """
    eligible_bars = bars.filter(col("resolution").isin(MINUTE_BARS, DAILY_BARS))
    return max_row_per_key(
        eligible_bars, ["run_ts", "symbol", *also_by], pricing_bar_order()
    )


def pricing_bar_order() -> list[Column | str]:
    """Return the sort keys whose maximum identifies a symbol's pricing bar within a run."""
    return [col("resolution") == MINUTE_BARS, "bar_ts", "bar_id"]


def get_last_bars(bars: DataFrame) -> DataFrame:
    """Return the pricing bars, nulling non-finite closes without falling back to earlier bars."""
    close = finite_or_null(col("close")).alias("close")
    return select_pricing_bars(bars).select(
        "run_ts", "symbol", "resolution", "bar_ts", close
    )


def get_closing_bars(bars: DataFrame) -> DataFrame:
    """Return the latest revision of the last bar with a finite close per symbol and ``value_day``.

    Daily bars are used only on days with no such minute bar.
    """
    eligible_bars = bars.filter(
        col("resolution").isin(MINUTE_BARS, DAILY_BARS) & is_finite("close")
    )
    dated_bars = eligible_bars.withColumn("value_day", to_date("bar_ts"))
    order = [col("resolution") == MINUTE_BARS, "bar_ts", "run_ts", "bar_id"]
    return max_row_per_key(dated_bars, ["symbol", "value_day"], order)


def to_archive_rows(bars: DataFrame) -> DataFrame:
    """Convert each bar with a finite close to an unrevised archive row covering a single run."""
    return bars.filter(is_finite("close")).select(
        *ARCHIVE_KEY,
        "close",
        col("run_ts").alias("first_run"),
        col("run_ts").alias("last_run"),
        lit(False).alias("revised"),
        "bar_id",
    )


def merge_archive_rows(archive_rows: DataFrame) -> DataFrame:
    """Merge archive rows into one row per bar, keeping the latest revision.

    The merge is associative, commutative and idempotent, so runs can be added in any order and
    any number of times.
    """
    is_revised = bool_or("revised") | (F.min("close") != F.max("close"))
    merged = archive_rows.groupBy(*ARCHIVE_KEY).agg(
        F.max(struct("last_run", "bar_id", "close")).alias("newest"),
        F.min("first_run").alias("first_run"),
        is_revised.alias("revised"),
    )
    return merged.select(
        *ARCHIVE_KEY,
        "newest.close",
        "first_run",
        "newest.last_run",
        "revised",
        "newest.bar_id",
    )


def resample_bars(bars: DataFrame, minutes: int = 15) -> DataFrame:
    """Resample the latest minute bar revisions into OHLC candles. ``minutes`` must divide 60."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"a candle of {minutes} minutes does not divide the hour")
    latest = merge_archive_rows(
        to_archive_rows(bars.filter(col("resolution") == MINUTE_BARS))
    )
    return latest.groupBy(
        "symbol", floor_minutes("bar_ts", minutes).alias("window_start")
    ).agg(
        min_by("close", "bar_ts").alias("open_price"),
        F.max("close").alias("high_price"),
        F.min("close").alias("low_price"),
        max_by("close", "bar_ts").alias("close_price"),
        count("*").alias("bar_count"),
    )
