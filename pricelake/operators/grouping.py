"""Aggregations that combine rows map-side, so a hot key never overloads a single task."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_date


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    used_cols = {*keys, *(name for name in order_by if isinstance(name, str))}
    other_cols = [name for name in df.columns if name not in used_cols]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("winner")
    )
    return max_rows.selectExpr(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def collect_distinct_days(df: DataFrame, time_col: str) -> list[date]:
    """Collect a timestamp column's sorted distinct dates. Size is bounded by the date range."""
    days = df.select(to_date(time_col).alias("day")).dropna().distinct()
    return sorted(row.day for row in days.collect())
