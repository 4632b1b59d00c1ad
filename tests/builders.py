"""Test data builders. All names, prices and pages in the tests are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.sources.tables import Tables

TODAY = date(2025, 3, 14)
NAN, INF = float("nan"), float("inf")


def day(offset: int) -> date:
    """Return the date ``offset`` days from ``TODAY``."""
    return TODAY + timedelta(days=offset)


def at(minute: float = 0, days: int = 0) -> datetime:
    """Return 10:00 on ``TODAY``, offset by ``minute`` minutes and ``days`` days."""
    return datetime(2025, 3, 14, 10) + timedelta(days=days, minutes=minute)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, padding missing trailing values with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, padding missing trailing values with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_price_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a price DataFrame from (security, time, price, currency, source) tuples."""
    return make_df(spark, schemas.SECURITY_PRICES, rows)


def minute_series(
    prices: Iterable[float | None], security: int = 1, days: int = 0
) -> list[tuple]:
    """Build price rows for one security at consecutive minutes of a day."""
    return [
        (security, at(minute, days), price, "CHF", "desk")
        for minute, price in enumerate(prices)
    ]


def daily_series(
    prices: Iterable[float | None], security: int = 1, start: int = 0
) -> list[tuple]:
    """Build price rows for one security on consecutive days."""
    return [
        (security, at(0, start + n), price, "CHF", "desk")
        for n, price in enumerate(prices)
    ]


def write(
    seq: int,
    time: datetime,
    price: float | None,
    run: datetime | None = None,
    security: int = 1,
):
    """Build an observation row. The run timestamp defaults to ``time``."""
    return (seq, security, time, price, "CHF", "desk", run or time)


def tables(spark: SparkSession, **rows: Iterable[tuple]) -> Tables:
    """Build the input tables from the given rows, leaving unspecified tables empty."""
    dfs = {
        name: make_df(spark, schema, rows.get(name, ()))
        for name, schema in schemas.TABLES.items()
    }
    return Tables(spark, **dfs)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(folder: Path) -> dict[Path, int]:
    """Map each Parquet file under ``folder`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}
