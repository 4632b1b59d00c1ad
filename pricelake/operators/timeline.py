"""Convert the parameter log into non-overlapping validity intervals for point-in-time lookups."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    isnull,
    lag,
    lead,
    length,
    lit,
    nullif,
    struct,
    when,
)

from pricelake.operators.parameters import entry

_KEY = ["security_id", "parameter_id"]
_BASE_DATE = date.min
_OPEN_END_DAY = (date.max - date.min).days + 1


def build_parameter_timeline(log: DataFrame) -> DataFrame:
    """Return one row per contiguous date range in which a parameter has the same effective value.

    Where rows overlap, the latest start date takes precedence, then the greatest value, so an older
    row applies again after a newer one expires. Rows with a null start date, or an end before their
    start, are ignored. ``last_day`` is null for an open-ended range.
    """
    intervals = log.select(
        *_KEY,
        _day_number(col("valid_from")).alias("first"),
        coalesce(_day_number(col("valid_to")), lit(_OPEN_END_DAY)).alias("last"),
        entry().alias("entry"),
    ).filter(col("first") <= col("last"))

    window = Window.partitionBy(*_KEY).orderBy("day")
    effective_value = when(col("entry").isNotNull(), struct("entry.parameter_value"))
    changes = (
        _resolve_effective_entries(intervals)
        .withColumn(
            "changes", ~effective_value.eqNullSafe(lag(effective_value).over(window))
        )
        .filter("changes")
        .withColumn("last", lead("day").over(window) - 1)
    )
    return changes.filter(effective_value.isNotNull()).select(
        *_KEY,
        date_add(_base_date(), "day").alias("first_day"),
        date_add(_base_date(), nullif("last", lit(_OPEN_END_DAY))).alias("last_day"),
        "entry.parameter_value",
    )


def _resolve_effective_entries(intervals: DataFrame) -> DataFrame:
    """Return the maximum valid entry on each interval's start day and on the day after its end.

    A range join of days to intervals would be quadratic for a frequently updated parameter, so this
    uses a centred interval tree. An interval's ``level`` is the highest bit in which its endpoints
    differ. They then lie in adjacent blocks of ``2**level`` days: the interval covers the even
    block from its start day onwards and the odd block up to its end day. Within a block, the
    effective entry is therefore a running maximum towards the shared boundary. The cost is linear
    in the number of intervals times the number of levels in use (at most 22).
    """
    start = col("first")
    end = col("last")
    day = col("day")
    with_level = intervals.withColumn("level", length(F.bin(start.bitwiseXOR(end))) - 1)
    endpoints = with_level.select(
        *_KEY, "level", explode(array(start, end)).alias("day"), "entry"
    )
    query_points = (
        intervals.select(*_KEY, explode(array(start, end + 1)).alias("day"))
        .distinct()
        .join(with_level.select(*_KEY, "level").distinct(), _KEY)
    )
    block = call_function("shiftright", day, col("level"))
    scan_order = when(block.bitwiseAND(1) == 0, day).otherwise(-day)
    block_window = Window.partitionBy(*_KEY, "level", block).orderBy(scan_order)
    # The first aggregation leaves each key at most one row per level and calendar day, so the
    # remaining steps can share a single shuffle by key.
    return (
        endpoints.unionByName(query_points, allowMissingColumns=True)
        .groupBy(*_KEY, "level", "day")
        .agg(F.max("entry").alias("entry"), bool_or(isnull("entry")).alias("probed"))
        .repartition(*_KEY)
        .withColumn("entry", F.max("entry").over(block_window))
        .filter("probed")
        .groupBy(*_KEY, "day")
        .agg(F.max("entry").alias("entry"))
    )


def _base_date() -> Column:
    return lit(_BASE_DATE.isoformat()).cast("date")


def _day_number(day: Column) -> Column:
    return datediff(day, _base_date())
