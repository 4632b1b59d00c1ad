"""Resolve current values from the effective-dated parameter log.

A row is *live* until its end date has passed. Its start date is used only for ordering, so a
future-dated row is live and takes precedence. Live rows are ranked by latest start date, then by
highest value; nulls rank last in both.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when


def is_live(as_of: Column | date) -> Column:
    """Check whether a log row has no end date or ends on or after ``as_of``."""
    return col("valid_to").isNull() | (col("valid_to") >= lit(as_of))


def entry() -> Column:
    """Return a log row as a struct that sorts in order of precedence."""
    return struct("valid_from", "parameter_value")


def effective_entry(parameter_id: int) -> Column:
    """Aggregate a group to the effective entry for one parameter, or null if it has none."""
    return F.max(when(col("parameter_id") == parameter_id, entry()))


def filter_live_parameters(
    parameter_log: DataFrame, parameter_id: int, as_of: date, value: str | None = None
) -> DataFrame:
    """Return the live rows of one parameter, optionally filtered by value. Duplicates are kept."""
    live_rows = parameter_log.filter(
        (col("parameter_id") == parameter_id) & is_live(as_of)
    )
    return (
        live_rows
        if value is None
        else live_rows.filter(col("parameter_value") == value)
    )


def current_parameters(parameter_log: DataFrame, as_of: date) -> DataFrame:
    """Return the effective entry and live row count for each security and parameter."""
    return (
        parameter_log.filter(is_live(as_of))
        .groupBy("security_id", "parameter_id")
        .agg(F.max(entry()).alias("entry"), count("*").alias("live_rows"))
        .select(
            "security_id",
            "parameter_id",
            "entry.parameter_value",
            "entry.valid_from",
            "live_rows",
        )
    )


def get_current_values(
    parameter_log: DataFrame, as_of: date, **parameters: int
) -> DataFrame:
    """Pivot the named parameters to columns for each security with a live row for any of them."""
    value_cols = [
        effective_entry(parameter_id)["parameter_value"].alias(name)
        for name, parameter_id in parameters.items()
    ]
    live_rows = parameter_log.filter(
        col("parameter_id").isin(*parameters.values()) & is_live(as_of)
    )
    return live_rows.groupBy("security_id").agg(*value_cols)


def select_parameter_values(parameter_log: DataFrame) -> DataFrame:
    """Select security, parameter and value from all rows, including expired rows and duplicates."""
    return parameter_log.select("security_id", "parameter_id", "parameter_value")
