"""Check stored tables for consistency with the security master and business key uniqueness."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    nullif,
    to_date,
    trim,
    when,
)

from pricelake.functions.text import upper_code
from pricelake.operators.joins import lookup
from pricelake.sources.tables import Tables


@dataclass(frozen=True)
class _TableCheckSpec:
    """The columns to check in a table.

    ``key`` is the business key excluding ``security_id``, and ``value`` is the value column.
    ``dated_by`` is the date column, set only for tables that have a currency.
    """

    name: str
    key: tuple[str, ...]
    value: str
    dated_by: str | None


_TABLE_CHECK_SPECS = (
    _TableCheckSpec("security_prices", ("value_date",), "price_lc", "value_date"),
    _TableCheckSpec(
        "security_parameter_log",
        ("parameter_id", "valid_from"),
        "parameter_value",
        None,
    ),
    _TableCheckSpec(
        "security_distributions", ("ex_date", "distribution_type"), "amount", "ex_date"
    ),
    _TableCheckSpec(
        "security_values", ("value_date", "parameter_id"), "metric_value", "value_date"
    ),
)


def integrity_report(tables: Tables) -> DataFrame:
    """Return one row per table with counts of orphaned records, duplicate keys and null values."""
    master_ids = tables.master.select("security_id", lit(True).alias("known"))

    def sum_or_zero(column: Column | str, alias: str) -> Column:
        return coalesce(F.sum(column), lit(0)).alias(alias)

    def build_table_report(spec: _TableCheckSpec) -> DataFrame:
        counts_by_key = (
            tables.read(spec.name)
            .groupBy("security_id", *spec.key)
            .agg(count("*").alias("rows"), count_if(isnull(spec.value)).alias("nulls"))
        )
        counts_by_security = counts_by_key.groupBy("security_id").agg(
            sum_or_zero("rows", "rows"),
            sum_or_zero("nulls", "nulls"),
            count("*").alias("keys"),
        )
        is_orphan = isnull("known")
        return counts_by_security.join(master_ids, "security_id", "left").agg(
            lit(spec.name).alias("table_name"),
            sum_or_zero("rows", "row_count"),
            sum_or_zero(when(is_orphan, col("rows")), "orphan_rows"),
            count_if(is_orphan).alias("orphan_securities"),
            sum_or_zero(col("rows") - col("keys"), "surplus_rows"),
            sum_or_zero("nulls", "null_values"),
        )

    return reduce(DataFrame.unionByName, map(build_table_report, _TABLE_CHECK_SPECS))


def currency_mismatches(tables: Tables) -> DataFrame:
    """Summarise prices, distributions and metrics whose currency differs from the security master.

    Case and surrounding spaces are ignored. A missing currency on either side is not a mismatch.
    """
    currency = nullif(upper_code(trim("currency")), lit(""))

    def select_currencies(spec: _TableCheckSpec) -> DataFrame:
        table_name = lit(spec.name).alias("table_name")
        day = to_date(spec.dated_by).alias("day")
        return tables.read(spec.name).select(
            table_name, "security_id", currency.alias("currency"), day
        )

    actual_currencies = (
        reduce(
            DataFrame.unionByName,
            (select_currencies(spec) for spec in _TABLE_CHECK_SPECS if spec.dated_by),
        )
        .groupBy("table_name", "security_id", "currency")
        .agg(
            count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    expected_currencies = tables.master.select(
        "security_id", currency.alias("master_currency")
    )
    return (
        lookup(actual_currencies, expected_currencies, "security_id", "inner")
        .filter(col("currency") != col("master_currency"))
        .select(
            "table_name",
            "security_id",
            "currency",
            "master_currency",
            "row_count",
            "first_day",
            "last_day",
        )
    )
