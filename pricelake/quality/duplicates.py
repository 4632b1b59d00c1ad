"""Detect potential duplicates in the security master."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from pricelake.functions.text import folded, percent_decode
from pricelake.operators.components import connected_components
from pricelake.operators.joins import lookup
from pricelake.operators.parameters import get_current_values
from pricelake.schemas import Parameter


def find_duplicate_security_groups(
    master: DataFrame, log: DataFrame, day: date
) -> DataFrame:
    """Group securities that are transitively linked by a shared identifier, name or current ticker.

    Case and surrounding spaces are ignored. ``group_id`` is the smallest security ID in the group.
    """
    tickers = get_current_values(log, day, ticker=Parameter.TICKER)
    match_columns = [col("main_id"), col("name"), percent_decode(col("ticker"))]
    match_keys = (
        master.join(tickers, "security_id", "left")
        .select(
            "security_id",
            posexplode(array(*map(folded, match_columns))).alias("field", "value"),
        )
        .filter(col("value") != "")
    )
    # Linking to the smallest ID per match key connects its securities with just one edge each.
    min_ids = match_keys.groupBy("field", "value").agg(
        F.min("security_id").alias("first")
    )
    edges = lookup(match_keys, min_ids, ["field", "value"], "inner").select(
        "security_id", "first"
    )

    components = connected_components(edges).toDF("security_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = master.join(components, "security_id", "left").select(
        "security_id", coalesce("group_id", "security_id").alias("group_id")
    )
    return lookup(grouped, group_sizes, "group_id").select(
        "security_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )
