"""Consolidate the rows of an instrument with multiple security IDs under a single ID.

``links`` maps ``security_id`` to ``new_id`` for every member of a group, including the first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct

from pricelake.operators.joins import lookup, size_aware_lookup
from pricelake.schemas import PRICE_COLUMNS, PRICE_KEY, PRICE_VALUES


def with_new_ids(df: DataFrame, links: DataFrame) -> DataFrame:
    """Replace ``security_id`` with its new ID where one exists, keeping all rows and duplicates."""
    joined = size_aware_lookup(df, links, "security_id")
    remapped = joined.withColumn("security_id", coalesce("new_id", "security_id"))
    return remapped.select(*df.columns)


def merge_histories(prices: DataFrame, links: DataFrame) -> DataFrame:
    """Return one price per new ID and timestamp, with ``original_id`` and a ``merged_rows`` count.

    Non-null prices take precedence, followed by the highest original ID. Only the rows of linked
    securities are aggregated.
    """
    candidate = struct(
        isnotnull("price_lc").alias("priced"), "original_id", *PRICE_VALUES
    )
    merged = (
        _remap_linked_prices(prices, links)
        .groupBy(*PRICE_KEY)
        .agg(F.max(candidate).alias("winner"), count("*").alias("merged_rows"))
        .select(*PRICE_KEY, "winner.*", "merged_rows")
    )
    unlinked = size_aware_lookup(
        prices, links, "security_id", "left_anti", salt_by="value_date"
    ).select(
        *PRICE_COLUMNS,
        col("security_id").alias("original_id"),
        lit(1).alias("merged_rows"),
    )
    return unlinked.unionByName(merged.drop("priced"))


def displaced_prices(
    prices: DataFrame, links: DataFrame, merged: DataFrame
) -> DataFrame:
    """Return the original rows discarded from ``merged``, with ``new_id`` and ``winner_id``."""
    winner_id = col("original_id").alias("winner_id")
    conflicts = merged.filter(col("merged_rows") > 1).select(*PRICE_KEY, winner_id)
    candidates = lookup(
        _remap_linked_prices(prices, links), conflicts, PRICE_KEY, "inner"
    )
    return candidates.filter(col("original_id") != col("winner_id")).select(
        col("original_id").alias("security_id"),
        "value_date",
        *PRICE_VALUES,
        col("security_id").alias("new_id"),
        "winner_id",
    )


def _remap_linked_prices(prices: DataFrame, links: DataFrame) -> DataFrame:
    return size_aware_lookup(
        prices, links, "security_id", "inner", salt_by="value_date"
    ).select(
        col("new_id").alias("security_id"),
        "value_date",
        *PRICE_VALUES,
        col("security_id").alias("original_id"),
    )
