"""Suggest corrections for configured feed names that have no match in the security master."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelake.functions.text import folded
from pricelake.operators.edit_distance import find_fuzzy_matches
from pricelake.operators.grouping import max_row_per_key
from pricelake.operators.joins import lookup


def suggest_security_names(
    feeds: DataFrame, terms: DataFrame, master: DataFrame
) -> DataFrame:
    """Suggest a security within edit distance 2 for each configured name missing from the master.

    Case and surrounding spaces are ignored. The closest match is chosen, with ties broken by the
    highest security ID. Names without a suggestion are returned with nulls.
    """
    unmatched_names = (
        feeds.select("name")
        .unionByName(terms.select("name"))
        .dropna()
        .distinct()
        .join(master.select("name").distinct(), "name", "left_anti")
        .withColumn("wanted", folded("name"))
    )
    master_names = master.select(
        folded("name").alias("known"), "security_id", col("name").alias("master_name")
    ).dropna()
    unique_master_names = max_row_per_key(master_names, ["known"], ["security_id"])
    matches = find_fuzzy_matches(
        unmatched_names.select("wanted"), unique_master_names.select("known")
    )
    matches_with_ids = lookup(matches, unique_master_names, "known", "inner")
    best_matches = max_row_per_key(
        matches_with_ids, ["wanted"], [-col("distance"), "security_id"]
    )
    return lookup(unmatched_names, best_matches, "wanted").select(
        "name", "security_id", "master_name", "distance"
    )
