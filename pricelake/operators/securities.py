"""Look up and enrich instruments in the security master table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from pricelake.operators.joins import lookup
from pricelake.operators.parameters import get_current_values
from pricelake.operators.prices import latest_prices
from pricelake.schemas import FeedKind, Parameter, RejectReason


def filter_active_securities(master: DataFrame) -> DataFrame:
    """Return the securities flagged as active. A null flag is treated as inactive."""
    return master.filter(col("is_active"))


def security_id_subquery(master: DataFrame, main_id: str) -> Column:
    """Return a scalar subquery for the highest ID with this public identifier (null if none)."""
    return master.filter(col("main_id") == main_id).agg(F.max("security_id")).scalar()


def resolve_security_ids(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add the highest ``security_id`` with an exact ``name`` match, and the number of matches."""
    ids_by_name = master.groupBy("name").agg(
        F.max("security_id").alias("security_id"), count("*").alias("matches")
    )
    return lookup(df, ids_by_name, "name").fillna({"matches": 0})


def resolve_security_names(
    feeds: DataFrame, terms: DataFrame, master: DataFrame
) -> DataFrame:
    """Resolve the target security for each feed, or for each term of a term-rate feed."""
    non_term_feeds = feeds.filter(col("kind") != FeedKind.TERM_RATES).select(
        "feed_id", "name"
    )
    targets = terms.unionByName(non_term_feeds, allowMissingColumns=True)
    error = when(isnull("security_id"), RejectReason.UNKNOWN_NAME).alias("error")
    return resolve_security_ids(targets, master).select(
        "feed_id", "months", "name", "security_id", "matches", error
    )


def security_profiles(
    master: DataFrame, parameter_log: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Return one wide row per instrument with its parameters on ``as_of`` and its latest price."""
    parameters = get_current_values(
        parameter_log,
        as_of,
        data_source=Parameter.DATA_SOURCE,
        ticker=Parameter.TICKER,
        export_flag=Parameter.EXPORT_FLAG,
        product=Parameter.PRODUCT,
        subgroup=Parameter.SUBGROUP,
    )
    return (
        master.select("security_id", "name")
        .join(parameters, "security_id", "left")
        .join(latest_prices(prices).drop("currency"), "security_id", "left")
    )
