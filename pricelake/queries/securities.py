"""Queries for the security master, effective-dated parameters and feed name resolution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import parameters, securities, timeline
from pricelake.quality import duplicates, names, parameter_log
from pricelake.queries.workspace import AS_OF
from pricelake.schemas import Parameter
from pricelake.sources.tables import Tables


def live_parameters(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    parameter_id: int = Parameter.DATA_SOURCE,
) -> DataFrame:
    """Return the unexpired log rows for one parameter (the data source by default)."""
    return parameters.filter_live_parameters(
        Tables(spark, folder).log, parameter_id, as_of.date()
    )


def current_parameters(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the value effective at ``as_of`` for each security and parameter."""
    return parameters.current_parameters(Tables(spark, folder).log, as_of.date())


def parameter_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the parameter log to a history of non-overlapping validity intervals."""
    return timeline.build_parameter_timeline(Tables(spark, folder).log)


def parameter_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count conflicting pairs, inverted date ranges and duplicate rows in the parameter log."""
    return parameter_log.count_parameter_conflicts(Tables(spark, folder).log)


def security_profiles(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one wide row per instrument, with its current parameters and latest price."""
    tables = Tables(spark, folder)
    return securities.security_profiles(
        tables.master, tables.log, tables.prices, as_of.date()
    )


def resolve_security_names(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve configured feed and term names to securities, flagging unknown and ambiguous ones."""
    tables = Tables(spark, folder)
    return securities.resolve_security_names(tables.feeds, tables.terms, tables.master)


def suggest_security_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest match for each configured name missing from the security master."""
    tables = Tables(spark, folder)
    return names.suggest_security_names(tables.feeds, tables.terms, tables.master)


def duplicate_security_groups(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group master rows that are transitively linked by shared identifiers, names or tickers."""
    tables = Tables(spark, folder)
    return duplicates.find_duplicate_security_groups(
        tables.master, tables.log, as_of.date()
    )
