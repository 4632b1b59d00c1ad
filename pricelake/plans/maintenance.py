"""Jobs that load, update and downsample the price store, rewriting only affected partitions."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, to_date

from pricelake.operators import compaction, prices
from pricelake.operators.candidates import validate_observations
from pricelake.operators.grouping import collect_distinct_days
from pricelake.operators.replay import replay_runs
from pricelake.schemas import PRICE_KEY
from pricelake.sources.day_table import DayTable
from pricelake.sources.outcomes import RunOutcomes
from pricelake.sources.scratch import materialize
from pricelake.sources.tables import Tables

logger = logging.getLogger(__name__)


class KeyViolation(ValueError):
    """Raised when a price table has a null or duplicate primary key (security and timestamp)."""


def load_prices(tables: Tables, store: DayTable) -> DataFrame:
    """Overwrite the store with the input prices and return a daily summary of the loaded data.

    The input schema and primary key are validated before anything is written. The job fails if the
    written row count does not match the input.
    """
    tables.check("security_prices")
    _check_key(tables.prices)
    expected_count = store.load(tables.prices)
    summary = materialize(summarize_by_day(store.read()))
    actual_count = summary.agg(F.sum("row_count")).first()[0] or 0
    if actual_count != expected_count:
        raise RuntimeError(
            f"the store holds {actual_count} prices after loading {expected_count}"
        )
    logger.info("loaded %d prices", expected_count)
    return summary


def summarize_by_day(prices_df: DataFrame) -> DataFrame:
    """Compute daily counts and ranges for reconciling two copies of the price series."""
    return prices_df.groupBy(to_date("value_date").alias("value_day")).agg(
        count("*").alias("row_count"),
        count_distinct("security_id").alias("security_count"),
        count_if(isnull("price_lc")).alias("null_prices"),
        F.min("value_date").alias("first_time"),
        F.max("value_date").alias("last_time"),
        F.min("price_lc").alias("min_price"),
        F.max("price_lc").alias("max_price"),
    )


def write_prices(
    store: DayTable,
    writes: DataFrame,
    precedence: Sequence[str],
    thin: Collection[date] = (),
) -> int:
    """Upsert ``writes`` and downsample the dates in ``thin`` in a single rewrite.

    Return the number of rows removed.
    """
    days = {*collect_distinct_days(writes, "value_date"), *thin}
    merged = prices.upsert_prices(store.read(days), writes, precedence)
    downsampled = compaction.compact_and_count(
        merged, None if days == set(thin) else thin
    )
    return store.replace_days(days, downsampled, tally="removed")


def apply_observations(
    observations: DataFrame, store: DayTable, audit: str
) -> dict[str, int]:
    """Upsert a backlog of price writes into the store and return reject counts by reason."""
    outcomes = RunOutcomes(store.spark, audit, "upsert")
    outcomes.write(prices.filter_invalid_writes(observations))
    write_prices(store, prices.filter_valid_writes(observations), ["seq"])
    reject_counts = outcomes.reasons()
    outcomes.finish(reject_counts)
    return reject_counts


def quarantine_observations(tables: Tables, audit: str) -> RunOutcomes:
    """Split price writes into accepted and quarantined rows, and record counts by reject reason."""
    outcomes = RunOutcomes(tables.spark, audit, "quarantine")
    outcomes.write(
        validate_observations(tables.observations, tables.master, tables.feeds)
    )
    outcomes.finish(outcomes.reasons())
    return outcomes


def compact_store(store: DayTable, days: Collection[date] | None = None) -> int:
    """Downsample the given days, or the full history, and return the number of rows removed."""
    if days is None:
        days = collect_distinct_days(store.read(), "value_date")
    downsampled = compaction.compact_and_count(store.read(days))
    rows_removed = store.replace_days(days, downsampled, tally="removed")
    logger.info("compaction of %d days removed %d rows", len(days), rows_removed)
    return rows_removed


def copy_compacted(history: DataFrame, store: DayTable) -> int:
    """Load a downsampled copy of ``history`` into ``store`` and return the number of rows removed.

    The role flag columns are also written if the store's schema includes them.
    """
    rows_removed = history.count() - store.load(
        materialize(compaction.high_low_last(history))
    )
    logger.info("compaction of the history removed %d rows", rows_removed)
    return rows_removed


def rebuild_from_runs(observations: DataFrame, store: DayTable) -> int:
    """Overwrite the store with the result of replaying the collection runs in order."""
    row_count = store.load(materialize(replay_runs(observations)))
    logger.info("replay rebuilt %d prices", row_count)
    return row_count


def _check_key(prices_df: DataFrame) -> None:
    has_null_key = isnull("security_id") | isnull("value_date")
    violation = (
        prices_df.groupBy(*PRICE_KEY)
        .count()
        .filter(has_null_key | (col("count") > 1))
        .first()
    )
    if violation:
        raise KeyViolation(
            f"the key must be filled and unique, but found {violation.asDict()}"
        )
