"""Load, update, compact and audit the price store and the bar archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelake.functions.times import time_literal
from pricelake.operators import bars, compaction, prices, write_history
from pricelake.plans import archives, maintenance, repairs
from pricelake.queries.workspace import AS_OF, Workspace
from pricelake.sources.tables import Tables


def load_price_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the price series into a store partitioned by day and summarize each partition."""
    workspace = Workspace(spark, folder)
    return maintenance.load_prices(workspace.tables, workspace.empty_store())


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending price writes and return the updated price store."""
    workspace = Workspace(spark, folder)
    store = workspace.current_store()
    maintenance.apply_observations(
        workspace.tables.observations, store, workspace.audit
    )
    return store.read()


def compact_today(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compact the partition for the ``as_of`` date and return the updated price store."""
    store = Workspace(spark, folder).current_store()
    maintenance.compact_store(store, [as_of.date()])
    return store.read()


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compact all days into a new store, flagging each row as the daily high, low and/or last."""
    workspace = Workspace(spark, folder)
    store = workspace.empty_store().widened(compaction.ROLE_FLAGS)
    maintenance.copy_compacted(workspace.tables.prices, store)
    return store.read()


def rank_high_low_last(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run compaction, returning each row's three ranks and whether it would be removed."""
    return compaction.rank_high_low_last(Tables(spark, folder).prices)


def replay_collector_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the store as if the collector runs were replayed with compaction after each."""
    workspace = Workspace(spark, folder)
    store = workspace.empty_store()
    maintenance.rebuild_from_runs(workspace.tables.observations, store)
    return store.read()


def quarantine_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct price write with its quarantine reason, if any."""
    workspace = Workspace(spark, folder)
    outcomes = maintenance.quarantine_observations(workspace.tables, workspace.audit)
    return outcomes.all().select("seq", "security_id", "value_date", "source", "error")


def day_slice(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the stored rows for the ``as_of`` date, which the next compaction will process."""
    return prices.filter_by_day(Tables(spark, folder).prices, as_of.date())


def last_value_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest ``value_date`` for each security."""
    return prices.last_value_dates(Tables(spark, folder).prices)


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build the upsert audit trail, showing how each write affected the stored price."""
    tables = Tables(spark, folder)
    return write_history.build_price_change_log(tables.prices, tables.observations)


def prices_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return each security's point-in-time latest price at the end of each collection day."""
    return write_history.prices_as_known(Tables(spark, folder).observations)


def merge_bar_history(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the bar archive from all other runs, then merge in the run at ``as_of``."""
    workspace = Workspace(spark, folder)
    archive = archives.bar_archive(spark, workspace.path("bars"))
    is_current = col("run_ts") == time_literal(as_of)
    for run_filter in (~is_current, is_current):
        archives.archive_bars(workspace.tables.bars.filter(run_filter), archive)
    return archive.read().drop("bar_id")


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the saved one-minute bars to 15-minute candles."""
    return bars.resample_bars(Tables(spark, folder).bars)


def fill_price_gaps(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert closing bars for days on which a security had no price, and return those rows."""
    workspace = Workspace(spark, folder)
    return repairs.fill_gaps(workspace.tables, workspace.current_store(), as_of.date())


def merge_duplicate_securities(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge duplicate securities under one ID in a copy of the store and return its prices."""
    workspace = Workspace(spark, folder)
    return repairs.consolidate(
        workspace.tables, workspace.path("consolidated"), as_of.date()
    )
