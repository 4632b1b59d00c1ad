"""The exporter's datasets, each written as JSON and read back from the files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import prices
from pricelake.plans import export
from pricelake.queries.workspace import AS_OF, Workspace
from pricelake.sources.scratch import create_scratch_folder
from pricelake.sources.tables import Tables


def export_snapshot(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export all six datasets and return row, security and null counts from each one's files."""
    workspace = Workspace(spark, folder)
    export.export_snapshot(workspace.tables, workspace.export, as_of)
    return export.describe_snapshot(workspace.tables, workspace.export, as_of)


def export_active_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Export the active instruments, sorted by name."""
    return _export_and_read_back(export.securities(Tables(spark, folder)))


def export_trailing_prices(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the last 400 days of prices, sorted by security and timestamp."""
    return _export_and_read_back(export.trailing_prices(Tables(spark, folder), as_of))


def export_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Export the latest price for each security."""
    return _export_and_read_back(export.latest_prices(Tables(spark, folder)))


def export_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Export all distributions, sorted by ex-date descending."""
    return _export_and_read_back(export.sorted_distributions(Tables(spark, folder)))


def export_metric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Export all metric values at full decimal precision, newest first."""
    return _export_and_read_back(export.sorted_metric_values(Tables(spark, folder)))


def export_parameter_log(spark: SparkSession, folder: str) -> DataFrame:
    """Export the parameter log values."""
    return _export_and_read_back(export.parameter_log(Tables(spark, folder)))


def export_price_changes(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the delta from applying pending price writes and advancing the window by one day."""
    workspace = Workspace(spark, folder)
    writes = prices.filter_valid_writes(workspace.tables.observations)
    return export.export_price_changes(
        workspace.current_store(), writes, workspace.export, as_of
    )


def _export_and_read_back(dataset: export.Dataset) -> DataFrame:
    """Write a dataset and read it back as numbered text if it is sorted, or as typed rows if not."""
    folder = create_scratch_folder(dataset.rows.sparkSession, "export")
    dataset.write(folder)
    return dataset.read_in_order(folder) if dataset.order_by else dataset.read(folder)
