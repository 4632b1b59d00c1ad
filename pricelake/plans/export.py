"""Export the stored tables as JSON datasets."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, desc, isnull, lit

from pricelake.operators import prices
from pricelake.operators.parameters import select_parameter_values
from pricelake.operators.securities import filter_active_securities
from pricelake.schemas import PRICE_KEY
from pricelake.sources.day_table import DayTable
from pricelake.sources.json_files import (
    JSON_LINES,
    JsonFormat,
    export_json,
    read_json,
    read_json_in_order,
)
from pricelake.sources.tables import Tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """A DataFrame to export to the subdirectory ``name``, with its sort order."""

    name: str
    rows: DataFrame
    order_by: Sequence[Column | str] = ()
    layout: JsonFormat = JSON_LINES

    def write(self, export_dir: str) -> int:
        """Overwrite this dataset in ``export_dir`` and return its row count."""
        return export_json(
            self.rows, f"{export_dir}/{self.name}", self.order_by, self.layout
        )

    def read(self, export_dir: str) -> DataFrame:
        """Read the exported rows using their original schema."""
        return self._read(read_json, export_dir)

    def read_in_order(self, export_dir: str) -> DataFrame:
        """Read the exported rows in write order, with their ``export_position``."""
        return self._read(read_json_in_order, export_dir)

    def describe(self, export_dir: str) -> DataFrame:
        """Return a summary row with the row, security and null counts of the exported files."""
        exported = self.read(export_dir)
        null_count = sum(count_if(isnull(name)) for name in exported.columns)
        return exported.agg(
            lit(self.name).alias("dataset"),
            count("*").alias("row_count"),
            count_distinct("security_id").alias("security_count"),
            null_count.alias("null_fields"),
        )

    def _read(self, reader: Callable[..., DataFrame], export_dir: str) -> DataFrame:
        path = f"{export_dir}/{self.name}"
        return reader(self.rows.sparkSession, path, self.rows.schema, self.layout)


# Each sort order ends with tie-breaker columns to avoid partition skew on a frequent name or date.


def securities(tables: Tables) -> Dataset:
    """Return the dataset of active securities, sorted by name."""
    return Dataset(
        "securities", filter_active_securities(tables.master), ["name", "security_id"]
    )


def trailing_prices(tables: Tables, as_of: datetime) -> Dataset:
    """Return the dataset of prices from the last 400 days, sorted by security and timestamp."""
    return Dataset(
        "prices", prices.filter_trailing_prices(tables.prices, as_of), PRICE_KEY
    )


def latest_prices(tables: Tables) -> Dataset:
    """Return the dataset of each security's latest price, regardless of age."""
    return Dataset("latest_prices", prices.latest_prices(tables.prices))


def sorted_distributions(tables: Tables) -> Dataset:
    """Return the dataset of all distributions, sorted by ex-date descending."""
    return Dataset(
        "distributions", tables.distributions, [desc("ex_date"), "distribution_id"]
    )


def sorted_metric_values(tables: Tables) -> Dataset:
    """Return the dataset of all metric values, sorted by value date descending."""
    sort_columns = [
        desc("value_date"),
        "security_id",
        "parameter_id",
        "metric_value",
        "currency",
    ]
    return Dataset("values", tables.values, sort_columns)


def parameter_log(tables: Tables) -> Dataset:
    """Return the dataset of parameter log values, without their validity dates."""
    return Dataset("parameter_log", select_parameter_values(tables.log))


def build_snapshot_datasets(
    tables: Tables, as_of: datetime, layout: JsonFormat = JSON_LINES
) -> list[Dataset]:
    """Build the six datasets of a full export."""
    datasets = [
        securities(tables),
        trailing_prices(tables, as_of),
        latest_prices(tables),
        sorted_distributions(tables),
        sorted_metric_values(tables),
        parameter_log(tables),
    ]
    return [replace(dataset, layout=layout) for dataset in datasets]


def export_snapshot(
    tables: Tables, export_dir: str, as_of: datetime, layout: JsonFormat = JSON_LINES
) -> dict[str, int]:
    """Write all six datasets, overwriting previous or partial output, and return their row counts.

    The writes run concurrently, so small datasets use task slots left idle by the price export.
    """

    def write_dataset(dataset: Dataset) -> int:
        return dataset.write(export_dir)

    with ThreadPoolExecutor() as pool:
        futures = {
            dataset.name: pool.submit(
                inheritable_thread_target(tables.spark)(write_dataset), dataset
            )
            for dataset in build_snapshot_datasets(tables, as_of, layout)
        }
    return {name: future.result() for name, future in futures.items()}


def describe_snapshot(
    tables: Tables, export_dir: str, as_of: datetime, layout: JsonFormat = JSON_LINES
) -> DataFrame:
    """Return one summary row per dataset, computed from the exported files."""
    summaries = (
        dataset.describe(export_dir)
        for dataset in build_snapshot_datasets(tables, as_of, layout)
    )
    return reduce(DataFrame.unionByName, summaries)


def export_price_changes(
    store: DayTable, writes: DataFrame, export_dir: str, as_of: datetime
) -> DataFrame:
    """Export and return the changes between yesterday's price export and today's.

    Yesterday's export is derived from ``store``, and today's also has ``writes`` applied. Rows that
    have aged out of the 400-day window count as removed.
    """
    changes = Dataset(
        "price_changes", prices.compute_export_changes(store.read, writes, as_of)
    )
    changes.write(export_dir)
    exported = changes.read(export_dir)
    logger.info(
        "price changes: %s", dict(exported.groupBy("change_kind").count().collect())
    )
    return exported
