"""The default as-of timestamp and scratch workspace shared by the queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from pricelake.sources.day_table import DayTable, price_store
from pricelake.sources.scratch import create_scratch_folder
from pricelake.sources.tables import Tables

# A fixed default keeps results reproducible; every query that depends on it also takes ``as_of``.
AS_OF = datetime(2025, 3, 14, 16, 0, 7)


class Workspace:
    """The input tables in ``folder`` and a new scratch folder for job output."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self._root = create_scratch_folder(spark, "workspace")
        self.audit = self.path("audit")
        self.export = self.path("export")

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch folder."""
        return f"{self._root}/{name}"

    def empty_store(self) -> DayTable:
        """Return an empty price store."""
        return price_store(self.spark, self.path("prices"))

    def current_store(self) -> DayTable:
        """Return a price store seeded with the existing price history."""
        return price_store(self.spark, self.path("prices"), history=self.tables.prices)
