"""Persist the accepted rows, rejected rows and metrics of each job run."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from pricelake.sources.files import Location, safe_overwrite_writer
from pricelake.sources.tables import empty_table, scan_table

logger = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.ddl"
_REPORT_FILE = "_report.json"


class RunOutcomes:
    """The results of a single job run, stored in ``<base_dir>/<job>/<run>/``.

    These are the Parquet partitions ``outcome=accepted`` and ``outcome=rejected`` and, once the run
    has finished, its report. Rerunning with the same job and run overwrites them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, job: str, run: str = "all"):
        self.spark = spark
        self._name = f"{job}/{run}"
        self._folder = Location(spark, base_dir) / self._name

    def write(self, df: DataFrame) -> None:
        """Write ``df`` in a single pass, partitioned by whether ``error`` is null."""
        outcome = when(isnull("error"), "accepted").otherwise("rejected")
        writer = safe_overwrite_writer(
            df.withColumn("outcome", outcome), self._folder.path
        )
        writer.partitionBy("outcome").save(partitionOverwriteMode="static")
        schema_ddl = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
        (self._folder / _SCHEMA_FILE).create(schema_ddl)

    def accepted(self) -> DataFrame:
        """Return the rows without an error."""
        return self._read("accepted")

    def rejected(self) -> DataFrame:
        """Return the rows with an error."""
        return self._read("rejected")

    def all(self) -> DataFrame:
        """Return the union of accepted and rejected rows."""
        return self.accepted().unionByName(self.rejected())

    def reasons(self) -> dict[str, int]:
        """Count the rejected rows by reason."""
        return dict(sorted(self.rejected().groupBy("error").count().collect()))

    def finish(self, report: Mapping[str, int]) -> None:
        """Log and save the run's metrics, marking the run as finished."""
        logger.info("%s: %s", self._name, dict(report))
        (self._folder / _REPORT_FILE).create(json.dumps(dict(report)))

    def report(self) -> dict[str, int] | None:
        """Return the run's metrics, or None if it has not finished."""
        report_file = self._folder / _REPORT_FILE
        return json.loads(report_file.read_text()) if report_file.exists() else None

    def _read(self, outcome: str) -> DataFrame:
        schema = (self._folder / _SCHEMA_FILE).read_text()
        partition_dir = self._folder / f"outcome={outcome}"
        if not partition_dir.exists():
            return empty_table(self.spark, schema)
        return scan_table(self.spark, partition_dir.path, schema)
