"""Read the input tables with their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.session import task_slots


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def scan_table(
    spark: SparkSession, path: str, schema: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table with an explicit schema, optionally selecting only ``columns``."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def check_schema(
    actual_schema: StructType, expected_schema: str, table_name: str
) -> None:
    """Raise ``SchemaError`` unless every declared column is present with its declared type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(expected_schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) nothing) LIMIT 0"
    )


class Tables:
    """A catalog of the jobs' input tables.

    Each table is read from ``<base_dir>/<name>.parquet`` unless ``locations`` overrides it with
    another path or a DataFrame, such as one read over JDBC. With ``strict``, each table's schema is
    validated before it is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        strict: bool = False,
        **locations: str | DataFrame,
    ):
        unknown_tables = locations.keys() - schemas.TABLES.keys()
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self._folder = base_dir
        self._strict = strict
        self._locations = locations

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        if self._strict:
            self.check(name)
        source = self._locate(name)
        schema = schemas.TABLES[name]
        if isinstance(source, DataFrame):
            return source.select(*StructType.fromDDL(schema).names)
        return scan_table(self.spark, source, schema)

    def check(self, name: str) -> None:
        """Validate a table's schema, since missing or mistyped columns could read as nulls."""
        source = self._locate(name)
        if not isinstance(source, DataFrame):
            source = self.spark.read.parquet(source)
        check_schema(source.schema, schemas.TABLES[name], name)

    def replacing(self, **locations: str | DataFrame) -> "Tables":
        """Return a copy with the given table locations overridden."""
        return Tables(
            self.spark, self._folder, self._strict, **{**self._locations, **locations}
        )

    @property
    def master(self) -> DataFrame:
        """The security master."""
        return self.read("security_master")

    @property
    def prices(self) -> DataFrame:
        """The stored price series."""
        return self.read("security_prices")

    @property
    def log(self) -> DataFrame:
        """The effective-dated security parameters."""
        return self.read("security_parameter_log")

    @property
    def distributions(self) -> DataFrame:
        """The distributions paid by each security."""
        return self.read("security_distributions")

    @property
    def values(self) -> DataFrame:
        """The metrics, such as earnings and book value."""
        return self.read("security_values")

    @property
    def observations(self) -> DataFrame:
        """The log of price writes."""
        return self.read("observations")

    @property
    def bars(self) -> DataFrame:
        """The historical price bars saved by the ticker runs."""
        return self.read("bars")

    @property
    def symbols(self) -> DataFrame:
        """The currency that the bar source reports for each symbol."""
        return self.read("symbols")

    @property
    def feeds(self) -> DataFrame:
        """The configured document sources."""
        return self.read("feeds")

    @property
    def terms(self) -> DataFrame:
        """The terms to extract from each term-rate feed."""
        return self.read("terms")

    @property
    def payloads(self) -> DataFrame:
        """The raw feed responses."""
        return spread(self.read("payloads"), "payload_id")

    def _locate(self, name: str) -> str | DataFrame:
        if name in self._locations:
            return self._locations[name]
        if self._folder is None:
            raise ValueError(f"no location is known for the table {name}")
        return f"{self._folder}/{name}.parquet"


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` only if it has too few partitions to use half of the task slots.

    Web pages compress so well that a few file splits can require a lot of parsing.
    """
    num_slots = task_slots(df.sparkSession)
    needs_repartition = 2 * df.rdd.getNumPartitions() < num_slots
    return df.repartition(num_slots, partition_key) if needs_repartition else df
