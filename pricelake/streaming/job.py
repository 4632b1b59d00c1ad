"""Base class for streaming jobs, and helpers to replay static tables through them."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from itertools import pairwise, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from pricelake.session import session_settings, task_slots


class StreamJob(ABC):
    """Base class for jobs that stream a folder of Parquet files matching ``input_schema``.

    The checkpoint and working tables are stored in ``folder``, so restarting with the same folder
    resumes the job. Spark may then redeliver the last batch, so ``apply_batch`` must be
    idempotent.
    """

    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.batches_applied = 0

    def arrivals(self, source: str, max_files: int | None) -> DataFrame:
        """Return a streaming DataFrame over the files in ``source``."""
        return read_folder_stream(self.spark, source, self.input_schema, max_files)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``foreachBatch``. A no-op by default."""
        return stream

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's output with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self, source: str, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Poll ``source`` every ``interval`` or, if unset, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # Watermarks require time-zone-aware timestamps. The cast is lossless in UTC.
        with session_settings(self.spark, {"spark.sql.session.timeZone": "UTC"}):
            return (
                self.transform(self.arrivals(source, max_files))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .foreachBatch(self._apply_and_count)
                .start()
            )

    def _apply_and_count(self, batch: DataFrame, batch_id: int) -> None:
        self.apply_batch(batch, batch_id)
        self.batches_applied += 1


def read_folder_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None
) -> DataFrame:
    """Stream the Parquet files in ``path``, reading at most ``max_files`` per batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def replay(
    job: StreamJob, df: DataFrame, position: Column, num_batches: int = 3
) -> DataFrame:
    """Replay a static table through a new job in ``num_batches`` batches and return the result.

    Batches are consecutive ranges of the numeric column ``position``. The job stops after each
    batch and resumes from its checkpoint for the next, so they are applied strictly in order.
    """
    return replay_multiple_inputs(job, {"": (df, position)}, num_batches)


def replay_multiple_inputs(
    job: StreamJob, inputs: Mapping[str, tuple[DataFrame, Column]], num_batches: int = 3
) -> DataFrame:
    """Like ``replay``, but with a table and position column for each landing subfolder."""
    source = f"{job.folder}/arrivals"
    # A stream's shuffle partition count cannot change later, so size it to the inputs up front.
    num_partitions = max(
        task_slots(job.spark), *(df.rdd.getNumPartitions() for df, _ in inputs.values())
    )
    for batches in zip_longest(
        *(_split_into_batches(*spec, num_batches) for spec in inputs.values())
    ):
        for name, batch in zip(inputs, batches):
            if batch is not None:
                batch.write.mode("append").parquet(f"{source}/{name}")
        with session_settings(
            job.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            query = job.start(source)
        query.awaitTermination()
    return job.result()


def _split_into_batches(
    df: DataFrame, position: Column, num_batches: int
) -> Iterator[DataFrame]:
    quantiles = [step / num_batches for step in range(1, num_batches)]
    bounds = (
        df.agg(percentile_approx(position, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for low, high in pairwise([None, *sorted(set(bounds or ())), None]):
        batch = df if low is None else df.filter(position >= low)
        yield batch if high is None else batch.filter(position < high)
