"""Base class for streaming jobs that ingest export files from an input directory."""

import logging
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gazeframe.sources.raw import SCHEMAS

log = logging.getLogger(__name__)

_CHECK_INTERVAL_SECONDS = 10


class FileStreamJob(ABC):
    """Streams incoming Parquet files for one raw table into output tables under ``folder``.

    The checkpoint is stored there too, so a new job on the same directory resumes where the previous
    one stopped. Spark then replays the interrupted micro-batch, so ``apply`` must be idempotent.
    """

    raw_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    # Spark cannot prune columns across ``foreachBatch``, so each job declares the columns it reads.
    columns: ClassVar[tuple[str, ...]] = ("*",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute'. Without one, it stops once caught up."""
        reader = self.spark.readStream.schema(SCHEMAS[self.raw_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream_df = reader.parquet(input_dir, recursiveFileLookup=True).select(
            *self.columns
        )
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.apply)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def follow(self, query: StreamingQuery) -> DataFrame:
        """Wait for the query to terminate and return the result. Warn about rows dropped by a watermark."""
        last_warned_batch_id, terminated = -1, False
        while not terminated:
            terminated = query.awaitTermination(_CHECK_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                n_dropped = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if n_dropped and progress.batchId > last_warned_batch_id:
                    log.warning(
                        "batch %d is out of order: at least %d rows missed the join",
                        progress.batchId,
                        n_dropped,
                    )
                    last_warned_batch_id = progress.batchId
        return self.result()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all currently available files and return the result."""
        return self.follow(self.start(input_dir, files_per_batch))
