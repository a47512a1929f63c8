"""Base class for streaming jobs with a file source and exactly-once updates to stored tables.

Reviews can arrive months late and must still be counted, so no watermark could ever evict a term's
state. Per-term aggregates are therefore kept in stored tables rather than in Spark's state store.
Each micro-batch is written under its own version, which makes replays after a restart idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from termlens.sources import storage
from termlens.sources.replay import DEFAULT_DELIVERIES, replay_by_arrival

LINE_SCHEMA = "line_id BIGINT, arrived_at TIMESTAMP_NTZ, raw_line STRING"
REVIEW_SCHEMA = "category STRING, review_text STRING, reviewed_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ"
EDIT_SCHEMA = """edit_id BIGINT, review_id BIGINT, edit_kind STRING, category STRING,
    review_text STRING, edited_at TIMESTAMP_NTZ"""


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables share one folder and must be kept together."""

    input_format = "parquet"
    input_schema: str
    output_mode = "append"
    max_batch_bytes = 256 << 30

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame before it reaches `foreachBatch`."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, version: int) -> None:
        """Process a micro-batch. Versions start at 1.

        Must be idempotent: a retry completes any unfinished work without repeating the rest.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result of all micro-batches processed so far from storage."""

    def watch(self, input_path: str, max_files: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of the files that arrive under `input_path`, recursively.

        Each micro-batch is limited to `max_files` if given, otherwise to `max_batch_bytes`. This
        bounds the work lost on a failure.
        """
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        else:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.load(input_path, self.input_format)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an `interval`, it processes available data and stops."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch, batch_id: self.update(batch, batch_id + 1))
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_path: str) -> None:
        """Process all new files under `input_path`, blocking until done."""
        self.start(self.watch(input_path)).awaitTermination()

    def backfill(
        self, history: DataFrame, num_deliveries: int = DEFAULT_DELIVERIES
    ) -> DataFrame:
        """Replay a historical table through the job in `arrived_at` order and return the result.

        Rows are written to the job's `inbox` subfolder, which can then serve as the live source.
        Calling this again resumes an interrupted backfill.
        """
        input_path = f"{self.folder}/inbox"
        if storage.exists(self.spark, input_path):
            self.catch_up(input_path)
        required_columns = dict.fromkeys(
            [*StructType.fromDDL(self.input_schema).names, "arrived_at"]
        )
        for _ in replay_by_arrival(
            history.select(*required_columns),
            input_path,
            self.input_format,
            num_deliveries,
        ):
            self.catch_up(input_path)
        return self.result()
