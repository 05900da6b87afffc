"""Stream incoming Parquet files into tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from homeworth.session import SHUFFLE_PARTITIONS
from homeworth.sources.scratch import temporary_scratch
from homeworth.sources.tables import nan_to_null
from homeworth.sources.versioned import KeyedTable


@dataclass(frozen=True)
class FileStream:
    """The source and sink of a streaming job. Restarting with the same ``output_dir`` resumes from its checkpoint.

    Without a trigger ``interval`` such as ``"1 minute"``, the job processes the available files and stops.
    ``partitions`` overrides the session's shuffle partition count, which a stream cannot change after its first start.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    files_per_batch: int = 1000
    interval: str | None = None
    partitions: int | None = None

    @property
    def table_dir(self) -> str:
        return f"{self.output_dir}/table"

    def read(self, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return nan_to_null(
            reader.option("recursiveFileLookup", True).parquet(self.input_dir)
        )

    def keyed_table(self, keys: list[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.table_dir, keys)

    def upsert(self, totals_df: DataFrame, keys: list[str]) -> StreamingQuery:
        """Upsert a streaming aggregate. Batches write running totals, not increments, so replays are idempotent."""
        return self.merge(totals_df, keys, lambda batch_df, _table, _batch_id: batch_df)

    def merge(
        self,
        rows: DataFrame,
        keys: list[str],
        merge_fn: Callable[[DataFrame, KeyedTable, int], DataFrame],
    ) -> StreamingQuery:
        """Upsert the result of ``merge_fn(batch_df, table, batch_id)`` for each micro-batch."""
        table = self.keyed_table(keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(self.spark):
                table.upsert(merge_fn(batch_df, table, batch_id))

        return self._start(
            rows.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )

    def append(self, rows: DataFrame) -> StreamingQuery:
        """Append rows to a Parquet table. The file sink's metadata log hides files from uncommitted batches."""
        return self._start(
            rows.writeStream.format("parquet").option("path", self.table_dir)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        session_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS)
        self.spark.conf.set(SHUFFLE_PARTITIONS, self.partitions or session_partitions)
        try:
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.output_dir}/progress")
                .start()
            )
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS, session_partitions)
