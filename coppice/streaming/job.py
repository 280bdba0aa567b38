"""Base class for streaming jobs: file source, checkpointing and state store configuration."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coppice.session import session_settings
from coppice.sources.files import Location
from coppice.sources.scratch import scratch_scope
from coppice.sources.tables import SCHEMAS
from coppice.sources.versioned import VersionedTable

# Duplicates can arrive arbitrarily late, so deduplication state never expires. RocksDB keeps that
# state on disk rather than on the heap, and each batch uploads only its changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Streams one input table's Parquet files as they arrive and writes its outputs under ``folder``.

    Writes are idempotent per batch ID, so the job can be stopped at any point and restarted
    without losing or duplicating rows.
    """

    input_table: str
    output: VersionedTable

    def __init__(self, folder: Location) -> None:
        self.spark = folder.spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as deduplication across batches."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Jobs with multiple output tables must write ``output`` last."""

    def result(self) -> DataFrame:
        """Return the output written so far."""
        return self.output.read()

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available files and stop, or keep running if ``trigger_interval`` is set (e.g. ``"1 minute"``).

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
        """
        checkpoint_dir = self.folder / "checkpoint"
        if self.output.has_batch(0) and not checkpoint_dir.exists():
            raise FileNotFoundError(
                f"{checkpoint_dir} is gone, so new batches would be taken for ones already written"
            )
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table]).option(
            "recursiveFileLookup", "true"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.prepare(
            reader.parquet(str(landing_dir))
        ).writeStream.foreachBatch(self._apply)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        # A streaming query copies the session config on start, so it can be restored immediately afterwards.
        with _START_LOCK, session_settings(
            self.spark, {**STATE_STORE_CONF, **partition_conf}
        ):
            return writer.option("checkpointLocation", str(checkpoint_dir)).start()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.output.has_batch(batch_id):
            # This batch was written before the restart, but it must still be evaluated to commit its state.
            batch_df.count()
        else:
            with scratch_scope(self.spark):
                self.write_batch(batch_df, batch_id)
