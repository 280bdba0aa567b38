"""Streaming job that maintains the latest value of each logged metric."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coppice.operators.figures import current_entries
from coppice.operators.relational import extend
from coppice.sources.files import Location
from coppice.sources.versioned import KeyedTable
from coppice.streaming.job import StreamJob

_SCHEMA = (
    "run_id bigint, model_name string, metric string, entry_id bigint, written_at timestamp_ntz, "
    "metric_text string, metric_value double"
)


class MetricStore(StreamJob):
    """Upserts entries into ``latest``. Only the latest entry per key is kept, so no deduplication state is needed."""

    input_table = "metric_entries"

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.output = KeyedTable(folder / "latest", _SCHEMA, current_entries)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.merge(extend(batch_df, metric_value="double(NULL)"), batch_id)
