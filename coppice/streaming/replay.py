"""Backfill an incremental job by replaying a stored table, unchanged, in multiple batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from coppice.operators.relational import extend
from coppice.sources.files import Location
from coppice.streaming.job import StreamJob

REPLAY_BATCHES = 3
ROWS_PER_STATE_PARTITION = (25_000, 20_000_000)


def stage_batches(
    df: DataFrame, staging_dir: Location, n_batches: int = REPLAY_BATCHES
) -> list[Location]:
    """Partition rows round-robin into subdirectories of a new staging directory, in a single pass."""
    batched_df = extend(
        df, delivery=f"pmod(monotonically_increasing_id(), {n_batches})"
    )
    batched_df.write.partitionBy("delivery").parquet(str(staging_dir))
    return list(staging_dir.glob("delivery=*"))


def replay(job: StreamJob, df: DataFrame, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay ``df`` in batches, resuming the job from its checkpoint for each one, and return the job's result."""
    landing_dir = job.folder / "landing"
    backfill_id = uuid.uuid4().hex
    landing_dir.make_folder()
    n_partitions = _choose_state_partition_count(df)
    for index, batch_dir in enumerate(
        stage_batches(df, job.folder / "staging" / backfill_id, n_batches)
    ):
        batch_dir.move_to(landing_dir / f"{backfill_id}-{index}")
        job.start(str(landing_dir), state_partitions=n_partitions).awaitTermination()
    return job.result()


def _choose_state_partition_count(df: DataFrame) -> int:
    """Use one state partition per core, unless that would put too few or too many rows in each."""
    n_rows, (min_rows, max_rows) = df.count(), ROWS_PER_STATE_PARTITION
    return max(
        min(df.sparkSession.sparkContext.defaultParallelism, n_rows // min_rows),
        n_rows // max_rows,
        1,
    )
