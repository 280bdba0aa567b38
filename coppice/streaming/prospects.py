"""Streaming job that scores new prospects as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coppice.operators.routing import precall_scorer
from coppice.sources.files import Location
from coppice.sources.versioned import VersionedTable
from coppice.streaming.job import StreamJob


class ProspectScoring(StreamJob):
    """Appends one score per prospect to ``scores``. Requires a single tree that uses only pre-call features."""

    input_table = "prospects"

    def __init__(self, folder: Location, tree: DataFrame) -> None:
        super().__init__(folder)
        self.scorer = precall_scorer(tree)
        id_type = dict(tree.dtypes)["node_id"]
        schema = f"prospect_id bigint, branch_id bigint, leaf_id {id_type}, score double, y_pred int"
        self.output = VersionedTable(folder / "scores", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["prospect_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.append(
            self.scorer.score(batch_df, ["prospect_id", "branch_id"]).drop(
                "model_name"
            ),
            batch_id,
        )
