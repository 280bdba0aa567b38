"""Streaming jobs for call records: ingestion, daily profiling and monthly model monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coppice.functions.rates import percent
from coppice.functions.validity import (
    all_columns_valid,
    invalid_column_names,
    count_unknown_categories,
)
from coppice.operators.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    with_rate_metrics,
)
from coppice.operators.relational import aggregate, extend
from coppice.operators.routing import Scorer
from coppice.sources.files import Location
from coppice.sources.tables import SCHEMAS
from coppice.sources.versioned import KeyedTable, VersionedTable
from coppice.spec import CALLS, LABEL
from coppice.streaming.job import StreamJob

_IS_DATED_AND_VALID = f"called_at IS NOT NULL AND {all_columns_valid(CALLS)}"


class ContactIngestion(StreamJob):
    """Deduplicates records and appends valid ones to ``clean``, the rest to ``quarantine`` with ``bad_columns``."""

    input_table = "contacts"

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.output = VersionedTable(folder / "clean", SCHEMAS["contacts"])
        self.quarantine = VersionedTable(
            folder / "quarantine", f"{SCHEMAS['contacts']}, bad_columns array<string>"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return extend(
            stream_df.dropDuplicates(["row_id"]),
            bad_columns=invalid_column_names(CALLS),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.quarantine.append(batch_df.where("size(bad_columns) > 0"), batch_id)
            self.output.append(
                batch_df.where("size(bad_columns) = 0").drop("bad_columns"), batch_id
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        accepted_df = self.output.read().selectExpr(
            "row_id", "true AS accepted", "array() AS bad_columns"
        )
        return accepted_df.unionByName(
            self.quarantine.read().selectExpr(
                "row_id", "false AS accepted", "bad_columns"
            )
        )


class DailyProfile(StreamJob):
    """Aggregates volume, class balance, unknown values and duration per call date, with no cutoff for late data."""

    input_table = "contacts"
    _TOTALS = {
        "n_rows": "sum",
        "yes_rows": "sum",
        "unknown_values": "sum",
        "min_duration": "min",
        "total_duration": "sum",
        "max_duration": "max",
    }

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        schema = (
            "call_date date, n_rows bigint, yes_rows bigint, unknown_values bigint, "
            "min_duration bigint, total_duration double, max_duration bigint"
        )
        self.output = KeyedTable(folder / "days", schema, self._add_up, compact_every=1)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        calls_df = stream_df.where(_IS_DATED_AND_VALID).selectExpr(
            "row_id",
            "date(called_at) AS call_date",
            "1 AS n_rows",
            f"int({LABEL} = 'yes') AS yes_rows",
            f"{count_unknown_categories(CALLS)} AS unknown_values",
            "duration AS min_duration",
            "double(duration) AS total_duration",
            "duration AS max_duration",
        )
        return calls_df.dropDuplicates(["row_id"]).drop("row_id")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.output.read().selectExpr(
            "call_date",
            "n_rows",
            "yes_rows",
            f"{percent('yes_rows', 'n_rows')} AS yes_percent",
            "unknown_values",
            "min_duration",
            "total_duration / n_rows AS mean_duration",
            "max_duration",
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            f"{agg_func}({name}) AS {name}" for name, agg_func in self._TOTALS.items()
        ]
        return aggregate(df, ["call_date"], *agg_exprs)


class ModelMonitor(StreamJob):
    """Maintains confusion matrix counts for each saved tree by calendar month of the call."""

    input_table = "contacts"
    _KEYS = ("model_name", "month_start")

    def __init__(self, folder: Location, trees_df: DataFrame) -> None:
        super().__init__(folder)
        self.scorer = Scorer(trees_df)
        schema = "model_name string, month_start date, tn bigint, fp bigint, fn bigint, tp bigint"
        self.output = KeyedTable(
            folder / "months", schema, self._add_up, compact_every=1
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        calls_df = stream_df.where(_IS_DATED_AND_VALID).selectExpr(
            "row_id",
            "trunc(date(called_at), 'month') AS month_start",
            f"int({LABEL} = 'yes') AS y_true",
            *CALLS.predictor_names,
        )
        return calls_df.dropDuplicates(["row_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.merge(
            confusion_counts(
                self.scorer.score(batch_df, ["month_start", "y_true"]), self._KEYS
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return with_rate_metrics(self.output.read()).drop("error_rate")

    def _add_up(self, df: DataFrame) -> DataFrame:
        return aggregate(
            df, self._KEYS, *(f"sum({cell}) AS {cell}" for cell in CONFUSION_CELLS)
        )
