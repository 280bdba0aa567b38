"""One-hot encoding with levels learned from training rows only.

Trees do not need it: they split on levels directly, and a level absent from their training rows
is never a split candidate. The encoder names and indexes the features and provides input for other estimators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from coppice.errors import LeakageError
from coppice.functions.literals import array_of, literal, map_values
from coppice.operators.relational import aggregate, extend
from coppice.settings import FOLDS
from coppice.sources.tables import create_small_table
from coppice.spec import (
    CALLS,
    LABEL,
    CategoricalColumn,
    DataSpec,
    Feature,
    NumericColumn,
)


def level_counts_expr(spec: DataSpec, condition: str = "true") -> str:
    """Build an array aggregate: the number of rows matching ``condition``, followed by their count per level."""
    predicates = [
        f"{column.name} = {literal(level)}"
        for column in spec.categories
        for level in column.levels
    ]
    return array_of(
        f"count_if({condition} AND {predicate})" for predicate in ("true", *predicates)
    )


@dataclass(frozen=True)
class Encoder:
    """A fitted one-hot encoder: training row counts per categorical level, and the numeric column names."""

    levels: Mapping[str, Mapping[str, int]]
    numbers: tuple[str, ...]
    train_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, spec: DataSpec = CALLS) -> Encoder:
        """Learn which of the allowed levels occur in ``train_df``, in one pass without a shuffle."""
        ((counts,),) = train_df.selectExpr(level_counts_expr(spec)).collect()
        return cls.from_counts(counts, spec)

    @classmethod
    def from_counts(cls, counts: Sequence[int], spec: DataSpec = CALLS) -> Encoder:
        """Build an encoder from the result of ``level_counts_expr``."""
        train_rows, *level_counts = counts
        levels: dict[str, dict[str, int]] = {
            column.name: {} for column in spec.categories
        }
        for feature, n_rows in zip(spec.features, level_counts):
            if n_rows:
                levels[feature.column][feature.level] = n_rows
        return cls(levels, tuple(column.name for column in spec.numbers), train_rows)

    @property
    def features(self) -> list[Feature]:
        indicators = [
            Feature(name, level)
            for name, levels in self.levels.items()
            for level in levels
        ]
        return indicators + [Feature(name) for name in self.numbers]

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def require_without(self, *columns: str) -> None:
        """Raise ``LeakageError`` if any of these columns is a model input."""
        leaked = sorted(set(columns) & {*self.levels, *self.numbers})
        if leaked:
            raise LeakageError(f"These columns must not be features: {leaked}")

    def as_spec(self) -> DataSpec:
        """Return a spec of the predictors, restricted to the learned levels."""
        categories = (
            CategoricalColumn(name, tuple(levels))
            for name, levels in self.levels.items()
            if levels
        )
        return DataSpec((*categories, *map(NumericColumn, self.numbers)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a sparse vector: ``n_features``, ascending ``indices`` and their non-zero values in ``amounts``.

        A null or unseen level sets no indicator; ``unseen_columns`` counts these values per row.
        """
        feature_index = {feature: index for index, feature in enumerate(self.features)}
        slot_exprs = {
            name: map_values(
                name,
                {level: feature_index[Feature(name, level)] for level in levels},
                "-1",
            )
            for name, levels in self.levels.items()
        }
        indexed_df = extend(
            df, **{f"{name}_slot": sql for name, sql in slot_exprs.items()}
        )
        indices = [f"{name}_slot" for name in slot_exprs]
        indices += [
            f"IF({name} = 0, -1, {feature_index[Feature(name)]})"
            for name in self.numbers
        ]
        values = [f"double({name}_slot >= 0)" for name in slot_exprs] + [
            f"double({name})" for name in self.numbers
        ]
        return indexed_df.selectExpr(
            *df.columns,
            f"{len(feature_index)} AS n_features",
            f"{' + '.join(['0', *(f'int({name}_slot < 0)' for name in slot_exprs)])} AS unseen_columns",
            f"array_remove({array_of(indices)}, -1) AS indices",
            f"array_remove({array_of(values)}, 0D) AS amounts",
        )

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its level's training row count (the total for numeric features)."""
        records = (
            {
                "feature_index": index,
                "feature_name": feature.name,
                "column_name": feature.column,
                "category": feature.level,
                "train_rows": (
                    self.train_rows
                    if feature.level is None
                    else self.levels[feature.column][feature.level]
                ),
            }
            for index, feature in enumerate(self.features)
        )
        schema = "feature_index int, feature_name string, column_name string, category string, train_rows bigint"
        return create_small_table(spark, records, schema)

    def to_document(self) -> dict[str, Any]:
        return {
            "categories": [
                {"column": name, "levels": dict(levels)}
                for name, levels in self.levels.items()
            ],
            "numbers": list(self.numbers),
            "train_rows": self.train_rows,
            "feature_names": self.feature_names,
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Encoder:
        levels = {
            entry["column"]: dict(sorted(entry["levels"].items()))
            for entry in document["categories"]
        }
        return cls(levels, tuple(document["numbers"]), document["train_rows"])


def audit_encoding(
    encoder: Encoder, df: DataFrame, feature_names: Sequence[str]
) -> dict[str, bool]:
    """Check that the label is not a feature, and that the train and test encodings match a stored feature list."""
    split_stats = aggregate(
        encoder.transform(df.where("side IN ('train', 'test')")),
        ["side"],
        "max(n_features) AS width",
        "coalesce(max(array_max(indices)), -1) AS last_index",
    ).collect()
    dimensions_match = all(
        stats.last_index < stats.width == len(feature_names) for stats in split_stats
    )
    return {
        "label_not_in_raw_features": LABEL not in (*encoder.levels, *encoder.numbers),
        "label_not_in_encoded_features": LABEL not in feature_names,
        "feature_names_unique": len(set(feature_names)) == len(feature_names),
        "sides_share_columns": dimensions_match
        and encoder.feature_names == list(feature_names),
    }


def build_fold_vocabularies(
    train_df: DataFrame, spec: DataSpec = CALLS, n_folds: int = FOLDS
) -> DataFrame:
    """Build each fold's encoder vocabulary. Levels that occur only in the validation fold get a null index."""
    column_names = [column.name for column in spec.categories]
    level_counts = aggregate(
        train_df.unpivot("fold", column_names, "column_name", "category"),
        ["column_name", "category"],
        "count(*) AS n_rows",
        f"{array_of(f'count_if(fold = {fold})' for fold in range(n_folds))} AS per_fold",
    )
    fold_counts = level_counts.selectExpr(
        "*", "posexplode(per_fold) AS (fold, validation_rows)"
    )
    window = f"PARTITION BY fold ORDER BY array_position({literal(column_names)}, column_name), category"
    return extend(fold_counts, fitting_rows="n_rows - validation_rows").selectExpr(
        "fold",
        "column_name",
        "category",
        f"IF(fitting_rows > 0, int(count_if(fitting_rows > 0) OVER ({window})) - 1, NULL) AS feature_index",
        "fitting_rows",
        "validation_rows",
    )
