"""The shared encoder as a Spark ML stage, so that any classifier can be cross-validated like the trees."""

from __future__ import annotations

import json
from functools import partial
from itertools import batched

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import atan, col, expr, from_json, pi
from pyspark.sql.types import StructType

from coppice.functions.literals import map_values
from coppice.operators.encoding import Encoder
from coppice.operators.metrics import (
    CONFUSION_CELLS,
    area_under_roc,
    confusion_cell_exprs,
    with_rate_metrics,
)
from coppice.operators.relational import extend, union_all
from coppice.session import run_concurrently
from coppice.settings import FOLDS
from coppice.sources.scratch import materialize, materialize_with_metrics
from coppice.sources.tables import create_small_table
from coppice.spec import CALLS, LABEL, TARGET_MAPPING, DataSpec

# Classifiers cache their training data, so folds are fitted concurrently only up to this total row count.
MAX_CONCURRENT_FIT_ROWS = 25_000_000


class EncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted ``Encoder`` that adds the sparse vector ``features`` and is saved with its pipeline."""

    document = Param(Params._dummy(), "document", "the fitted encoder as JSON")

    @property
    def encoder(self) -> Encoder:
        return Encoder.from_document(json.loads(self.getOrDefault(self.document)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Parsing its serialized form is the only built-in way to create a sparse vector from columns.
        vector_json = "to_json(struct(struct(0 AS type, n_features AS size, indices, amounts AS `values`) AS vector))"
        vector = from_json(expr(vector_json), StructType().add("vector", VectorUDT()))[
            "vector"
        ]
        return self.encoder.transform(dataset).select(
            *dataset.columns, vector.alias("features")
        )


class EncoderStage(Estimator):
    """A pipeline stage that fits an ``Encoder`` on the pipeline's training data."""

    def __init__(self, spec: DataSpec = CALLS) -> None:
        super().__init__()
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> EncoderModel:
        model = EncoderModel()
        model.set(
            model.document, json.dumps(Encoder.fit(dataset, self.spec).to_document())
        )
        return model


def build_classifier_pipeline(
    classifier: Estimator, spec: DataSpec = CALLS
) -> Pipeline:
    """Build a pipeline of the encoder followed by a classifier that uses Spark ML's default column names."""
    if not isinstance(classifier, Estimator):
        raise ValueError(
            f"The classifier must be a Spark ML estimator, not {classifier!r}"
        )
    return Pipeline(stages=[EncoderStage(spec), classifier])


def cross_validate_classifier(
    train_df: DataFrame,
    classifier: Estimator,
    spec: DataSpec = CALLS,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Compute metrics per fold, fitting both the encoder and the classifier on the other folds only.

    Folds whose encoders learn the same features share one encoded copy of the data.
    """
    spark, (encoder, estimator) = (
        train_df.sparkSession,
        build_classifier_pipeline(classifier, spec).getStages(),
    )
    labelled, sizes = materialize_with_metrics(
        train_df.selectExpr(
            "fold",
            *spec.predictor_names,
            f"{map_values(LABEL, TARGET_MAPPING)} AS label",
        ),
        **{f"fold_{fold}": f"count_if(fold = {fold})" for fold in range(n_folds)},
    )
    n_rows = sum(sizes.values())
    valid_folds = [
        fold for fold in range(n_folds) if 0 < sizes[f"fold_{fold}"] < n_rows
    ]
    models = run_concurrently(
        spark,
        *(
            partial(encoder.fit, labelled.where(f"fold != {fold}"))
            for fold in valid_folds
        ),
    )
    features_by_fold = {
        fold: tuple(model.encoder.features) for fold, model in zip(valid_folds, models)
    }
    distinct_models = dict(zip(features_by_fold.values(), models))
    encoded_dfs = {
        features: materialize(model.transform(labelled))
        for features, model in distinct_models.items()
    }

    def fit_and_predict(fold: int) -> DataFrame:
        df = encoded_dfs[features_by_fold[fold]]
        predictions = estimator.fit(df.where(f"fold != {fold}")).transform(
            df.where(f"fold = {fold}")
        )
        return predictions.select(
            "fold", "label", "prediction", _score_column(predictions).alias("score")
        )

    fold_predictions = [
        create_small_table(
            spark, [], "fold int, label int, prediction double, score double"
        )
    ]
    for fold_batch in batched(
        valid_folds, max(MAX_CONCURRENT_FIT_ROWS // max(n_rows, 1), 1)
    ):
        fold_predictions += run_concurrently(
            spark, *(partial(fit_and_predict, fold) for fold in fold_batch)
        )
    counts = extend(
        union_all(fold_predictions), yes_rows="label", no_rows="1 - label"
    ).selectExpr("*", *confusion_cell_exprs("prediction", "no_rows", "yes_rows"))
    return extend(
        with_rate_metrics(
            area_under_roc(
                counts,
                ["fold"],
                dict.fromkeys(CONFUSION_CELLS, "sum"),
                max(sizes.values()),
            )
        ),
        fitting_rows=f"{n_rows} - no_rows - yes_rows",
        validation_rows="no_rows + yes_rows",
    )


def _score_column(predictions: DataFrame) -> Column:
    """Return the positive-class probability, falling back to the margin scaled to (0, 1), then the prediction."""
    if "probability" in predictions.columns:
        return vector_to_array(col("probability"))[1]
    if "rawPrediction" in predictions.columns:
        return atan(vector_to_array(col("rawPrediction"))[1]) / pi() + 0.5
    return col("prediction")
