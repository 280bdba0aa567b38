"""Text quality classification with a naive Bayes SVM (NBSVM) on binary n-gram features.

Spark counts every n-gram per class over all examples. The features are scaled by their log-count ratios,
and a linear hinge-loss model is then fitted on them by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from coppice.llm.frames import per_text
from coppice.llm.kernels.svm import (
    N_FEATURES,
    QualityModel,
    count_features,
    list_features,
)
from coppice.llm.training import bounded_sample


def fit_quality(
    examples: DataFrame,
    cost: float = 1.0,
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Train a model on ``text`` and ``label`` (1 for high quality); ``cost`` weights the hinge loss.

    The feature counts cover all examples and have a fixed size. The SVM is fitted on a sample of at
    most ``max_rows`` examples and ``max_bytes`` of text. With no examples, every text scores 0.5.
    """
    partial_counts = examples.select("text", "label").mapInArrow(
        count_features, "feature int, n_bad long, n_good long"
    )
    feature_ids, *class_counts = (
        partial_counts.groupBy("feature").sum("n_bad", "n_good").toArrow().columns
    )
    counts = np.zeros((2, N_FEATURES), np.int64)
    counts[:, feature_ids.to_numpy()] = [column.to_numpy() for column in class_counts]
    features = per_text(list_features, "array<int>").alias("features")
    sample = (
        bounded_sample(examples, max_rows, max_bytes)
        .select("example_id", "label", features)
        .toArrow()
    )
    order = np.argsort(sample["example_id"].to_numpy())
    sample_features = sample["features"].to_numpy()
    return QualityModel.fit(
        counts, sample_features[order], sample["label"].to_numpy()[order], cost
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column, the probability that the full text is high quality, without a shuffle.

    A null or empty text has no features, so its score depends only on the model's bias.
    """
    return docs.withColumn("score", per_text(model.score, "double"))
