"""One-hot encoding with categories learned from the training set of the saved split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.functions.validity import numeric_columns_not_null
from coppice.operators.encoding import Encoder, build_fold_vocabularies
from coppice.operators.quality import with_target
from coppice.queries.inputs import load_contacts_with_split, load_train_contacts
from coppice.sources.results import ResultStore
from coppice.sources.scratch import materialize
from coppice.sources.tables import read_table
from coppice.spec import POST_CALL_COLUMNS, CALLS, PRECALL


def _fit_and_save_encoder(train: DataFrame, output_dir: str | None) -> Encoder:
    encoder = Encoder.fit(train)
    ResultStore(train.sparkSession, output_dir, "encoder").write_json(
        "features", encoder.to_document()
    )
    return encoder


def onehot_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the encoded features in order and save the encoder as ``features.json``."""
    return _fit_and_save_encoder(
        load_train_contacts(spark, data_dir), output_dir
    ).vocabulary(spark)


def onehot_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the train and test rows as sparse vectors and save the encoder as ``features.json``."""
    rows = materialize(
        load_contacts_with_split(spark, data_dir).select("row_id", "side", *CALLS.names)
    )
    encoded = _fit_and_save_encoder(rows.where("side = 'train'"), output_dir).transform(
        with_target(rows)
    )
    return encoded.select(
        "row_id", "side", "target", "n_features", "indices", "amounts"
    )


def precall_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode prospects as sparse vectors, excluding call duration.

    Prospects with null numeric features are dropped. Unseen categories are encoded as all zeros.
    """
    encoder = Encoder.fit(load_train_contacts(spark, data_dir), PRECALL)
    encoder.require_without(*POST_CALL_COLUMNS)
    prospects = read_table(spark, data_dir, "prospects").where(
        numeric_columns_not_null(PRECALL)
    )
    encoded = encoder.transform(
        prospects.select("prospect_id", *PRECALL.predictor_names).distinct()
    )
    return encoded.select(
        "prospect_id", "n_features", "unseen_columns", "indices", "amounts"
    )


def fold_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary for each cross-validation fold, excluding its own rows to prevent leakage."""
    return build_fold_vocabularies(load_train_contacts(spark, data_dir))
