"""Jobs that create, audit and fingerprint train/test splits."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.encoding import Encoder, audit_encoding
from coppice.operators.identity import fingerprint
from coppice.operators.profile import class_balance
from coppice.operators.splitting import audit_split, require_audit_passed, stratify
from coppice.queries.inputs import load_contacts_with_split, valid_contacts
from coppice.session import run_concurrently
from coppice.settings import FOLDS, SEED, TEST_SIZE
from coppice.sources.results import ResultStore
from coppice.sources.scratch import materialize
from coppice.sources.tables import read_table, create_small_table
from coppice.spec import LABEL, TARGET_MAPPING


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Create a reproducible train/test split with exact per-class counts and save it as ``membership``."""
    split_df = stratify(_load_labelled_ids(spark, data_dir), test_size, seed=seed)
    return ResultStore(spark, output_dir, "split").write_table(
        "membership", split_df.drop("fold")
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Create a split like ``stratified_split`` and assign the training rows to stratified folds."""
    split_df = stratify(_load_labelled_ids(spark, data_dir), folds=folds, seed=seed)
    return ResultStore(spark, output_dir, "folds").write_table("membership", split_df)


def _load_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(valid_contacts(spark, data_dir).select("row_id", LABEL))


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of all valid contacts and of the saved training and test sets."""
    return class_balance(load_contacts_with_split(spark, data_dir, how="left"))


def leakage_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Audit the saved split and its encoding, and write ``split_audit.json``. If ``strict``, raise on failure."""
    contacts_df = materialize(load_contacts_with_split(spark, data_dir, how="left"))
    store = ResultStore(spark, output_dir, "audit")
    audit_df = audit_split(contacts_df, read_table(spark, data_dir, "saved_split"))
    counts, encoder = run_concurrently(
        spark, audit_df.first, lambda: Encoder.fit(contacts_df.where("side = 'train'"))
    )
    store.write_json("features", encoder.to_document())
    encoder_doc = store.read_json("features")
    record = {
        **counts.asDict(),
        **audit_encoding(
            Encoder.from_document(encoder_doc),
            contacts_df,
            encoder_doc["feature_names"],
        ),
    }
    store.write_json("split_audit", record)
    if strict:
        require_audit_passed(record)
    return create_small_table(spark, [record], audit_df.schema.toDDL())


def experiment_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fingerprint the valid contacts and the saved split, and write ``split_manifest.json``."""
    fingerprints = fingerprint(load_contacts_with_split(spark, data_dir, how="left"))
    manifest = fingerprints.manifest(TEST_SIZE, SEED)
    ResultStore(spark, output_dir, "identity").write_json("split_manifest", manifest)
    record = {
        **fingerprints.sizes,
        **fingerprints.digests,
        **manifest["experiment_identity"],
        "encoded_features": len(fingerprints.encoder.features),
        "target_mapping": json.dumps(TARGET_MAPPING, separators=(",", ":")),
    }
    return create_small_table(
        spark,
        [record],
        (
            "dataset_rows bigint, train_rows bigint, test_rows bigint, encoded_features int, test_size double, "
            "random_state int, target_mapping string, dataset_digest string, train_digest string, test_digest string"
        ),
    )
