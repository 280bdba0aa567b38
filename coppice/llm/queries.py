"""Ready-made corpus jobs: each applies one operator to a whole table in a folder and reports on every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from coppice.llm import (
    decontamination,
    language,
    line_dedup,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
    warc,
)
from coppice.llm.kernels.mentions import ToxicityModel
from coppice.llm.training import held_out, labelled
from coppice.sources.scratch import resolve_output_folder
from coppice.sources.tables import read_with_file_schema

# The number of folds and the fold that is held out of training.
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (3, 1)
LANGUAGE_FOLD = (4, 2)

# DuckDB SQL that states what shared_line_removal returns.
SHARED_LINE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (SELECT key, true AS dropped FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""

# DuckDB SQL that states what archive_round_trip returns.
ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, 5 * n + 1, 5))::INT + 1, 1)
                        FOR n IN range(32)], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM payloads
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say for each document whether it holds a benchmark item, as written or with other values, and which."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return decontamination.with_contamination(
        docs, read_with_file_schema(spark, data_dir, "benchmark")
    ).drop("text")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data as kind:start:end, with counts and a digest of the certain spans."""
    docs = _read_documents(spark, data_dir)
    found = pii.with_pii(
        docs, pii.fit_detector(pii.generate_synthetic_annotations(docs))
    )
    found = found.select(
        "doc_id",
        "spans",
        F.filter("spans", lambda span: span["certain"]).alias("certain"),
    )

    def count(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def listed(spans: str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = map(count, ("email", "ip", "card", "phone"))
    digest = sha2(listed("certain"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed("spans").alias("spans"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The toxicity model that a folder's labelled documents teach, without those held out."""
    return toxicity.fit_toxicity(
        _load_training_examples(spark, data_dir, "toxic", TOXICITY_FOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter are held out of training, to measure the model on."""
    scored = toxicity.with_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, TOXICITY_FOLD, toxicity.THRESHOLD)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and list every piece with a checksum of its ids."""
    return packing.pack_documents(_read_documents(spark, data_dir)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that ten documents share, and give each document's counts and the digest of what is left."""
    cleaned = line_dedup.drop_shared_lines(_read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a third are held out of training, to measure the model on."""
    model = quality.fit_quality(
        _load_training_examples(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _select_predictions(
        quality.with_quality(_read_documents(spark, data_dir), model), QUALITY_FOLD, 0.5
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC, storing equal ones once, and list the records as they are read back."""
    folder = resolve_output_folder(spark, output_dir, "warc")
    warc.write_archives(
        read_with_file_schema(spark, data_dir, "pages"), str(folder / "archives")
    )
    records = warc.index_archives(
        spark, str(folder / "archives"), str(folder / "index")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every document's main language; a quarter are held out of training, to measure the model on."""
    docs = _read_documents(spark, data_dir)
    spare = held_out(*LANGUAGE_FOLD)
    named = language.with_language(docs, language.fit_language(docs.where(~spare)))
    return named.select(
        "doc_id",
        spare.alias("held_out"),
        "lang_pred",
        "score",
        size("segments").alias("n_segments"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each document its SimHash and the least id that fingerprints within three bits lead to."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_file_schema(spark, data_dir, "documents")


def _load_training_examples(
    spark: SparkSession, data_dir: str, label: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_with_file_schema(spark, data_dir, "labels").where(~held_out(*fold))
    return labelled(_read_documents(spark, data_dir), labels, label)


def _select_predictions(
    scored: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(*fold).alias("held_out"), "score", predicted
    )
