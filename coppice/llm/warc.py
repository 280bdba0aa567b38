"""Write web pages as WARC archives and read archives that may be corrupt.

The reader validates every gzip member and record. When validation fails, it resumes at the next valid
member or version line and reports the skipped bytes as a gap. The same recovery applies within a
multi-record member, such as an archive compressed as a single gzip stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, nullif, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from coppice.kernels.raw_files import open_file
from coppice.limits import ConfigLimit
from coppice.llm.frames import SizedFrame, lookup_join
from coppice.llm.kernels.batches import slice_by_bytes
from coppice.llm.kernels.warc_records import (
    ENTRY_SCHEMA,
    gzip_member,
    to_record_batches,
    build_page_record,
    scan_archive,
)
from coppice.sources.files import Location

# Maximum archive size that Spark loads in full. Larger archives are streamed through Arrow's file systems.
ARCHIVE_BYTES = ConfigLimit("spark.coppice.archiveBytes", 128 << 20)

_GAP_COLUMNS = ("file", "offset", "n_bytes", "inner_offset", "inner_bytes", "damage")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    records_per_file: int = 20_000,
    captured_at: datetime | None = None,
    gzip_level: int = 3,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``.warc.gz`` files in a new directory.

    Each record is a separate gzip member whose payload is the UTF-8 page, or empty if null. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the largest id is written as a response
    and the others as revisits of it. Duplicate rows produce duplicate records, null ids sort lowest,
    and a null URL is written as ``about:blank``. Other columns are ignored. Only digests are
    aggregated, and Spark's commit protocol keeps files from failed tasks out of the output.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = pages.select(col("page_id").cast("bigint"), "url", payload)
    digest = unhex(sha2("payload", 256))
    by_digest = pages.where(length("payload") >= min_revisit_bytes).groupBy(
        digest.alias("content")
    )
    responses = (
        by_digest.agg(F.max("page_id").alias("page_id"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    records = lookup_join(
        pages,
        digest,
        SizedFrame.store(responses, 64),
        "refers_to",
        spread=col("page_id"),
    )
    records = records.withColumn("refers_to", nullif("refers_to", "page_id"))
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["payload"]):
                members = [
                    gzip_member(build_page_record(**page, date=date), gzip_level)[:-1]
                    for page in batch[chunk].to_pylist()
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    # The text sink writes bytes unchanged, and its line separator restores each member's trailing zero byte.
    members = records.mapInArrow(encode, "member binary").select(
        col("member").cast("string")
    )
    members.write.options(maxRecordsPerFile=records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    target = Location(pages.sparkSession, output_dir)
    for part_file in target.glob("part-*.txt"):
        part_file.move_to(target / f"{part_file.name.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession,
    input_dir: str,
    pattern: str = "*.{warc,warc.gz}",
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read a directory of plain or compressed archives, returning one row per valid record and one per gap.

    Every row has ``file``, ``offset`` and ``n_bytes``. A gap adds only ``damage``, the first check
    that failed. A record has ``record_type``, ``record_id``, ``url``, ``date``, ``payload``,
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1), plus ``page_id`` and ``refers_to`` if
    written by ``write_archives``. A revisit has no payload but carries the size and digest of the
    original. Records larger than ``max_record_bytes`` are reported as gaps. Empty files and
    directories produce no rows. Files are read in parallel, each by a single task in bounded memory.

    A gzip member can be any size. Its rows share its byte range in the file, and ``inner_offset`` and
    ``inner_bytes`` locate them in the decompressed content. A truncated or corrupt member is reported
    as a gap. If it contains multiple records that are ``verified`` by a block digest, those are also
    returned, with the gap's byte range.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(input_dir)
    )
    is_small = col("length") <= ARCHIVE_BYTES.get(spark)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else open_file(path)
                ) as file:
                    yield from to_record_batches(
                        scan_archive(path, file, max_record_bytes)
                    )

    large_files = files.where(~is_small).select(
        "path", lit(None).cast("binary").alias("content")
    )
    return (
        files.where(is_small)
        .select("path", "content")
        .union(large_files)
        .mapInArrow(scan, from_arrow_schema(ENTRY_SCHEMA))
    )


def index_archives(spark: SparkSession, input_dir: str, index_dir: str) -> DataFrame:
    """Index archives into a new directory in a single pass and return the valid records.

    ``entries`` stores all rows without their payloads, and ``quarantine`` logs each gap as JSON.
    """
    entries = read_archives(spark, input_dir).drop("payload")
    target = Location(spark, index_dir)
    entries.write.parquet(str(target / "entries"))
    entries = spark.read.schema(entries.schema).parquet(str(target / "entries"))
    gaps = entries.where("damage IS NOT NULL").select(*_GAP_COLUMNS)
    gaps.write.json(str(target / "quarantine"))
    return entries.where("damage IS NULL").drop("damage")
