"""Test that WARC archives round-trip and that only corrupted records are lost on read.

The pages are synthetic, and the archives are corrupted on purpose.
"""

from __future__ import annotations

import gzip
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from coppice.llm import queries
from coppice.llm.kernels.warc_records import (
    gzip_member,
    build_page_record,
    scan_archive,
)
from coppice.llm.warc import (
    ARCHIVE_BYTES,
    index_archives,
    read_archives,
    write_archives,
)
from coppice.session import session_settings
from coppice.sources.tables import create_small_table
from tests.helpers import (
    assert_same_rows,
    records,
    read_records,
    write_with_reference_schema,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.test_frames import NO_BROADCAST

DATE = "2020-01-01T00:00:00Z"
RECORDS = [
    build_page_record(
        n, f"http://example.org/{n}", generate_text(n, 30).encode(), None, DATE
    )
    for n in range(6)
]
PAGES = [
    {"page_id": page_id, "url": url, "html": html}
    for page_id, url, html in [
        (1, "http://example.org/a", "<p>é😀</p>"),
        (7, None, "<p>é😀</p>"),
        (3, "x\r\nWARC-Type: y z", "<p>é😀</p>"),
        (4, "", None),
        (5, "u", ""),
        (6, "u", RECORDS[0].decode()),
        (-8, "u", generate_text(1, 400_000)),
    ]
]


def scan_records(data: bytes, max_record_bytes: int = 1 << 30) -> list[dict]:
    entries = list(scan_archive("file", pa.BufferReader(data), max_record_bytes))
    byte_ranges = sorted({(entry["offset"], entry["n_bytes"]) for entry in entries})
    assert [offset for offset, _ in byte_ranges] + [len(data)] == [
        0,
        *accumulate(size for _, size in byte_ranges),
    ]
    return entries


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.booleans(),
    st.floats(0, 1),
    st.integers(0, 900),
    st.sampled_from([b"", b"\0", b"\x1f\x8b\x08", b"WARC/1.0\r\n"]),
)
@example(False, 0.375, 159, b"")
def test_recovers_all_intact_records_and_returns_no_corrupt_payloads(
    compressed, relative_offset, n_deleted, inserted_bytes
):
    chunks = [gzip_member(record, 6) if compressed else record for record in RECORDS]
    data = b"".join(chunks)
    bounds = [0, *accumulate(map(len, chunks))]
    offset = int(relative_offset * len(data))
    payloads = [
        entry["payload"]
        for entry in scan_records(
            data[:offset] + inserted_bytes + data[offset + n_deleted :]
        )
        if "damage" not in entry
    ]
    intact_ids = [
        n
        for n in range(6)
        if bounds[n + 1] <= offset or bounds[n] >= offset + n_deleted
    ]
    assert (
        {generate_text(n, 30).encode() for n in intact_ids}
        <= set(payloads)
        <= {generate_text(n, 30).encode() for n in range(6)}
    )


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"noise" * 500_000, "no version line"),
        (RECORDS[1][:60], "bad header"),
        (RECORDS[1][:-30], "wrong length"),
        (RECORDS[1][:-9] + b"?" + RECORDS[1][-8:], "wrong block digest"),
        (gzip_member(RECORDS[1], 6)[:-6] + b"\0" * 6, "corrupt member"),
        (gzip.compress(b"\0" * 200_000), "oversized member"),
        (build_page_record(1, None, b"x" * 200_000, None, DATE), "oversized record"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_ranges_report_failure_reason(damaged, reason):
    first, corrupt_range, last = scan_records(
        RECORDS[0] + damaged + RECORDS[2], 100_000
    )
    assert (first["page_id"], last["page_id"]) == (0, 2)
    assert corrupt_range == {
        "file": "file",
        "offset": len(RECORDS[0]),
        "n_bytes": len(damaged),
        "damage": reason,
    }


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.floats(0, 1),
    st.integers(0, 900),
    st.sampled_from([b"", b"\0" * 3000, b"\x1f\x8b\x08", b"WARC/1.0\r\n"]),
)
def test_single_member_gzip_recovery_matches_uncompressed(
    relative_offset, n_deleted, inserted_bytes
):
    data = b"".join(RECORDS)
    offset = int(relative_offset * len(data))
    data = data[:offset] + inserted_bytes + data[offset + n_deleted :]
    compressed, uncompressed_entries = gzip.compress(data), scan_records(data)
    # The scanner does not look for nested gzip members.
    uncompressed_entries = [
        (
            entry | {"damage": "no version line"}
            if "member" in entry.get("damage", "")
            else entry
        )
        for entry in uncompressed_entries
    ]
    assert scan_records(compressed) == [
        entry
        | {
            "offset": 0,
            "n_bytes": len(compressed),
            "inner_offset": entry["offset"],
            "inner_bytes": entry["n_bytes"],
        }
        for entry in uncompressed_entries
    ]


def test_streams_large_gzip_member_in_bounded_memory():
    sizes = [3_000_000 if n == 7 else 50_000 for n in range(1000)]
    text = generate_text(0, 20_000).encode() * 40
    compressed = gzip.compress(
        b"".join(
            build_page_record(n, None, text[:size], None, DATE)
            for n, size in enumerate(sizes)
        ),
        1,
    )
    tracemalloc.start()
    actual = [
        entry.get("damage") or entry["page_id"]
        for entry in scan_archive("file", pa.BufferReader(compressed), 100_000)
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        actual == [*range(7), "oversized record", *range(8, 1000)]
        and peak < sum(sizes) / 8
    )


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize(
    "following",
    [b"", RECORDS[0], gzip_member(RECORDS[0], 6)],
    ids=["end", "plain", "member"],
)
def test_recovers_records_before_member_truncation_exactly_once(level, following):
    page_records = [
        build_page_record(n, None, generate_text(n, 200).encode(), None, DATE)
        for n in range(1, 41)
    ]
    compressor = zlib.compressobj(level, wbits=31)
    truncated = compressor.compress(
        b"".join(page_records[:31])[:-50]
    ) + compressor.flush(zlib.Z_SYNC_FLUSH)
    entries = scan_records(truncated[:-20] + following)
    assert [entry["page_id"] for entry in entries if "damage" not in entry] == [
        *range(1, 31)
    ] + [0] * bool(following)
    assert any("damage" in entry for entry in entries)


def test_drops_records_without_digest_from_truncated_member():
    compressed = gzip.compress(
        re.sub(rb"WARC-Block-Digest: .*\n", b"", b"".join(RECORDS))
    )
    assert [entry["verified"] for entry in scan_records(compressed)] == [False] * len(
        RECORDS
    )
    assert [entry.get("damage") for entry in scan_records(compressed[:-30])] == [
        "truncated member"
    ]


def test_gzip_member_always_ends_with_zero_byte():
    record = build_page_record(1, None, b"x" * (17 << 20), None, DATE)
    assert (
        gzip_member(record, 1)[-1] == 0
        and gzip.decompress(gzip_member(record, 1)) == record
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST | {ARCHIVE_BYTES.key: "1000"}])
def test_round_trip(spark, tmp_path, settings):
    rows = [*PAGES, PAGES[0], {**PAGES[0], "page_id": None}]
    archive_dir = tmp_path / "new 100% é"
    with session_settings(spark, settings):
        pages_df = with_conflicting_columns(
            create_small_table(spark, rows, "page_id bigint, url string, html string")
        )
        write_archives(pages_df, str(archive_dir), min_revisit_bytes=1)
        actual = records(read_archives(spark, str(archive_dir)))
    revisit_ids = {1, 3, None}
    actual_counts = Counter(
        (row["page_id"], row["refers_to"], row["payload"], row["payload_bytes"])
        for row in actual
    )
    assert actual_counts == Counter(
        (
            row["page_id"],
            *((7, None) if row["page_id"] in revisit_ids else (None, payload)),
            len(payload),
        )
        for row in rows
        for payload in [(row["html"] or "").encode()]
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"\r\nWARC-Type: revisit\r\n") == 4
        and b"\r\nWARC-Type: y" not in decompressed
    )


def test_quarantines_corrupt_ranges_and_handles_empty_input(spark, tmp_path):
    write_archives(
        create_small_table(spark, [], "page_id bigint, url string, html string"),
        str(tmp_path / "in"),
    )
    assert read_archives(spark, str(tmp_path / "in")).count() == 0
    (tmp_path / "in/a.warc").write_bytes(RECORDS[0] + b"noise" + RECORDS[1])
    assert (
        index_archives(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 2
    )
    (corrupt_range,) = spark.read.json(str(tmp_path / "out/quarantine")).collect()
    assert corrupt_range.file.endswith("a.warc") and (
        corrupt_range.offset,
        corrupt_range.n_bytes,
    ) == (len(RECORDS[0]), 5)


def test_quarantine_log_reports_offset_within_gzip_member(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        gzip.compress(RECORDS[0] + b"noise" + RECORDS[1])
    )
    assert (
        index_archives(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 2
    )
    (corrupt_range,) = spark.read.json(str(tmp_path / "out/quarantine")).collect()
    assert (
        corrupt_range.offset,
        corrupt_range.inner_offset,
        corrupt_range.inner_bytes,
    ) == (0, len(RECORDS[0]), 5)


def test_recovers_records_from_archive_corrupted_after_write(spark, tmp_path):
    pages_df = spark.range(50).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(string(id), 99 + int(id)) AS html"
    )
    write_archives(pages_df.coalesce(1), str(tmp_path / "in"))
    (path,) = (tmp_path / "in").glob("*.warc.gz")
    data = path.read_bytes()
    path.write_bytes(data[:100] + bytes([data[100] ^ 255]) + data[101:])
    actual = read_archives(spark, str(tmp_path / "in")).collect()
    assert Counter(row.damage for row in actual) == {None: 49, "corrupt member": 1}


def test_round_trip_job_matches_reference_sql(spark, small_dir, tmp_path):
    data_dir = write_with_reference_schema(
        small_dir, tmp_path, "pages", [*read_records(small_dir, "pages")[10:], *PAGES]
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = (
            connection.sql(queries.ARCHIVE_ROUND_TRIP_SQL).to_arrow_table().to_pylist()
        )
    assert_same_rows(records(queries.archive_round_trip(spark, data_dir)), expected)
