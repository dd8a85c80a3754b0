"""Tests for WARC reading and writing. All pages, archives and corruption cases are synthetic."""

import gzip
import random
import re
import tracemalloc
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import md5, sha1, sha256
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unix_seconds

from dealmill.llm.__main__ import main
from dealmill.llm.warc import fetch_records, resolve_revisits, read_warc, write_warc
from dealmill.llm.warc_members import GZIP_MAGIC, ArchiveReader
from dealmill.session import session_settings
from tests.llm.corpora import random_text, with_clashing_columns
from tests.support import assert_same_rows, make_df, values

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block: bytes, level: int = 6, headers: str = "") -> bytes:
    warc_header = f"WARC/1.0\r\nWARC-Type: resource\r\n{headers}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(warc_header.encode() + block + b"\r\n\r\n", level, mtime=0)


def read_by_byte_ranges(
    content: bytes, split_bytes: int
) -> list[tuple[int, int, bytes | None]]:
    """Read each split independently and return all (offset, end, block) tuples. The block is None for corrupt data."""
    return [
        (
            segment.offset,
            segment.end,
            None if segment.headers is None else segment.block,
        )
        for start in range(0, len(content), split_bytes)
        for segment in ArchiveReader(pa.BufferReader(content)).stretches(
            start, min(start + split_bytes, len(content))
        )
    ]


def read_sequentially(archive_dir: Path) -> list[tuple[dict, bytes]]:
    """Decompress each archive sequentially and return the headers and block of every record."""
    records = []
    for path in archive_dir.glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line.decode()[:-2].split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                records.append((headers, file.read(int(headers["Content-Length"]))))
                assert version == b"WARC/1.1\r\n" and file.read(4) == b"\r\n\r\n"
    return records


def test_record_is_assigned_to_split_containing_its_first_byte():
    blocks = [
        b"",
        b"one",
        GZIP_MAGIC * 5,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner"),
        b"last",
    ]
    members = [make_gzip_member(block, level=0) for block in blocks]
    content = b"".join(members)
    offsets = list(accumulate(map(len, members), initial=0))
    for start in range(len(content)):
        split_blocks = [
            segment.block
            for segment in ArchiveReader(pa.BufferReader(content)).stretches(
                start, start + 1
            )
        ]
        assert split_blocks == [
            block for block, offset in zip(blocks, offsets) if offset == start
        ]


@pytest.mark.parametrize("size", [997, 8192, 70_001, 10**7])
def test_reader_handles_nested_archives_and_records_larger_than_split(size):
    rng = random.Random(1)
    nested_archive = b"".join(
        make_gzip_member(rng.randbytes(rng.randint(0, 3000))) for _ in range(120)
    )
    blocks = [
        b"first",
        nested_archive,
        *(rng.randbytes(2000) for _ in range(60)),
        rng.randbytes(200_000),
        nested_archive,
    ]
    content = b"".join(
        make_gzip_member(block, level=i % 2 * 6) for i, block in enumerate(blocks, 1)
    )
    assert content.count(GZIP_MAGIC) > len(blocks) + 100
    assert [block for _, _, block in read_by_byte_ranges(content, size)] == blocks


@pytest.mark.parametrize("size", [1500, 50_000, 10**7])
def test_corrupt_record_is_reported_once_without_affecting_others(size):
    rng = random.Random(2)
    blocks = [rng.randbytes(3000) for _ in range(100)]
    members = [make_gzip_member(block) for block in blocks]
    members[0] = b"junk"
    members[30] = members[30][:500] + b"flipped" + members[30][507:]
    members[60] = gzip.compress(
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"
    )
    members[99] = members[99][:-20]
    ends = list(accumulate(map(len, members)))
    expected_blocks = [
        None if i in (0, 30, 60, 99) else block for i, block in enumerate(blocks)
    ]
    assert read_by_byte_ranges(b"".join(members), size) == list(
        zip([0, *ends], ends, expected_blocks)
    )


@pytest.mark.parametrize("size", [3000, 10**7])
def test_multi_record_gzip_member_yields_all_records_or_none(size):
    rng = random.Random(3)
    blocks = [rng.randbytes(rng.choice([0, 10, 20_000])) for _ in range(30)]
    uncompressed = b"".join(
        gzip.decompress(make_gzip_member(block)) for block in blocks
    )
    last_member = make_gzip_member(b"last")
    valid_member = gzip.compress(uncompressed)
    member_with_junk = gzip.compress(uncompressed + b"junk")
    assert read_by_byte_ranges(valid_member + last_member, size)[:-1] == [
        (0, len(valid_member), block) for block in blocks
    ]
    for corrupt_member in (
        member_with_junk,
        valid_member[:-8] + bytes(4) + valid_member[-4:],
    ):
        assert [
            block
            for _, _, block in read_by_byte_ranges(corrupt_member + last_member, size)
        ] == [None, b"last"]


def test_single_member_archive_is_read_with_bounded_memory():
    record = gzip.decompress(make_gzip_member(random.Random(4).randbytes(50_000)))
    content = gzip.compress(record * 1000, compresslevel=0)
    tracemalloc.start()
    count = sum(
        1 for _ in ArchiveReader(pa.BufferReader(content)).stretches(0, len(content))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 1000 and peak < len(content) / 10


def test_fetch_records_reads_by_offset_and_ignores_surrounding_bytes(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(make_gzip_member(f"{name}{n}".encode()) for n in range(40))
        )
    selected_df = read_warc(spark, str(tmp_path)).filter("string(payload) LIKE '%7'")
    expected = values(selected_df, "file", "offset", "length", "payload")
    for path in tmp_path.glob("*.warc.gz"):
        spans = [
            range(offset, offset + length)
            for file, offset, length, _ in expected
            if file.endswith(path.name)
        ]
        path.write_bytes(
            bytes(
                byte * any(position in span for span in spans)
                for position, byte in enumerate(path.read_bytes())
            )
        )

    def fetch_rows(locations: list[tuple], allow_corrupt: bool = False) -> list[tuple]:
        locations_df = make_df(
            spark, "file string, offset long, length long, payload binary", locations
        )
        return values(
            fetch_records(locations_df, allow_corrupt),
            "file",
            "offset",
            "length",
            "payload",
        )

    file, offset, length, _ = expected[0]
    assert (
        fetch_rows([*expected, *expected, (file, None, 5, None)]) == expected
        and len(expected) == 8
    )
    stale_locations = [
        (file, -1, 9, None),
        (file, 0, length, None),
        (file, offset, length + 1, None),
        (file, 10**9, 9, None),
    ]
    assert (
        fetch_rows(stale_locations, allow_corrupt=True) == stale_locations
        and fetch_rows([]) == []
    )


def test_audit_verifies_payload_digests_across_encodings(spark, tmp_path):
    def make_record(
        record_id: str, digest: str, payload: bytes = b"page", refers_to: str = ""
    ) -> bytes:
        headers = {
            "Record-ID": record_id,
            "Payload-Digest": digest,
            "Refers-To": refers_to,
        }
        member = make_gzip_member(
            payload,
            headers="".join(
                f"WARC-{key}: {value}\r\n" for key, value in headers.items() if value
            ),
        )
        return (
            gzip.compress(gzip.decompress(member).replace(b"resource", b"revisit"))
            if refers_to
            else member
        )

    sha1_digest = f"sha1:{b32encode(sha1(b'page').digest()).decode()}"
    cases = {
        "base32": ("intact", sha1_digest),
        "padded": ("intact", f"SHA-256:{b32encode(sha256(b'page').digest()).decode()}"),
        "hexadecimal": ("intact", f"md5:{md5(b'page').hexdigest().upper()}"),
        "altered": ("digest_mismatch", sha1_digest, b"Page"),
        "unstated": ("unchecked", ""),
        "unknown": ("unchecked", "other:1234"),
        "again": ("intact", sha1_digest, b"", "base32"),
        "altered again": ("digest_mismatch", sha1_digest, b"", "altered"),
        "otherwise hashed": ("unchecked", sha1_digest, b"", "padded"),
        "orphan": ("missing_original", sha1_digest, b"", "elsewhere"),
    }
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"junk" + b"".join(make_record(name, *cases[name][1:]) for name in cases)
    )
    main(
        [
            "audit_of_crawl",
            "--data",
            f"{tmp_path}/*.warc.gz",
            "--out",
            f"{tmp_path}/audit",
        ]
    )
    findings = values(spark.read.parquet(f"{tmp_path}/audit"), "record_id", "finding")
    assert_same_rows(
        findings,
        [(None, "damaged"), *((name, case[0]) for name, case in cases.items())],
    )


def test_reads_third_party_archive_and_fails_on_corruption_unless_allowed(
    spark, tmp_path
):
    headers = "warc-target-uri:\t dns:a\r\nNote: one\r\n\ttwo\r\nNote: three\r\nWARC-Date: 2024-03-10T02:30:00Z\r\n"
    member = make_gzip_member(b"a\r\n\r\nb", headers=headers)
    archive_dir = tmp_path / "two words 100%"
    archive_dir.mkdir()
    (archive_dir / "cut.warc.gz").write_bytes(member + member[:40])
    (archive_dir / "empty.warc.gz").touch()
    records_df = read_warc(spark, str(archive_dir), split_bytes=50, allow_damage=True)
    actual_df = records_df.select(
        "offset",
        "length",
        "url",
        "headers.note",
        unix_seconds("captured_at"),
        "payload",
    )
    valid_row = (0, len(member), "dns:a", "one two, three", 1710037800, b"a\r\n\r\nb")
    assert values(actual_df) == [valid_row, (len(member), 40, None, None, None, None)]
    with pytest.raises(
        Exception, match=f"bytes {len(member)} to {len(member) + 40} of .*cut.warc.gz"
    ):
        read_warc(spark, str(archive_dir)).count()


@pytest.mark.parametrize(
    "broadcast_bytes", ["10MB", "-1"], ids=["broadcast", "shuffled"]
)
def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(
    spark, tmp_path, broadcast_bytes
):
    duplicate_html = random_text(1, 400)
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    pages = [
        *(
            (page_id, f"http://copy/{page_id}", duplicate_html)
            for page_id in range(100, 160)
        ),
        *(
            (page_id, "http://limit", html)
            for page_id, html in enumerate([at_threshold, below_threshold] * 2, 10)
        ),
        *[
            (1, None, None),
            (2, "", ""),
            (3, "http://é/a b\r\nWARC-Type: forged", "\0\r\n\r\nWARC/1.1 😀"),
        ],
        *[
            (None, "http://copy/none", duplicate_html),
            (4, "http://twice", random_text(2, 300)),
            (4, "http://twice", random_text(2, 300)),
        ],
        (5, "http://long", "long " * 3_500_000),
    ]
    pages_df = (
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, pages))
        .withColumn("payload", lit("mine"))
        .repartition(3)
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        write_warc(pages_df, f"{tmp_path}/archives", datetime(2025, 1, 1, tzinfo=UTC))

    original_ids = {**dict.fromkeys([None, *range(100, 159)], 159), 10: 12}
    sanitized_urls = {1: "about:blank", 3: "http://é/a%20b%0D%0AWARC-Type:%20forged"}
    expected = [
        (
            page_id,
            sanitized_urls.get(page_id, url),
            (html or "").encode(),
            original_ids.get(page_id),
        )
        for page_id, url, html in pages
    ]
    restored_df = resolve_revisits(
        read_warc(spark, f"{tmp_path}/archives", split_bytes=9000)
    )
    assert_same_rows(
        values(restored_df, "page_id", "url", "payload", "original_page_id"), expected
    )

    raw_records = read_sequentially(tmp_path / "archives")
    responses = {
        headers["WARC-Record-ID"]: block
        for headers, block in raw_records
        if headers["WARC-Type"] == "response"
    }
    assert (
        len(raw_records) == len(pages)
        and sum(duplicate_html.encode() in block for _, block in raw_records) == 1
    )
    for headers, _ in raw_records:
        payload = responses[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ].partition(b"\r\n\r\n")[2]
        assert headers["WARC-Payload-Digest"] == f"sha1:{sha1(payload).hexdigest()}"
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", headers["WARC-Record-ID"]
        )
        assert headers["WARC-Date"] == "2025-01-01T00:00:00Z"


def test_hadoop_only_filesystem_returns_same_records_as_local(spark, tmp_path, caplog):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./mounted", tmp_path.as_uri()
    )
    pages = [
        (page_id, f"http://site/{page_id}", random_text(page_id % 7, 300))
        for page_id in range(20)
    ]
    write_warc(make_df(spark, PAGES_SCHEMA, pages), "viewfs://crawls/mounted/archives")
    viewfs_df, local_df = (
        read_warc(spark, f"{root}/archives", 999)
        for root in ("viewfs://crawls/mounted", tmp_path)
    )
    assert values(viewfs_df, "page_id", "offset", "payload") == values(
        local_df, "page_id", "offset", "payload"
    )
    assert viewfs_df.count() == len(pages) and caplog.text.count("read whole") == 1


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    write_warc(make_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/archives")
    assert resolve_revisits(read_warc(spark, f"{tmp_path}/archives")).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_warc(
            make_df(spark, PAGES_SCHEMA, [(1, "http://a", "a")]), f"{tmp_path}/archives"
        )
