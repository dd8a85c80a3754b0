"""Read and write WARC 1.1 web archives, with one gzip member per record.

The reader needs no index: each task scans a byte range and reads the records that start in it.
Files are opened with PyArrow, which supports shared local paths, S3, GCS, Azure and HDFS. For file
systems that only Hadoop supports, Spark passes whole files to each task, limited to 2 GB per file.
"""

import logging
import math
import re
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    least,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmill.concurrency import map_concurrently
from dealmill.functions.columns import named
from dealmill.functions.text import fill_template
from dealmill.llm.batches import ship_package, sanitize_utf8
from dealmill.llm.documents import coalesce_empty
from dealmill.llm.warc_members import (
    BLANK_LINE,
    GZIP_WBITS,
    ArchiveReader,
    ArchiveSegment,
)
from dealmill.operators.joins import lookup_join
from dealmill.operators.ranking import first_per_key
from dealmill.sources.folders import Folder
from dealmill.sources.scratch import pin

log = logging.getLogger(__name__)

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20

# Standard WARC headers written for every record, plus a custom Page-ID header.
_COMMON_HEADERS = (
    "WARC/1.1",
    "WARC-Record-ID: {record_id}",
    "WARC-Date: {date}",
    "WARC-Target-URI: {uri}",
    "WARC-Payload-Digest: sha1:{digest}",
    "Page-ID: {page_id}",
    "Content-Type: application/http; msgtype=response",
    "Content-Length: {block_bytes}",
)
_RESPONSE_HEADERS = (*_COMMON_HEADERS, "WARC-Type: response")
_REVISIT_HEADERS = (
    *_COMMON_HEADERS,
    "WARC-Type: revisit",
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
    "WARC-Refers-To: {original_id}",
    "WARC-Refers-To-Target-URI: {original_uri}",
    "WARC-Refers-To-Date: {date}",
    "WARC-Truncated: length",
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"

_RECORD_SCHEMA = "file string, offset long, length long, headers map<string, string>, http_head string, payload binary"
_BATCH_BYTES = 8 << 20
_FETCH_BUFFER_BYTES = 64 << 10
_EMPTY_GZIP_MEMBER = zlib.compress(b"", wbits=GZIP_WBITS)
_HADOOP_PATH_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)


def write_warc(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to ``*.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. The page with the largest id,
    then URL, is written as a ``response``, and the others as ``revisit`` records that refer to it and
    have no payload. Duplicates are detected from digests alone, and pages are shuffled at most once.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort lowest.
    Line breaks, tabs and spaces in URLs are percent-encoded. Duplicate rows count as one capture but
    are all written. Other columns are ignored, and empty input produces no records.

    Args:
        captured_at: The capture timestamp for all records. Defaults to the current time.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    ship_package(spark)
    captures = _prepare_captures(pages, date, min_revisit_bytes)
    aggregates = named(
        original=F.max(struct("page_id", "uri", "record_id")), copies=count("*")
    )
    originals = (
        captures.dropna(subset="content_key")
        .groupBy("content_key")
        .agg(*aggregates)
        .where("copies > 1")
    )
    with_originals = lookup_join(
        captures, pin(originals), "content_key", spread_by="page_id"
    )

    # The text writer uses Spark's commit protocol, so failed or retried tasks leave no partial output. It
    # appends a separator to every row, so each gzip member's trailing zero byte is used as that separator.
    members = arrow_udf(_gzip_without_trailing_zero, "binary")(_serialize_record(date))
    with_originals.select(members.cast("string")).write.text(
        location, compression="none", lineSep="\0"
    )
    folder = Folder(spark, location)
    part_files = [name for name in folder.names() if name.endswith(".txt")]
    map_concurrently(
        spark,
        lambda name: folder.move(name, name.removesuffix(".txt") + ".warc.gz"),
        part_files,
    )


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    allow_damage: bool = False,
) -> DataFrame:
    """Read all records from the archives at ``path``, which can be a file, directory or glob pattern.

    Each row has the ``file``, the ``offset`` and ``length`` of its gzip member, ``record_type``,
    ``record_id``, ``url``, ``captured_at``, ``refers_to``, ``page_id`` (for ``write_warc`` output), all
    ``headers`` keyed by lowercase name, and the block split into ``http_head`` (if any) and ``payload``.
    Transfer and content encodings are not decoded. The result doesn't depend on ``split_bytes``, and an
    empty file or directory returns no rows. A file compressed as a whole rather than per record is not
    splittable: one task streams it, and its records share the same offset and length.

    Args:
        allow_damage: If True, return each corrupt byte range as a row with only ``file``, ``offset``
            and ``length`` set. By default, corrupt data fails the job.
    """
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, end, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open(file.as_py())
            ) as stream:
                segments = ArchiveReader(stream).stretches(start.as_py(), end.as_py())
                yield from _to_record_batches(
                    file.as_py(), segments, schema, allow_damage
                )

    return _described(
        _plan_file_splits(spark, path, split_bytes).mapInArrow(
            read_splits, _RECORD_SCHEMA
        )
    )


def fetch_records(byte_ranges: DataFrame, allow_damage: bool = False) -> DataFrame:
    """Read only the given byte ranges (``file``, ``offset``, ``length``), returning rows as ``read_warc`` does.

    This lets you scan a crawl once to build an index, such as record byte ranges and URLs, and then
    read only the bytes needed for later selections. PyArrow must be able to open the files.

    Duplicate ranges are read once, ranges with a null are dropped, and empty input returns no rows. Other
    columns are ignored. A range with no gzip member is treated as corrupt, as in ``read_warc``.
    """
    ship_package(byte_ranges.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, file_ranges in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            with _open(file) as stream:
                reader = ArchiveReader(stream, _FETCH_BUFFER_BYTES)
                segments = (
                    segment
                    for row in file_ranges
                    for segment in reader.stretches_at(row["offset"], row["end"])
                )
                yield from _to_record_batches(file, segments, schema, allow_damage)

    unique_ranges = pin(
        byte_ranges.select("file", "offset", "length").dropna().distinct()
    )
    num_tasks = _estimate_num_tasks(
        byte_ranges.sparkSession,
        unique_ranges.agg(F.sum("length")).first()[0] or 0,
        SPLIT_BYTES,
    )
    sorted_ranges = unique_ranges.repartitionByRange(
        num_tasks, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return _described(
        sorted_ranges.withColumn("end", col("offset") + col("length")).mapInArrow(
            read_ranges, _RECORD_SCHEMA
        )
    )


def resolve_revisits(
    records: DataFrame, restore_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``restore_columns`` and ``original_page_id`` from the record it refers to.

    These columns are null if that record is missing, and other rows are unchanged. ``records`` is scanned
    several times, so derive what you need from the payloads and ``pin`` the result first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        *named(refers_to="record_id", original_page_id="page_id"), *restore_columns
    )
    referenced_ids = pin(records.where(is_revisit).select("refers_to").distinct())
    deduped = first_per_key(
        lookup_join(originals, referenced_ids, "refers_to", "left_semi"),
        ["refers_to"],
        ["original_page_id"],
    )
    revisits = lookup_join(
        records.where(is_revisit).drop(*restore_columns), deduped, "refers_to"
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _prepare_captures(pages: DataFrame, date: str, min_revisit_bytes: int) -> DataFrame:
    uri = when(isnull("url"), "about:blank").otherwise(sanitize_utf8("url"))
    for character in "\r\n\t ":
        uri = replace(uri, lit(character), lit(quote(character)))
    payload = coalesce_empty("html").cast("binary")
    captures = pages.select(
        *named(
            page_id=col("page_id").cast("long"),
            uri=uri,
            payload=payload,
            digest=sha1(payload),
        )
    )

    # The second hash distinguishes payloads with a crafted SHA-1 collision.
    content_key = when(
        length("payload") >= min_revisit_bytes,
        concat_ws(" ", "digest", xxhash64("payload")),
    )
    record_hash = md5(concat_ws(" ", lit(date), "digest", "uri", "page_id"))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumns({"content_key": content_key, "record_id": record_id})


def _serialize_record(date: str) -> Column:
    is_revisit = col("original.record_id") != col("record_id")
    http_head = fill_template(
        _HTTP_HEADER_TEMPLATE, {"payload_bytes": length("payload")}
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        **{name: col(name) for name in ("record_id", "uri", "digest", "page_id")},
        "date": lit(date),
        "block_bytes": length(http_head) + length(body),
        "original_id": col("original.record_id"),
        "original_uri": col("original.uri"),
    }
    revisit, response = (
        fill_template("\r\n".join(lines), fields)
        for lines in (_REVISIT_HEADERS, _RESPONSE_HEADERS)
    )
    warc_header = when(is_revisit, revisit).otherwise(response).cast("binary")
    return concat(
        warc_header, lit(BLANK_LINE), http_head.cast("binary"), body, lit(BLANK_LINE)
    )


def _gzip_without_trailing_zero(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero
    (records of 16 MB or more), an empty member is appended to supply the zero.
    """
    members = (
        zlib.compress(record.as_buffer(), wbits=GZIP_WBITS) for record in records
    )
    return pa.array(
        [
            (member + _EMPTY_GZIP_MEMBER if member[-1] else member)[:-1]
            for member in members
        ],
        pa.binary(),
    )


def _described(records: DataFrame) -> DataFrame:
    get_header = col("headers").getItem
    header_columns = named(
        record_type=get_header("warc-type"),
        record_id=get_header("warc-record-id"),
        url=get_header("warc-target-uri"),
        captured_at=get_header("warc-date").try_cast("timestamp"),
        refers_to=get_header("warc-refers-to"),
        page_id=get_header("page-id").try_cast("long"),
    )
    return records.select(
        "file", "offset", "length", *header_columns, "headers", "http_head", "payload"
    )


def _estimate_num_tasks(
    spark: SparkSession, total_bytes: int, bytes_per_task: int
) -> int:
    return max(
        math.ceil(total_bytes / bytes_per_task), spark.sparkContext.defaultParallelism
    )


def _plan_file_splits(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Return input splits (``path``, ``start``, ``end``), with the file ``content`` if PyArrow can't open the files."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    total_bytes, first_file = files.agg(F.sum("length"), F.min("path")).first()
    if first_file is None or not _can_open(first_file):
        return files.select("path", *named(start=lit(0), end="length"), "content")
    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    )
    split_columns = named(
        end=least(col("start") + split_bytes, "length"),
        content=lit(None).cast("binary"),
    )
    num_tasks = _estimate_num_tasks(spark, total_bytes, max(split_bytes, SPLIT_BYTES))
    return splits.select("path", "start", *split_columns).repartition(num_tasks)


def _to_record_batches(
    file: str, segments: Iterator[ArchiveSegment], schema: pa.Schema, allow_damage: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for segment in segments:
        if segment.headers is None and not allow_damage:
            raise ValueError(
                f"bytes {segment.offset} to {segment.end} of {file} are no gzipped WARC records"
            )
        rows.append(_segment_to_row(file, segment))
        buffered_bytes += (
            len(file)
            + len(segment.block)
            + sum(map(len, (segment.headers or {}).values()))
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _segment_to_row(file: str, segment: ArchiveSegment) -> dict:
    byte_range = {
        "file": file,
        "offset": segment.offset,
        "length": segment.end - segment.offset,
    }
    if segment.headers is None:
        return byte_range
    if (
        not segment.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {**byte_range, "headers": segment.headers, "payload": segment.block}
    http_head, _, payload = segment.block.partition(BLANK_LINE)
    return {
        **byte_range,
        "headers": segment.headers,
        "http_head": http_head.decode("latin-1"),
        "payload": payload,
    }


def _can_open(file: str) -> bool:
    try:
        _open(file).close()
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "archives are read whole instead of in ranges, as PyArrow can't open %s: %s",
            file,
            error,
        )
        return False
    return True


def _open(file: str) -> pa.NativeFile:
    """Open a Hadoop path with PyArrow. Hadoop paths aren't URI-encoded and use the ``s3a`` scheme for S3."""
    scheme, host, path = _HADOOP_PATH_PATTERN.fullmatch(file).groups("")
    file_system, fs_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )
    return file_system.open_input_file(fs_path)
