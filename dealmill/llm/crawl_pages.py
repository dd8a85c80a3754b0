"""Extract HTML pages from WARC records. Raw HTTP payloads may be chunked, compressed and in any charset."""

import codecs
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    regexp_extract,
    rlike,
    substring_index,
    trim,
    when,
    xxhash64,
)

from dealmill.functions.columns import named
from dealmill.llm.batches import ship_package
from dealmill.llm.warc import resolve_revisits
from dealmill.llm.warc_members import GZIP_MAGIC, GZIP_WBITS
from dealmill.sources.scratch import pin

MAX_INFLATED_BYTES = 256 << 20

# Media types treated as pages. A response without a Content-Type is assumed to be a page.
_PAGE_CONTENT_TYPES = ("", "text/html", "application/xhtml+xml")
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_READ_BYTES = 1 << 16
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Charsets that browsers decode using a superset encoding.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}
# Ignore UTF-16 declarations: a meta tag that is readable as ASCII can't be encoded in UTF-16.
_META_CHARSET_PATTERN = re.compile(
    rb"<meta[^<>]*charset\s*=\s*[\"']?(?!utf-?16)([\w:.-]+)", re.IGNORECASE
)
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n"
)


def extract_pages(
    records: DataFrame, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Extract each page's ``page_id``, ``url``, ``captured_at`` and ``html`` from ``read_warc`` records.

    A page is a successful HTML response, or a revisit of one. Requests, redirects, errors, other media
    types and corrupt records are dropped. Third-party records use a hash of the record id as ``page_id``,
    and records archived twice are not deduplicated. Unreadable pages are retained with a null
    ``html`` and a ``problem``: ``unknown_encoding``, ``broken_encoding``, ``too_large`` or ``missing_original``.

    Args:
        max_inflated_bytes: Maximum decompressed payload size, to guard against decompression bombs.
    """

    def decode_batch(
        payloads: pa.Array, encodings: pa.Array, charsets: pa.Array
    ) -> pa.Array:
        rows = zip(payloads, encodings.to_pylist(), charsets.to_pylist())
        pages = [
            decode_page(payload.as_py() or b"", *header_values, max_inflated_bytes)
            for payload, *header_values in rows
        ]
        return pa.array(pages, pa.struct({"html": pa.string(), "problem": pa.string()}))

    ship_package(records.sparkSession)
    is_revisit = col("record_type") == "revisit"
    content_type = _http_header("content-type")
    status_pattern = when(is_revisit, lit(r"\A(HTTP/\S+ +(2\d\d|304)|\z)")).otherwise(
        lit(r"\AHTTP/\S+ +2\d\d")
    )
    captures = records.filter(col("record_type").isin("response", "revisit")).fillna(
        {"http_head": ""}
    )
    is_page = rlike("http_head", status_pattern) & trim(
        substring_index(content_type, ";", 1)
    ).isin(*_PAGE_CONTENT_TYPES)

    header_encodings = concat_ws(
        ",", _http_header("content-encoding"), _http_header("transfer-encoding")
    )
    header_charset = regexp_extract(content_type, r"charset\s*=\s*[\"']?([\w:.-]+)", 1)
    decoded = arrow_udf(decode_batch, "html string, problem string")(
        "payload", header_encodings, header_charset
    )
    page_columns = named(
        page_id=coalesce("page_id", xxhash64("record_id")), page=decoded
    )
    pages = captures.filter(is_page).select(
        "record_type", "record_id", "refers_to", "url", "captured_at", *page_columns
    )
    problem = (
        when(isnull("page"), "missing_original")
        .otherwise(col("page.problem"))
        .alias("problem")
    )
    return resolve_revisits(pin(pages), ["page"]).select(
        "page_id", "url", "captured_at", "page.html", problem
    )


def decode_page(
    payload: bytes, encodings: str, charset: str, max_bytes: int = MAX_INFLATED_BYTES
) -> tuple[str | None, str | None]:
    """Decode a payload to ``(text, None)`` or ``(None, problem)``. ``encodings`` is in the order applied."""
    try:
        for encoding in reversed(re.findall(r"[\w-]+", encodings)):
            if encoding == "chunked":
                payload = _decode_chunked(payload)
            elif encoding in ("gzip", "x-gzip", "deflate"):
                payload = _inflated(payload, encoding, max_bytes)
            elif encoding in _ARROW_CODECS:
                payload = _decompress(payload, _ARROW_CODECS[encoding], max_bytes)
            elif encoding not in ("identity", "none"):
                return None, "unknown_encoding"
    except OverflowError:
        return None, "too_large"
    except (EOFError, OSError, zlib.error):
        return None, "broken_encoding"
    return _decode_content(payload, charset), None


def _http_header(name: str) -> Column:
    return lower(regexp_extract("http_head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1))


def _decode_chunked(payload: bytes) -> bytes:
    """Decode a chunked payload. Unchunked input passes through, as some crawlers decode it but keep the header."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(payload, position):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        position = min(header.end() + size, len(payload))
        chunks.append(payload[header.end() : position])
    if chunks:
        raise EOFError
    return payload


def _inflated(payload: bytes, encoding: str, max_bytes: int) -> bytes:
    """Decompress raw or zlib-wrapped ``deflate`` and single- or multi-member ``gzip``. Servers send all of these."""
    if encoding == "deflate":
        has_zlib_header = (
            len(payload) > 1
            and payload[0] % 16 == 8
            and int.from_bytes(payload[:2]) % 31 == 0
        )
        wbits = zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
    elif payload.startswith(GZIP_MAGIC):
        wbits = GZIP_WBITS
    else:
        return payload
    content = bytearray()
    while payload:
        decompressor = zlib.decompressobj(wbits)
        content += decompressor.decompress(payload, max_bytes + 1 - len(content))
        if len(content) > max_bytes:
            raise OverflowError
        if not decompressor.eof:
            raise EOFError
        payload = (
            decompressor.unused_data
            if decompressor.unused_data.startswith(GZIP_MAGIC)
            else b""
        )
    return bytes(content)


def _decompress(payload: bytes, codec: str, max_bytes: int) -> bytes:
    content = bytearray()
    with pa.CompressedInputStream(pa.BufferReader(payload), codec) as stream:
        while chunk := stream.read(_READ_BYTES):
            content += chunk
            if len(content) > max_bytes:
                raise OverflowError
    return bytes(content)


def _decode_content(content: bytes, charset: str) -> str:
    """Decode with the first usable charset from the byte order mark, HTTP header or meta tag, else UTF-8."""
    for bom, codec in _BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            return content.decode(codec, "replace")
    text = _try_decode(content, charset)
    if text is None and (meta_match := _META_CHARSET_PATTERN.search(content)):
        text = _try_decode(content, meta_match[1].decode())
    return content.decode(errors="replace") if text is None else text


def _try_decode(content: bytes, charset: str) -> str | None:
    """Decode, or return None for an invalid charset. Replaces lone surrogates, which string columns can't store."""
    try:
        codec = codecs.lookup(charset).name
        return (
            content.decode(_CHARSET_SUPERSETS.get(codec, codec), "replace")
            .encode(errors="replace")
            .decode()
        )
    except (LookupError, UnicodeError):
        return None
