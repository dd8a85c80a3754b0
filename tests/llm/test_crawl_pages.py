"""Tests for page extraction. All pages, responses and archives, including the corrupted ones, are synthetic."""

import gzip
import random
import zlib

import pyarrow as pa
import pytest

from dealmill.llm.__main__ import main
from dealmill.llm.crawl_pages import extract_pages, decode_page
from dealmill.llm.warc import read_warc, write_warc
from tests.llm.corpora import random_text
from tests.support import assert_same_rows, make_df, values

PAGE = "<p>Café prices rise by 5 €.</p>"
BODY = PAGE.encode()


def chunked(content: bytes, chunk_size: int = 11) -> bytes:
    chunks = [
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    ]
    return b"".join(
        b"%X;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")
    )


def record(
    record_id: str,
    warc_type: str,
    http_headers: str,
    payload: bytes = b"",
    refers_to: str = "",
) -> bytes:
    block = (
        http_headers.replace("|", "\r\n").encode() + b"\r\n\r\n" + payload
        if http_headers
        else b""
    )
    fields = f"WARC-Type: {warc_type}|WARC-Record-ID: <{record_id}>|WARC-Target-URI: {record_id}|WARC-Refers-To: <{refers_to}>"
    header = f"WARC/1.0|{fields}|Content-Type: application/http|Content-Length: {len(block)}||".replace(
        "|", "\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


ENCODED_RESPONSES = {
    "plain": (BODY, "", ""),
    "chunked": (chunked(BODY), "chunked", "utf-8"),
    "both": (chunked(gzip.compress(BODY)), "gzip,chunked", ""),
    "two members": (
        gzip.compress(BODY[:7]) + gzip.compress(BODY[7:]) + b"\n",
        "x-gzip",
        "",
    ),
    "wrapped": (zlib.compress(BODY), "deflate", ""),
    "bare": (zlib.compress(BODY, wbits=-15), "identity, deflate", ""),
    "brotli": (chunked(pa.compress(BODY, "brotli", asbytes=True)), "br,chunked", ""),
    "zstandard": (pa.compress(BODY, "zstd", asbytes=True), "zstd", ""),
    "undone by the crawler": (BODY, "gzip,chunked", ""),
    "superset": (PAGE.encode("cp1252"), "", "iso-8859-1"),
    "marked": (PAGE.encode("utf-16"), "", "koi8-r"),
    "no charset": (BODY, "", "base64"),
}


@pytest.mark.parametrize("way", ENCODED_RESPONSES)
def test_all_encodings_decode_to_same_page(way):
    assert decode_page(*ENCODED_RESPONSES[way]) == (PAGE, None)


def test_meta_charset_is_used_only_without_valid_http_charset():
    page = '<META http-equiv="content-type" content="text/html; charset=KOI8-R">Цены'
    assert decode_page(page.encode("koi8-r"), "", "unheard-of") == (page, None)
    assert decode_page(page.encode(), "", "utf8") == (page, None)
    assert decode_page(b'<meta charset="UTF-16">', "", "") == (
        '<meta charset="UTF-16">',
        None,
    )


def test_undecodable_payloads_return_error_codes_without_raising():
    assert decode_page(BODY, "compress", "") == (None, "unknown_encoding")
    assert decode_page(chunked(BODY)[:30], "chunked", "") == (None, "broken_encoding")
    for encoding, codec in {"gzip": "gzip", "br": "brotli", "zstd": "zstd"}.items():
        compressed = pa.compress(BODY, codec, asbytes=True)
        assert decode_page(compressed[:-9], encoding, "") == (None, "broken_encoding")
        assert [
            decode_page(compressed, encoding, "", len(BODY) - delta)[1]
            for delta in (0, 1)
        ] == [None, "too_large"]
    rng = random.Random(1)
    for payload, encodings, _ in list(ENCODED_RESPONSES.values()) * 300:
        corrupted = (
            payload[: rng.randrange(40)]
            + rng.randbytes(2)
            + payload[rng.randrange(40) :]
        )
        text, error = decode_page(
            corrupted,
            encodings,
            rng.choice(["utf-7", "idna", "utf-32", "gb2312", "punycode"]),
        )
        assert (text is None) != (error is None) and (text or "").encode() is not None


def test_third_party_crawl_yields_one_row_per_page_and_revisit(spark, tmp_path):
    html_headers = "HTTP/1.1 200 OK|content-TYPE: Text/HTML"
    encoding_headers = "|Content-Encoding: GZIP|Transfer-Encoding: chunked"
    records = [
        record("asked", "request", "GET / HTTP/1.1"),
        record(
            "coded",
            "response",
            f'{html_headers}; charset="latin1"{encoding_headers}',
            chunked(gzip.compress(PAGE.encode("cp1252"))),
        ),
        record(
            "untyped", "response", "HTTP/2 200|X-Crawler-Content-Encoding: br", BODY
        ),
        record(
            "picture", "response", "HTTP/1.1 200 OK|Content-Type: image/png", b"\x89PNG"
        ),
        record(
            "gone", "response", "HTTP/1.1 404 Not Found|Content-Type: text/html", BODY
        ),
        record(
            "unknown", "response", f"{html_headers}|Content-Encoding: compress", b"\x1b"
        ),
        record("unchanged", "revisit", "HTTP/1.1 304 Not Modified", refers_to="coded"),
        record("headless", "revisit", "", refers_to="coded"),
        record("orphan", "revisit", html_headers, refers_to="elsewhere"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    main(
        [
            "pages_of_crawl",
            "--data",
            f"{tmp_path}/*.warc.gz",
            "--out",
            f"{tmp_path}/pages",
        ]
    )
    decoded_rows = [
        (url, PAGE, None) for url in ("coded", "untyped", "unchanged", "headless")
    ]
    expected = [
        *decoded_rows,
        ("unknown", None, "unknown_encoding"),
        ("orphan", None, "missing_original"),
    ]
    pages_df = spark.read.parquet(f"{tmp_path}/pages")
    assert_same_rows(values(pages_df, "url", "html", "problem"), expected)
    assert len(set(values(pages_df, "page_id"))) == len(expected)


@pytest.mark.parametrize("count", [0, 12])
def test_warc_round_trip_preserves_pages_and_ids(spark, tmp_path, count):
    pages = [
        (
            page_id,
            f"http://site/{page_id}",
            [None, PAGE, random_text(1, 400)][page_id % 3],
        )
        for page_id in range(count)
    ]
    write_warc(
        make_df(spark, "page_id bigint, url string, html string", pages),
        f"{tmp_path}/archives",
    )
    result_df = extract_pages(read_warc(spark, f"{tmp_path}/archives"))
    assert values(result_df, "page_id", "url", "html", "problem") == [
        (*page[:2], page[2] or "", None) for page in pages
    ]
