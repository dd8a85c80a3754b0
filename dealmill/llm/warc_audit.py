"""Integrity checks for WARC records from ``read_warc``, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    conv,
    equal_null,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    replace,
    rpad,
    sha1,
    sha2,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label
from dealmill.llm.warc import resolve_revisits
from dealmill.sources.scratch import pin

# Most crawlers encode digests with the Base32 alphabet (RFC 4648), whereas ``conv`` uses base32hex.
_BASE32_DIGITS = "abcdefghijklmnopqrstuvwxyz234567"
_BASE32HEX_DIGITS = "0123456789abcdefghijklmnopqrstuv"


def audit_records(records: DataFrame) -> DataFrame:
    """Verify payload digests, returning ``file``, ``offset``, ``length``, ``record_id``, ``url`` and ``finding``.

    The finding is ``intact`` or ``digest_mismatch`` if the record declares an MD5, SHA-1 or SHA-256 payload
    digest in hexadecimal or Base32, and ``unchecked`` otherwise. Payloads are hashed as stored. A revisit
    record is verified against its original's payload if both use the same algorithm, and is reported as
    ``missing_original`` if the original is not found. Bytes that do not parse as a record are ``damaged``.
    Each input row produces one output row, and payloads are never shuffled.
    """
    digest_header = lower(col("headers")["warc-payload-digest"])
    algorithm = replace(substring_index(digest_header, ":", 1), lit("-"))
    digest_by_algorithm = {
        "md5": md5("payload"),
        "sha1": sha1("payload"),
        "sha256": sha2("payload", 256),
    }
    digest = coalesce(
        *(when(algorithm == name, value) for name, value in digest_by_algorithm.items())
    )
    expected = struct(
        *named(
            algorithm=algorithm,
            digest=btrim(substring_index(digest_header, ":", -1), lit(" =")),
        )
    )
    actual = struct(*named(algorithm=algorithm, digest=digest))

    id_columns = ("file", "offset", "length", "record_id", "url")
    hashed = pin(
        records.select(
            *id_columns,
            "record_type",
            "refers_to",
            "page_id",
            *named(stated=expected, actual=actual)
        )
    )
    finding_conditions = {
        "damaged": isnull("record_type"),
        "missing_original": isnull("actual"),
        "unchecked": isnull("actual.digest")
        | ~equal_null("stated.algorithm", "actual.algorithm"),
        "intact": col("stated.digest").isin(
            col("actual.digest"), _hex_to_base32(col("actual.digest"))
        ),
    }
    finding = first_matching_label(finding_conditions, "digest_mismatch").alias(
        "finding"
    )
    return resolve_revisits(hashed, ["actual"]).select(*id_columns, finding)


def _hex_to_base32(hex_digest: Column) -> Column:
    """Convert hexadecimal to unpadded Base32. Each group of ten hex digits maps to eight Base32 digits."""
    groups = regexp_extract_all(hex_digest, lit(".{1,10}"), 0)
    converted = transform(
        groups, lambda group: lpad(conv(rpad(group, 10, "0"), 16, 32), 8, "0")
    )
    digits = left(lower(array_join(converted, "")), ceil(length(hex_digest) * 4 / 5))
    return translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS)
