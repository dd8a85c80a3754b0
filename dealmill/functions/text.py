"""Text normalisation, matching and formatting, in time linear in the length of the text."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    format_number,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    when,
)

# Unicode whitespace characters.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_search_text(text: Column | str) -> Column:
    """Lowercase and trim text, preserving accents and internal whitespace."""
    return lower(btrim(text, lit(WHITESPACE)))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"\p{IsWhite_Space}+", " ")


def non_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return when(text != "", text)


def grams(text: Column | str, size: int) -> Column:
    """Extract all character n-grams of ``size`` code points, including duplicates."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)


def to_like_pattern(pattern: str) -> str:
    """Escape backslashes in a user-supplied pattern for ``Column.like``. ``%`` and ``_`` remain wildcards."""
    return pattern.replace("\\", "\\\\")


def contains_pattern(text: Column, pattern: Column) -> Column:
    """Check whether ``text`` contains ``pattern``, where ``%`` matches any substring and ``_`` any one character.

    Atomic groups bind each ``%``-delimited segment to its earliest occurrence, which never loses a match.
    This avoids the catastrophic backtracking that a pattern with many wildcards can cause in ``like``.
    """
    escaped = regexp_replace(pattern, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    regex_body = regexp_replace(replace(escaped, lit("_"), lit(".")), "%+", ")(?>.*?")
    regex = concat(lit(r"(?s)\A(?>.*?"), regex_body, lit(")"))
    has_wildcard = pattern.contains("%") | pattern.contains("_")
    return when(has_wildcard, rlike(text, regex)).otherwise(text.contains(pattern))


def format_dollars(amount: Column) -> Column:
    """Format an amount as whole dollars, like ``$12,345``. Cents are truncated and nulls are preserved."""
    return concat(lit("$"), format_number(amount.cast("bigint"), 0))


def fill_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Replace each ``{placeholder}`` with the matching field. Braces in field values are treated literally."""
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if placeholder is None:
            continue
        if placeholder not in fields:
            raise ValueError(
                f"unknown placeholder {{{placeholder}}} in {template!r}; use one of {sorted(fields)}"
            )
        parts.append(fields[placeholder])
    return concat_ws("", *parts)
