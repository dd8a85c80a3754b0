from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from dealmill.concurrency import map_concurrently
from dealmill.functions.dates import quarter_start
from dealmill.functions.measures import rounded_ratio
from dealmill.functions.text import (
    WHITESPACE,
    fill_template,
    grams,
    format_dollars,
    normalize_search_text,
)
from tests.support import make_df, values


def test_rounded_ratio_rounds_half_up_exactly(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(0, 420, 3)
        for denominator in (1, 8, 40, 400, 2000)
    ] + [(2**52 + 1, 2**11)]
    rounded_df = make_df(
        spark, "a bigint, b bigint", [*pairs, (1, 0), (None, 1)]
    ).select("a", "b", rounded_ratio(col("a"), col("b"), 3))
    expected = [
        (a, b, float((Decimal(a) / b).quantize(Decimal("0.001"), ROUND_HALF_UP)))
        for a, b in pairs
    ]
    assert set(values(rounded_df)) == {*expected, (1, 0, None), (None, 1, None)}


def test_formats_whole_dollars_with_thousands_separators(spark):
    amounts_df = make_df(
        spark, "amount double", [(5000.0,), (1234.99,), (-5.0,), (None,)]
    )
    assert values(
        amounts_df.select(format_dollars(col("amount")).alias("text")), "text"
    ) == [None, "$-5", "$1,234", "$5,000"]


def test_normalize_search_text_only_trims_and_lowercases(spark):
    texts_df = make_df(
        spark, "text string", [(f"{WHITESPACE}É  Завод​{WHITESPACE}",), (WHITESPACE,)]
    )
    assert values(
        texts_df.select(normalize_search_text("text").alias("text")), "text"
    ) == ["", "é  завод​"]


def test_ngrams_use_unicode_code_points(spark):
    texts_df = make_df(spark, "text string", [("a😀\nb",), ("ab",)])
    assert values(texts_df.select(grams("text", 3).alias("grams")), "grams") == [
        [],
        ["a😀\n", "😀\nb"],
    ]


def test_fill_template_substitutes_once_and_rejects_unknown_placeholders(spark):
    rendered_df = spark.range(1).select(
        fill_template("{{{a}}} and {b}", {"a": lit("{b}"), "b": lit("100%")})
    )
    assert rendered_df.first()[0] == "{{b}} and 100%"
    with pytest.raises(ValueError, match="unknown placeholder"):
        fill_template("{typo}", {"a": lit("")})


def test_quarter_start_handles_offsets_across_year_boundaries():
    assert quarter_start(date(2025, 1, 1)) == date(2025, 1, 1)
    assert quarter_start(date(2025, 3, 31), -1) == date(2024, 10, 1)
    assert quarter_start(date(2024, 8, 9), 2) == date(2025, 1, 1)


def test_map_concurrently_starts_no_new_actions_after_failure(spark):
    started_items = []

    def action(item):
        started_items.append(item)
        if item == 1:
            raise KeyError(item)

    with pytest.raises(KeyError):
        map_concurrently(spark, action, range(5), workers=1)
    assert started_items == [0, 1]
