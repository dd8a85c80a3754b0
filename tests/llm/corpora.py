"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names of the operators' output and intermediate columns.
CLASHING_NAMES = """
    row document fingerprint component_id leader count col rank _rank label item size offset sequence_id ids start
    length shard n_words n_hit matches item_ids contaminated kept rejected_by removed removed_lines score threshold
    lang_pred part turns odd.name
""".split()


def random_text(
    seed: int,
    num_words: int,
    per_line: int = 12,
    letters: str = "abcdefghiklmnoprstuwé",
) -> str:
    """Generate lines of random words. Texts from different seeds share only a few short words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs covering nulls, empty and very long texts, duplicate rows and a duplicate id."""
    return [
        (-7, "One"),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "two Words"),
        (
            5,
            "ÉCOLE école\xa0İstanbul 😀 \u2028 日本語\0nul <|endoftext|> it's 1,234.5 é.",
        ),
        (6, random_text(60, 60)),
        (6, random_text(60, 60)),
        (7, random_text(61, 70)),
        (7, random_text(62, 70)),
        (2**62, random_text(63, 70_000, per_line=700)),
        (None, random_text(64, 55)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text, ...) tuples, filling omitted columns with nulls."""
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, *[None] * (5 - len(row))) for row in rows]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def assert_other_columns_are_kept(
    result_df: DataFrame, added_columns: Iterable[str] = ()
) -> None:
    string_columns = {
        name for name, data_type in result_df.dtypes if data_type == "string"
    }
    assert set(CLASHING_NAMES) - set(added_columns) <= string_columns
    assert len(set(result_df.columns)) == len(result_df.columns)
