"""Generate variants of the source feeds that exercise edge cases in the rules."""

import csv
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dealmill.sources.feeds import FEED_SCHEMAS

UNIQUE_FEEDS = {"accounts", "contacts", "leads", "calls", "campaigns"}
# In these feeds, rows with the same id are exact duplicates.
REDELIVERED_FEEDS = {"call_trackers", "lead_activities", "product_events"}

# Synthetic strings that are deliberately malformed or hard to quote, trim and match.
EDGE_CASE_TEXT = [
    *[
        "",
        " ",
        "\t\n",
        "NULL",
        "%",
        "_",
        "__%_",
        "a%e",
        "o_k",
        "\\",
        "a\\%",
        "(.*",
        "@",
        " 7 ",
        "٤٢",
    ],
    *[
        'say "hi", twice',
        "two\r\nlines\n",
        "ends in\r",
        " Padded　",
        "😀 Büro 工房",
        "{name}",
        "a|b",
    ],
]
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_TEXT,
    pa.int64(): [0, -1, 200, 2000, -2001, 2**40],
    pa.float64(): [float("nan"), -0.5, 1e-9, 1e21],
    pa.date32(): [date.min, date.max],
    # The snapshot time, one microsecond later, a time in the daylight saving gap, and a sentinel value.
    pa.timestamp("us"): [
        datetime(2025, 1, 1),
        datetime(2025, 1, 1, 0, 0, 0, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime.min,
    ],
}


def write_empty_copy(source: Path, target: Path) -> None:
    for feed in FEED_SCHEMAS:
        pq.write_table(
            pq.read_schema(source / f"{feed}.parquet").empty_table(),
            target / f"{feed}.parquet",
        )


def write_edge_case_copy(source: Path, target: Path, seed: int = 7) -> None:
    """Copy the feeds in random row order, adding nulls, edge cases, foreign key skew and duplicate rows and keys."""
    rng = random.Random(seed)
    for feed in FEED_SCHEMAS:
        table = pq.read_table(source / f"{feed}.parquet")
        source_rows = table.to_pylist()
        preserve_id = feed in UNIQUE_FEEDS | REDELIVERED_FEEDS
        fields = list(table.schema)[1 if preserve_id else 0 :]
        hot_keys = {
            name: table[name].drop_null()[0].as_py()
            for name in table.column_names[1:]
            if name.endswith("_id")
        }
        rows = [_perturb_row(row, fields, hot_keys, rng) for row in source_rows]
        if feed in REDELIVERED_FEEDS:
            rows_by_id = {row[table.column_names[0]]: row for row in rows}
            rows = [rows_by_id[row[table.column_names[0]]] for row in rows]
        if feed not in UNIQUE_FEEDS:
            rows += rng.sample(rows, len(source_rows) // 10)
        if not preserve_id:
            rows += [
                _perturb_row(row, fields[1:], {}, rng)
                for row in rng.sample(rows, len(source_rows) // 3)
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{feed}.parquet"
        )


def _perturb_row(
    row: dict, fields: list[pa.Field], hot_keys: dict[str, int], rng: random.Random
) -> dict:
    perturbed = dict(row)
    for field in fields:
        draw = rng.random()
        if draw < 0.05:
            perturbed[field.name] = None
        elif draw < 0.12 and field.type in EDGE_CASE_VALUES:
            perturbed[field.name] = rng.choice(EDGE_CASE_VALUES[field.type])
        elif draw < 0.45 and field.name in hot_keys:
            perturbed[field.name] = hot_keys[field.name]
    return perturbed


def write_csv_feeds(source: Path, target: Path) -> None:
    """Write the feeds as CSV files to simulate a source system export."""
    for feed in FEED_SCHEMAS:
        table = pq.read_table(source / f"{feed}.parquet")
        with (target / f"{feed}.csv").open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [table.column_names, *(row.values() for row in table.to_pylist())]
            )
