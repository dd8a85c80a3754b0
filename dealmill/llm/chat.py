"""Format conversations as training text: apply minimum-cost role repairs, then render a chat template.

A valid conversation is an optional system prompt, then alternating user and assistant turns, assistant last.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    desc,
    floor,
    lit,
    lower,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dealmill.errors import RecordTooLargeError
from dealmill.functions.columns import named
from dealmill.llm.batches import ship_package, sanitize_utf8
from dealmill.llm.documents import WHITESPACE
from dealmill.llm.role_repair import FINAL_STATE, RepairCosts, repair
from dealmill.operators.sequences import with_row_number

MAX_ROW_BYTES = 128 << 20
# Common aliases for the three roles in chat logs.
ROLE_ALIASES = {
    "system": ("system", "developer"),
    "user": ("user", "human"),
    "assistant": ("assistant", "bot", "model"),
}

# Per-turn overhead added to the text length when estimating row size.
_TURN_BYTES = 128
_RENDERED_SCHEMA = (
    "text string, assistant_spans array<struct<start: long, end: long>>, n_turns int, "
    "n_merged int, n_relabelled int, n_inserted int, repair_cost long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    between_merged: str = "\n\n"

    def defused(self, text: str) -> str:
        """Escape template markers in ``text`` by inserting a space into each, to prevent turn injection."""
        marker_pattern = f"{re.escape(self.opening)}|{re.escape(self.closing)}"
        return re.sub(
            marker_pattern, lambda match: f"{match[0][0]} {match[0][1:]}", text
        )


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
    max_row_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Render each conversation's turns (``conv_id``, ``turn``, ``role``, ``text``) as one valid training text.

    Output rows have ``conv_id``, ``text``, the ``assistant_spans`` to train on, ``n_turns``, a count per
    edit type and the total ``repair_cost``. Spans are in code points and cover only original assistant
    text and its closing marker, excluding relabelled text and inserted turns.

    Turns are ordered by ``turn`` (nulls last), then role and text, and deduplicated on all four columns.
    Null or unknown roles are relabelled, and null text is treated as empty. Null ids form one
    conversation. Other input columns are ignored, and empty input returns no rows.

    Args:
        part_turns: Split conversations into parts of this many turns, numbered in a ``part`` column. Each is
            repaired independently into a valid conversation, so long conversations spread across tasks.
        max_row_bytes: A larger conversation or part raises ``RecordTooLargeError`` before turns are collected.
    """
    ship_package(turns.sparkSession)
    normalized_role = lower(btrim("role", lit(WHITESPACE)))
    canonical_role = coalesce(
        *(
            when(normalized_role.isin(*aliases), role)
            for role, aliases in ROLE_ALIASES.items()
        )
    )
    turn_struct = struct(
        *named(
            lacks_number=col("turn").isNull(),
            number="turn",
            role=canonical_role,
            text=sanitize_utf8("text"),
        )
    )
    turns = turns.select("conv_id", turn_struct.alias("turn"))
    group_keys = ["conv_id"]
    if part_turns:
        numbered = with_row_number(turns.distinct(), "conv_id", ["turn"], "position")
        turns = numbered.withColumn("part", floor((col("position") - 1) / part_turns))
        group_keys = ["conv_id", "part"]

    sizes = turns.groupBy(*group_keys).agg(
        F.sum(octet_length("turn.text") + _TURN_BYTES).alias("bytes")
    )
    for conv_id, *_, size in (
        sizes.where(col("bytes") > max_row_bytes).orderBy(desc("bytes")).take(1)
    ):
        raise RecordTooLargeError(
            f"conversation {conv_id} would take {size} bytes in one row; cut it with part_turns"
        )

    spark_type = DataType.fromDDL(_RENDERED_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def render_batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = (
            render_conversation(conv_roles.as_py(), conv_texts.as_py(), costs, template)
            for conv_roles, conv_texts in zip(roles, texts)
        )
        return pa.array(rows, arrow_type)

    conversations = turns.groupBy(*group_keys).agg(
        sort_array(collect_set("turn")).alias("turns")
    )
    rendered = arrow_udf(render_batch, spark_type)("turns.role", "turns.text")
    return conversations.withColumn("rendered", rendered).select(
        *group_keys, "rendered.*"
    )


def render_conversation(
    roles: Sequence[str | None],
    texts: Sequence[str],
    costs: RepairCosts,
    template: ChatTemplate,
) -> tuple:
    """Repair and render one conversation, returning a tuple that matches ``_RENDERED_SCHEMA``."""
    edits, turns = repair(roles, costs), []
    for edit, original_role, text in zip(edits, roles, texts):
        if edit.inserted:
            turns.append((edit.inserted, []))
        if not edit.merges:
            turns.append((edit.role, []))
        turns[-1][1].append(
            (template.defused(text), original_role == edit.role == FINAL_STATE)
        )
    if is_missing_reply := edits[-1].role != FINAL_STATE:
        turns.append((FINAL_STATE, []))

    segments: list[tuple[str, bool]] = []
    for role, messages in turns:
        segments.append((f"{template.opening}{role}\n", False))
        for index, (text, is_target) in enumerate(messages):
            if index:
                segments.append(
                    (template.between_merged, is_target and segments[-1][1])
                )
            segments.append((text, is_target))
        segments += [(template.closing, segments[-1][1]), ("\n", False)]

    n_merged = sum(edit.merges for edit in edits)
    n_inserted = sum(not messages for _, messages in turns)
    n_relabelled = sum(edit.role != role for edit, role in zip(edits, roles))
    cost = sum(edit.cost for edit in edits) + is_missing_reply * costs.insert
    return (
        "".join(segment for segment, _ in segments),
        _merge_marked_spans(segments),
        len(turns),
        n_merged,
        n_relabelled,
        n_inserted,
        cost,
    )


def _merge_marked_spans(segments: Iterable[tuple[str, bool]]) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` spans of the marked segments, merging adjacent spans."""
    spans, position = [], 0
    for segment, is_marked in segments:
        if is_marked and segment:
            start = spans.pop()[0] if spans and spans[-1][1] == position else position
            spans.append((start, position + len(segment)))
        position += len(segment)
    return spans
