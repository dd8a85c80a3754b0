"""Corpus-wide deduplication of runs of lines, using only built-in Spark expressions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) uses the minimum line hash in each window as a
fingerprint, so two copies of a run spanning a full window are guaranteed to share one. Positions with
the same fingerprint are extended left and right, and matching extensions are joined to their earliest
occurrence. Fingerprints are at most one window apart, so window-length extensions overlap and cover
runs of any length. Each extension joins to at most one source, regardless of how many documents
contain the line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dealmill.functions.columns import named
from dealmill.llm.documents import (
    WHITESPACE,
    document_key,
    key_by_document,
    once,
    word_count,
)
from dealmill.operators.joins import null_safe_semi_join, splittable_join
from dealmill.sources.scratch import pin, pin_result


@dataclass(frozen=True)
class MinimumRun:
    """The minimum ``lines`` or ``words`` for a run to be deduplicated. A window is the shortest run meeting either."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if min(self.lines, self.words) < 1:
            raise ValueError("a run has at least one line and one word")

    @property
    def reach(self) -> int:
        """The number of lines to extend a match by. Always at least one, so matches within a long run overlap."""
        return max(self.lines - 1, 1)

    def is_met_by(self, run: Column) -> Column:
        total_words = aggregate(run["words"], lit(0), lambda acc, count: acc + count)
        return (size(run) >= self.lines) | (total_words >= self.words)


def remove_repeated_runs(
    docs: DataFrame, min_run: MinimumRun = MinimumRun()
) -> DataFrame:
    """Remove runs of lines from ``text`` that meet ``min_run`` and also start earlier in the corpus.

    Occurrences are ordered by document id, then line number, so the first copy of any line is kept.
    Lines are trimmed and compared by 64-bit hash. Blank lines neither count towards a run nor break
    it, and are removed only inside a duplicate run. ``removed_lines`` lists the zero-based numbers of
    the removed lines and overwrites any existing column of that name.

    Every row is returned, even if all its text is removed. Null and empty texts are unchanged.
    Null ids sort last, and texts with the same id are ordered by hash. Duplicate rows are treated as
    one document and all get the same result. Empty input returns no rows.
    """

    def find_lines_to_remove() -> DataFrame:
        lines = find_repeated_runs(docs, min_run).withColumn(
            "line", explode(sequence("first_line", "last_line"))
        )
        return lines.groupBy("document").agg(
            sort_array(collect_set("line")).alias("removed")
        )

    # Use a sort-merge join to prevent an automatic broadcast: line number arrays are far larger in memory than on disk.
    removals = pin_result(docs.sparkSession, find_lines_to_remove).hint("merge")
    row, removed = col("row"), col("removed")
    text = when(removed.isNull(), row["text"]).otherwise(
        _remove_lines(row["text"], removed)
    )
    updated_row = row.withField("text", text).withField(
        "removed_lines", coalesce(removed, array())
    )
    return (
        splittable_join(key_by_document(docs), removals, ["document"], "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_repeated_runs(
    docs: DataFrame, min_run: MinimumRun = MinimumRun()
) -> DataFrame:
    """Return overlapping duplicate runs as ``document``, ``first_line``, ``last_line`` and their earliest ``source``."""
    anchors = pin(winnow(docs, min_run))
    duplicate_fingerprints = (
        anchors.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    candidates = null_safe_semi_join(anchors, duplicate_fingerprints, ["fingerprint"])
    extended = pin(
        candidates.select("document", "fingerprint", inline(_extend_matches(min_run)))
    )

    position = struct("document", "first_line")
    sources = extended.groupBy("fingerprint", "content").agg(
        *named(source=F.min(position), copies=F.count("*"))
    )
    matches = splittable_join(
        extended, sources.filter(col("copies") > 1), ["fingerprint", "content"]
    )
    return matches.filter(position > col("source")).select(
        "document", "first_line", "last_line", "source"
    )


def winnow(docs: DataFrame, min_run: MinimumRun = MinimumRun()) -> DataFrame:
    """Return each ``document``'s window minima: the ``fingerprint``, its context ``around`` and its index ``centre``."""

    def select_anchors(lines: Column) -> Column:
        last = size(lines) - 1

        def window_argmin(_: Column, start: Column) -> Column:
            ends = sequence(start, least(start + (min_run.lines - 1), last))
            runs = transform(ends, lambda end: _slice_by_index(lines, start, end))
            window = get(F.filter(runs, min_run.is_met_by), 0)
            return (
                start
                + once(
                    window["hash"],
                    lambda hashes: array_position(hashes, array_min(hashes)),
                )
                - 1
            )

        def build_anchor(index: Column) -> Column:
            first = greatest(index - min_run.reach, lit(0))
            context = _slice_by_index(lines, first, least(index + min_run.reach, last))
            return struct(
                *named(
                    fingerprint=lines[index]["hash"],
                    around=context,
                    centre=index - first,
                )
            )

        anchor_indices = array_distinct(array_compact(transform(lines, window_argmin)))
        return transform(anchor_indices.cast("array<int>"), build_anchor)

    keyed_docs = docs.select(document_key().alias("document"), "text")
    return keyed_docs.select(
        "document", inline(once(_hash_lines(col("text")), select_anchors))
    )


def _hash_lines(text: Column) -> Column:
    def build_line_struct(line: Column, line_number: Column) -> Column:
        content = btrim(line, lit(WHITESPACE))
        return struct(
            *named(number=line_number, hash=xxhash64(content), words=word_count(line))
        )

    return F.filter(
        transform(split(text, "\n"), build_line_struct), lambda line: line["words"] > 0
    )


def _extend_matches(min_run: MinimumRun) -> Column:
    """Extend a fingerprint's line in both directions, up to the window length, and keep runs that meet ``min_run``."""
    context, centre = col("around"), col("centre")

    def extend_right(first: Column) -> Column:
        end_indices = sequence(centre, least(first + min_run.reach, size(context) - 1))
        return transform(
            end_indices, lambda last: _slice_by_index(context, first, last)
        )

    def build_run_struct(run: Column) -> Column:
        first = array_min(run["number"])
        last = array_max(run["number"])
        return struct(
            *named(content=xxhash64(run["hash"]), first_line=first, last_line=last)
        )

    runs = flatten(transform(sequence(lit(0), centre), extend_right))
    return transform(F.filter(runs, min_run.is_met_by), build_run_struct)


def _slice_by_index(items: Column, first: Column, last: Column) -> Column:
    """Slice an array by inclusive indices. Inside a lambda, ``slice`` would copy the whole array each time."""
    return transform(sequence(first, last), lambda index: items[index])


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda index: lines[index],
        )

    return array_join(once(split(text, "\n"), filter_lines), "\n")
