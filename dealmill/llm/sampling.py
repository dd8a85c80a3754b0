"""Size-limited samples of labelled texts. These are the only documents ever collected to the driver."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, crc32, octet_length, xxhash64

from dealmill.llm.batches import sanitize_utf8
from dealmill.llm.documents import deterministic_uniform
from dealmill.operators.joins import lookup_join
from dealmill.sources.literals import literal_table
from dealmill.sources.scratch import pin, scratch_scope


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of ``rows`` and total ``text_bytes`` in a classifier's training sample."""

    rows: int
    text_bytes: int = 48 << 20


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether the ID is in the 25% holdout set used to evaluate classifiers. Null IDs are never held out."""
    return (crc32(col(id_col).cast("string")) % 4).eqNullSafe(2)


def balanced_sample(labelled: DataFrame, key: Column | str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key``, with an equal quota for each ``label``."""
    counts = pin(labelled.groupBy("label").agg(count("*").alias("label_rows")))
    rows_per_label = max_rows / max(counts.count(), 1)
    ranked = lookup_join(labelled, counts, "label").withColumn(
        "rank", deterministic_uniform(key) * col("label_rows")
    )
    return (
        ranked.filter(col("rank") < rows_per_label)
        .orderBy("rank")
        .limit(max_rows)
        .drop("label_rows")
    )


def collect_examples(sample: DataFrame, limit: SampleLimit) -> pa.Table:
    """Collect the distinct (``text``, ``label``) pairs of lowest ``rank`` that fit the limit, without truncation."""
    pairs = sample.groupBy(sanitize_utf8("text").alias("text"), "label").agg(
        F.min("rank").alias("rank")
    )
    sort_cols = ["rank", "example"]
    with scratch_scope(sample.sparkSession):
        examples = pin(pairs.withColumn("example", xxhash64("text", "label")))
        sizes = (
            examples.select(*sort_cols, octet_length("text"))
            .orderBy(sort_cols)
            .limit(limit.rows)
        )
        remaining_bytes, selected_keys = limit.text_bytes, []
        for _, example_hash, size_bytes in sizes.collect():
            if size_bytes <= remaining_bytes:
                remaining_bytes -= size_bytes
                selected_keys.append((example_hash,))
        keys_df = broadcast(
            literal_table(sample.sparkSession, "example bigint", selected_keys)
        )
        selected_examples = examples.join(keys_df, "example", "left_semi").toArrow()
    return selected_examples.sort_by(
        [(name, "ascending") for name in sort_cols]
    ).select(["text", "label"])
