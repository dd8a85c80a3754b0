"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last return exactly the ``documents`` columns. Nulls in ``doc_id``, ``lang``,
``source`` and ``n_chars`` do not affect filtering, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from dealmill.llm import (
    decontamination,
    line_dedup,
    packing,
    quality_rules,
    queries,
    simhash,
)
from dealmill.llm.documents import WORD_PATTERN
from dealmill.sources.scratch import pin_result

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Duplicate rows get the same result."""
    return quality_rules.evaluate_quality(docs).filter("kept").select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line spans and recompute ``n_chars``. Drop a document only if this removes all its words.

    Null and empty texts are unchanged. Duplicate rows count as one document, so they all get the same text.
    """
    deduped = line_dedup.remove_repeated_runs(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    remaining = deduped.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return remaining.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and sequence positions. Null text yields only the EOS token."""
    return packing.pack_documents(
        docs,
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        queries.PACKING_END_ID,
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_with_min_parallelism(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
