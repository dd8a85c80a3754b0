"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables and processes a full table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    expr,
    format_string,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha1,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from dealmill.functions.columns import named
from dealmill.llm import (
    chat,
    decontamination,
    html_text,
    language_id,
    line_dedup,
    packing,
    quality_rules,
    simhash,
    token_store,
    toxicity,
    warc,
)
from dealmill.llm.crawl_pages import extract_pages
from dealmill.llm.hard_negatives import mine_hard_negatives
from dealmill.llm.periodic_runs import find_periodic_runs
from dealmill.llm.sampling import is_held_out
from dealmill.llm.tokens import ids_checksum
from dealmill.llm.warc_audit import audit_records
from dealmill.sources.feeds import parquet_path
from dealmill.sources.folders import Folder
from dealmill.sources.scratch import pin, scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
ANCHOR_INTERVAL = 100

_MIN_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(parquet_path(data_dir, name))


def read_with_min_parallelism(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is too small to give every core a split."""
    df = read_table(spark, data_dir, name)
    size_bytes = Folder(spark, data_dir).size_of(f"{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if size_bytes < n_cores * _MIN_BYTES_PER_CORE else df


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and the rule that rejected it, if any."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.evaluate_quality(
        read_with_min_parallelism(spark, data_dir, "documents"), report=metrics
    )
    too_short, repetitive = (
        rule.on_text(col("text"), metrics) for rule in quality_rules.BASE_RULES
    )
    return evaluated.select(
        "doc_id",
        *metrics,
        (too_short | repetitive).alias("base_failed"),
        "kept",
        "rejected_by",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the lowest ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_with_min_parallelism(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document chunk."""
    docs = read_with_min_parallelism(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return packing.pack_documents(docs, tokenizer_path, PACKING_END_ID, with_ids=False)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_text.extract_main_text(
        read_with_min_parallelism(spark, data_dir, "pages")
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    cleaned = line_dedup.remove_repeated_runs(
        read_with_min_parallelism(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumns(
        {"n_chars": length("text").cast("long"), "n_removed": size("removed_lines")}
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap, matching items and longest match in words."""
    docs = read_with_min_parallelism(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    overlap = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_cols = named(
        n_items=size("item_ids").cast("long"), items_sha256=sha2(item_ids_csv, 256)
    )
    max_length = coalesce(array_max("matches.length"), lit(0))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        *item_cols,
        "contaminated",
        max_length.alias("longest_match"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token IDs to a token store, then read it back for each one's position and checksum."""
    location = location or scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    token_store.write_token_store(docs, location, tokenizer_path, STORE_END_ID)
    return (
        token_store.read_token_store(spark, location)
        .withColumn("ids_crc32", ids_checksum(spark))
        .drop("ids")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its assistant spans and the role repairs applied."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses the default threshold and ``flagged`` a per-language one.

    Labels in the 25% holdout set are used for neither, so both can be evaluated on them.
    """
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = toxicity.score_toxicity(
        read_with_min_parallelism(spark, data_dir, "documents"), labels
    )
    predicted = (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    prediction_cols = named(held_out=is_held_out(), score="score", predicted=predicted)
    return scored.select("doc_id", *prediction_cols, "threshold", "flagged")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    model = language_id.fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = language_id.identify_languages(
        read_with_min_parallelism(spark, data_dir, "documents"), model
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (anchor, positive, hard negative) training triplets from the embeddings table."""
    return build_training_triplets(read_table(spark, data_dir, "embeddings"))


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine ten hard negatives for each of an anchor's top five positives, searching all rows.

    Anchors are the rows whose ID is a multiple of ``ANCHOR_INTERVAL``.
    """
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_INTERVAL == 0)


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic run count and its run with the most repetitions."""
    return summarize_runs(read_with_min_parallelism(spark, data_dir, "documents"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its most repeated run (the first on ties) and two checksums.

    The checksums cover the list of all runs and the words that remain after collapsing them.
    """

    def pick_most_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    def format_run(run: Column) -> Column:
        return format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    with_runs = find_periodic_runs(docs.select("doc_id", "text"))
    with_top_run = with_runs.withColumn(
        "strongest", aggregate("runs", get("runs", 0), pick_most_repeated)
    )
    normalized_text = trim(
        regexp_replace(
            "collapsed", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    summary = named(
        exponent_milli=expr("1000 * strongest.length div strongest.period"),
        runs_sha256=sha2(array_join(transform("runs", format_run), ""), 256),
        collapsed_sha256=sha2(normalized_text, 256),
    )
    return with_top_run.select(
        "doc_id",
        *named(n_runs=size("runs").cast("long")),
        "strongest.*",
        *summary,
        "n_words",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and summarize each page's record and full payload."""
    location = location or scratch_path(spark, "archives")
    warc.write_warc(read_with_min_parallelism(spark, data_dir, "pages"), location)
    metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = warc.read_warc(spark, location)
    with_metrics = pin(
        records.select(
            "page_id", "record_type", "record_id", "refers_to", *named(**metrics)
        )
    )
    resolved = warc.resolve_revisits(with_metrics, list(metrics))
    return resolved.select(
        "page_id", *metrics, "record_type", *named(refers_to="original_page_id")
    )


def pages_of_crawl(spark: SparkSession, archives: str) -> DataFrame:
    """Build the pages table used by the other jobs from a WARC file, directory or glob pattern."""
    return extract_pages(warc.read_warc(spark, archives))


def audit_of_crawl(spark: SparkSession, archives: str) -> DataFrame:
    """Return each WARC record's location and URL, and whether its payload matches its digest."""
    return audit_records(warc.read_warc(spark, archives, allow_damage=True))
