"""Token ids stored as ORC files, sorted by document id.

::

    <location>/tokens/part-*.orc   doc_id, shard, shard_offset, n_tokens, ids
    <location>/shards/part-*.orc   shard, shard_start: the number of ids in all earlier shards

Each file is one shard covering a range of document ids. Integers are run-length encoded, and Spark
reads stripes in parallel. File, stripe and row group statistics, along with a Bloom filter on
``doc_id``, let readers skip data that can't contain the requested documents.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from dealmill.llm.tokens import tokenize
from dealmill.operators.joins import lookup_join

MAX_SHARD_DOCUMENTS = 100_000
STRIPE_BYTES = 16 << 20
INDEX_STRIDE_ROWS = 1_000

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
    spell_out_specials: bool = False,
) -> None:
    """Tokenize each row's full text, append ``end_id``, and write the ids to a new store.

    A null or empty text produces only ``end_id``. Null document ids sort last, ties are broken by text
    hash, and duplicate rows are preserved. Other input columns are ignored, and empty input produces
    an empty store. An existing store is never overwritten. The shard manifest is written last, and the
    store can't be read until it exists.

    Args:
        shards: The number of output files. By default adaptive query execution sizes them, unless the
            session has too few shuffle partitions to keep them within ``MAX_SHARD_DOCUMENTS`` rows.
        spell_out_specials: See ``tokenize``.
    """
    # Sort before tokenizing, because the texts are smaller than their token ids.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select("doc_id", "text")
    shards = shards or _estimate_num_shards(docs)
    partitioned = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys)
    tokenized = tokenize(
        sorted_texts,
        tokenizer_file,
        end_id,
        _add_shard_offsets,
        _TOKENS_SCHEMA,
        spell_out_specials,
    )
    orc_options = {
        "compression": "zstd",
        # This format version uses RLE v2 for integers.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": INDEX_STRIDE_ROWS,
        "orc.create.index": True,
        "orc.row.index.stride": INDEX_STRIDE_ROWS,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokenized.write.options(**orc_options).orc(f"{location}/tokens")

    stored_tokens = docs.sparkSession.read.schema(_TOKENS_SCHEMA).orc(
        f"{location}/tokens"
    )
    shard_sizes = stored_tokens.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{location}/shards"
    )


def read_token_store(spark: SparkSession, location: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes and Bloom filters.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{location}/tokens")
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{location}/shards")
    start = col("shard_start") + col("shard_offset")
    return lookup_join(tokens, shards, "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def _estimate_num_shards(docs: DataFrame) -> int | None:
    """Return the number of shards needed for the row count, or None if there are enough shuffle partitions."""
    num_shards = math.ceil(docs.count() / MAX_SHARD_DOCUMENTS)
    return (
        num_shards
        if num_shards > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def _add_shard_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in batches:
        token_counts = batch["ids"].value_lengths().to_numpy().astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard, np.int32),
                "shard_offset": batch_offset + np.cumsum(token_counts) - token_counts,
                "n_tokens": token_counts,
                "ids": batch["ids"],
            }
        )
        batch_offset += token_counts.sum()
