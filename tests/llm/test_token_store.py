from itertools import accumulate

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, spark_partition_id

from dealmill.llm.queries import STORE_TOKENIZER, resolve_tokenizer_path
from dealmill.llm.token_store import (
    INDEX_STRIDE_ROWS,
    read_token_store,
    write_token_store,
)
from dealmill.session import session_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_scanned, values


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = edge_case_rows() + [(1000 - n, random_text(n, n)) for n in range(100)]
    tokenizer_path = resolve_tokenizer_path(STORE_TOKENIZER)
    write_token_store(
        with_clashing_columns(documents(spark, rows)),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
        shards=5,
    )
    stored = values(
        read_token_store(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )
    starts, token_counts, doc_ids, token_ids = zip(*stored)

    expected = brute_force.token_ids(tokenizer_path, [text for _, text in rows], 2)
    assert_same_rows(
        zip(doc_ids, token_ids), zip((doc_id for doc_id, _ in rows), expected)
    )
    assert list(doc_ids) == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert list(token_counts) == list(map(len, token_ids)) and list(starts) == [
        0,
        *accumulate(token_counts[:-1]),
    ]
    assert len(list(tmp_path.glob("tokens/*.orc"))) == 5


def test_orc_stripes_are_encoded_and_support_parallel_reads_and_data_skipping(
    spark, tmp_path
):
    docs = spark.range(8000).select(
        (2 * col("id")).alias("doc_id"), sha2(F.hex("id"), 512).alias("text")
    )
    write_token_store(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(STORE_TOKENIZER),
        2,
        shards=1,
        stripe_bytes=64 << 10,
    )
    (file,) = tmp_path.glob("tokens/*.orc")
    apache = spark.sparkContext._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert (
        len(reader.getStripes()) >= 4
        and reader.getRowIndexStride() == INDEX_STRIDE_ROWS
    )
    assert (
        "kind: ROW_INDEX column: 1" in footer
        and "kind: BLOOM_FILTER_UTF8 column: 1" in footer
    )
    assert footer.count("kind: DIRECT_V2") == 6

    # The odd-numbered ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    lookups = (
        read_token_store(spark, str(tmp_path)).filter(col("doc_id") == doc_id)
        for doc_id in (9000, 9001)
    )
    assert [rows_scanned(lookup_df, f"{tmp_path}/tokens") for lookup_df in lookups] == [
        INDEX_STRIDE_ROWS,
        0,
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert (
            read_token_store(spark, str(tmp_path))
            .select(spark_partition_id())
            .distinct()
            .count()
            >= 4
        )


def test_empty_input_writes_empty_store_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(STORE_TOKENIZER),
        2,
    )
    write_token_store(*args)
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)


def test_shard_count_exceeds_session_partitions_for_large_corpus(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dealmill.llm.token_store.MAX_SHARD_DOCUMENTS", 10)
    docs = documents(spark, [(doc_id, "word") for doc_id in range(120)])
    write_token_store(
        docs, str(tmp_path), resolve_tokenizer_path(STORE_TOKENIZER), end_id=2
    )
    assert len(list(tmp_path.glob("tokens/*.orc"))) == 12
