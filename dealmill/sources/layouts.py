"""Physical table layouts that enable partition pruning and shuffle-free bucketed joins."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from dealmill.functions.columns import identifier


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's configured Parquet compression codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("compression", parquet_codec(df.sparkSession))


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and bucketing. Defaults to unpartitioned Parquet files in one folder.

    Attributes:
        partition_by: The partition column. Each distinct value gets a subfolder.
        bucket_by: The column hashed to assign rows to ``buckets`` buckets. Two tables with the same bucket
            count join on it without a shuffle, provided they are read through the catalog.
        sort_by: The sort column within the files of a partitioned table. Buckets are sorted by ``bucket_by``.
        gather_buckets: Whether to shuffle the rows by bucket first. Otherwise each task writes a file per bucket.
    """

    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 0
    sort_by: str | None = None
    gather_buckets: bool = True

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder.

        Rebalancing produces one file per small partition or bucket and splits skewed ones across tasks.
        """
        if self.bucket_by:
            output_df = (
                df.hint("rebalance", self.buckets, self.bucket_by)
                if self.gather_buckets
                else df
            )
            self._write_buckets(output_df, path)
        elif self.partition_by:
            sort_columns = filter(None, (self.partition_by, self.sort_by))
            output_df = df.hint("rebalance", self.partition_by).sortWithinPartitions(
                *sort_columns
            )
            _writer(output_df).partitionBy(self.partition_by).parquet(path)
        else:
            _writer(df).parquet(path)

    def clause(self) -> str:
        """Return the ``CREATE TABLE`` bucketing or partitioning clause for this layout."""
        if self.bucket_by:
            column = identifier(self.bucket_by)
            return f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {self.buckets} BUCKETS"
        return (
            f"PARTITIONED BY ({identifier(self.partition_by)})"
            if self.partition_by
            else ""
        )

    def _write_buckets(self, df: DataFrame, path: str) -> None:
        """Write bucketed files through a temporary table, since Spark only buckets catalog tables.

        The table is external, so dropping it leaves the files in place.
        """
        temp_table = f"default.dealmill_{uuid.uuid4().hex}"
        writer = (
            _writer(df).bucketBy(self.buckets, self.bucket_by).sortBy(self.bucket_by)
        )
        writer.saveAsTable(temp_table, format="parquet", path=path)
        df.sparkSession.sql(f"DROP TABLE {temp_table}")
