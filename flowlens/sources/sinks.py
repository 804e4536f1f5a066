"""Idempotent table sinks for micro-batch output.

Every micro-batch writes its rows under its own `batch_id` partition with
dynamic partition overwrite. Re-running a batch after a failure rewrites
exactly that partition, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at `path`, in whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def written(df: DataFrame, path: str) -> DataFrame:
    """`df` written as a new parquet table at `path` and read back from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    """Write `df` as the partition `column=batch_id` of the parquet table at `path`."""
    (
        df.withColumn(column, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def write_by_batch(df: DataFrame, path: str, column: str = "batch_id") -> None:
    """Write a table already carrying `column`, replacing only the partitions it holds.

    Each partition becomes one file. Small files cost time by number, not by
    size, so they are dealt to a fixed number of tasks, which adaptive
    execution does not merge by bytes. The hash makes this a shuffle of its
    own where `df` is already partitioned by `column`.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    df.repartition(tasks, F.xxhash64(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str | None = None, column: str = "batch_id") -> DataFrame:
    """Read a table written by batch; the partition column comes back as a long."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.withColumn(column, F.col(column).cast("long"))


def latest_by_batch(df: DataFrame, key: list[str], column: str = "batch_id") -> DataFrame:
    """Upserts resolved on read: per key, the row written by the highest batch."""
    rest = [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*rest), F.col(column)).alias("_row"))
        .select(*key, *[F.col("_row." + c).alias(c) for c in rest])
    )


def publish_message_log(messages: DataFrame, path: str, rows_per_segment: int) -> None:
    """Write flow messages as a file-based message log: segments of at most `rows_per_segment` rows.

    Rows are range-partitioned on (msg_partition, msg_offset), so a busy topic
    partition is spread over several writers, and each segment keeps one
    topic partition's messages in offset order.
    """
    (
        messages.repartitionByRange("msg_partition", "msg_offset")
        .sortWithinPartitions("msg_partition", "msg_offset")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", int(rows_per_segment))
        .partitionBy("msg_partition")
        .parquet(path)
    )
