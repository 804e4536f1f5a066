"""Exact global positions without moving every row into one task.

Rows are range-partitioned on the ordering columns and sorted inside each
partition, and that layout is pinned with a reliable checkpoint in the
shared checkpoint folder, so a lost executor recomputes nothing that could
reorder rows. Each partition's row count gives it an offset (one small row
per partition); a row's position is its partition's offset plus its place
inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.sources.tables import work_root


def global_positions(df: DataFrame, order: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add `name`: the 1-based place of each row in ascending `order`.

    The ordering columns must identify rows uniquely (ties get an arbitrary
    but fixed order). Inside a pinned partition `monotonically_increasing_id`
    counts rows in their sorted order from the partition's own base.
    """
    spark = df.sparkSession
    work_root(spark)
    parts = partitions or spark.sparkContext.defaultParallelism
    ranged = (
        df.repartitionByRange(int(parts), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    numbered = ranged.withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_local", "_offset")
    )
