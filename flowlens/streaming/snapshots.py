"""Snapshots that are appended as batches are scored: server rates in the wide layout that reports read, and running accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.accuracy import cumulative_label_counts, ranked_snapshots
from flowlens.operators.traffic import pivot_server_rates, with_event_time
from flowlens.schema import RATE_WINDOW_SECONDS, SLOT_COLUMNS
from flowlens.sources.sinks import latest_by_batch, overwrite_batch, read_batches, table_exists, write_by_batch

#: Declared, because a batch without timed rows leaves no file to take a schema from.
SNAPSHOT_SCHEMA = ", ".join(["series string", "t timestamp", *(f"{slot} double" for slot in SLOT_COLUMNS), "batch_id long"])


def published_rate_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The newest traffic and attack row of each window."""
    return latest_by_batch(read_batches(spark, path, SNAPSHOT_SCHEMA), ["series", "t"])


def publish_rate_snapshots(scored: DataFrame, servers: DataFrame, path: str, seconds: int = RATE_WINDOW_SECONDS) -> None:
    """Write a traffic and an attack row for each window that has rows of batches not yet published.

    Such a window is counted anew from all its rows, however late some came,
    and written under the newest batch; readers take a window's newest rows.
    Publishing twice, or again after a crash, changes nothing.
    """
    spark = scored.sparkSession
    newest = scored.agg(F.max("batch_id")).first()[0]
    done = read_batches(spark, path, SNAPSHOT_SCHEMA).agg(F.max("batch_id")).first()[0] if table_exists(spark, path) else None
    if newest is None or newest == done:
        return
    timed = with_event_time(scored).withColumn("_window", F.window("event_time", f"{int(seconds)} seconds")["start"])
    if done is not None:
        timed = timed.join(timed.where(F.col("batch_id") > done).select("_window").distinct(), "_window", "left_semi")
    wide = pivot_server_rates(timed.drop("_window", "event_time"), servers, seconds)
    overwrite_batch(wide.select("series", F.col("window_end").alias("t"), *SLOT_COLUMNS), path, newest)


TOTALS_SCHEMA = "batch_id long, label string, correct long, total long, published long"
ACCURACY_SCHEMA = "rank int, label string, correct long, total long, accuracy string, batch_id long"


def published_accuracy(spark: SparkSession, path: str) -> DataFrame:
    """All accuracy snapshots at `path`: up to seven rows for each batch."""
    snapshots = f"{path}/snapshots"
    rows = read_batches(spark, snapshots, ACCURACY_SCHEMA) if table_exists(spark, snapshots) else spark.createDataFrame([], ACCURACY_SCHEMA)
    return rows.select("batch_id", "rank", "label", "correct", "total", "accuracy")


def publish_accuracy(scored: DataFrame, classes: DataFrame, path: str) -> None:
    """Write the accuracy snapshot of each batch in `scored`, which holds one batch or several that follow each other.

    The counts of every label after each batch are kept beside the snapshots
    and carried on, so that only the rows of these batches are read. Publishing
    a batch again rewrites its own snapshot and no other. Each call adds its
    counts in one piece, however many batches it covers; the newest count.
    """
    spark, totals = scored.sparkSession, f"{path}/totals"
    span = scored.agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).first()
    if span["first"] is None:
        return
    earlier, number = None, 0
    if table_exists(spark, totals):
        counts = read_batches(spark, totals, TOTALS_SCHEMA, "published")
        number = (counts.agg(F.max("published")).first()[0] or 0) + 1
        before = counts.where(F.col("batch_id") < span["first"])
        newest = before.agg(F.max(F.struct("batch_id", "published")).alias("at")).first()["at"]
        earlier = before.where((F.col("batch_id") == newest["batch_id"]) & (F.col("published") == newest["published"])) if newest else None
    overwrite_batch(cumulative_label_counts(scored, classes, earlier), totals, number, "published")
    if table_exists(spark, f"{totals}/published={number}"):
        counted = read_batches(spark, totals, TOTALS_SCHEMA, "published").where(F.col("published") == number)
        write_by_batch(ranked_snapshots(counted), f"{path}/snapshots")
