"""The stored-predictions table and its relation to the scored stream.

Scored rows are appended to a log. Rows written twice by a replayed batch
share their `seq` and count once. The store itself keeps one row per flow key
(ts_text, source, destination): the row with the highest `seq` wins, so
replaying any batch leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.schema import STORE_KEY


def scored_flows(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Predictions stored by the scoring stream, with the columns that the reports read.

    `seq` orders messages by arrival, partition and offset, and `prediction`
    becomes the id that `classes` gives the predicted label.
    """
    ids = classes.select(F.col("class_id").cast("double").alias("_id"), F.col("label").alias("predicted_label"))
    return predictions.join(F.broadcast(ids), "predicted_label", "left").select(
        F.struct("arrival_time", "msg_partition", "msg_offset").alias("seq"),
        "batch_id",
        F.col("arrival_time").alias("written_at"),
        *STORE_KEY,
        "label",
        F.col("_id").alias("prediction"),
    )


def distinct_seq(scored: DataFrame) -> DataFrame:
    """One row per `seq`: drops the copies a replayed batch wrote again.

    Rows that share a `seq` are exact copies, so a distinct over the
    selected columns (which include `seq`) keeps one of each. It plans as a
    hash aggregate keyed on those columns with a map-side partial step; keys
    are unique per flow, so no key is hot.
    """
    if "seq" not in scored.columns:
        raise ValueError("distinct_seq needs the seq column")
    return scored.distinct()


def latest_per_key(scored: DataFrame, key: list[str] | None = None, order: str = "seq") -> DataFrame:
    """One row per store key: the row with the highest `order` value, columns unchanged.

    `max_by` over a struct is a declarative aggregate, so Spark combines it
    map-side before the shuffle; a flood that repeats one key many times is
    reduced inside each task instead of landing whole in one reducer.
    """
    key = key or STORE_KEY
    rest = [c for c in scored.columns if c not in key]
    return (
        scored.groupBy(*key)
        .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
        .select(*key, *[F.col("_row." + c).alias(c) for c in rest])
    )


def stored_predictions(scored: DataFrame) -> DataFrame:
    """The stored-predictions table: latest row per key with its stored columns."""
    return latest_per_key(
        scored.select("ts_text", "source", "destination", "seq", "batch_id", "label", "prediction")
    ).select("ts_text", "source", "destination", "seq", "batch_id", "label", "prediction")


def overwritten_per_server(scored: DataFrame) -> DataFrame:
    """Per destination: rows the stream counted, rows the keyed store kept, and the gap.

    One read of the log: distinct rows are counted per store key, then the
    keys are counted per destination. Every key keeps exactly one stored
    row, so stored rows are the number of keys and stream rows the sum of
    rows per key.
    """
    per_key = distinct_seq(scored.select("seq", *STORE_KEY)).groupBy(*STORE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("destination").agg(
        F.sum("n").cast("long").alias("stream_rows"),
        F.count(F.lit(1)).alias("stored_rows"),
    ).withColumn("overwritten", F.col("stream_rows") - F.col("stored_rows"))
