"""Streaming jobs run over the tables as bounded streams.

Each function takes (spark, tables_dir), runs its query to the end of the
available input (`availableNow`), and returns what the query wrote. Output,
checkpoints and any saved model live in a new folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.training import saved_model
from flowlens.schema import INTAKE_PER_PARTITION
from flowlens.sources.sinks import publish_message_log, read_batches, table_exists
from flowlens.sources.tables import read_table, run_folder, table_path
from flowlens.streaming import latest, metrics, scoring
from flowlens.streaming.snapshots import publish_accuracy, published_accuracy

AVAILABLE_NOW = {"availableNow": True}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def score_stream_into(
    spark: SparkSession, tables_dir: str, messages_path: str, folder: str, max_files_per_trigger: int | None = None
) -> dict[str, str]:
    """Score the message log at `messages_path` with the model fitted on these tables; return output paths."""
    paths = {
        "predictions": os.path.join(folder, "predictions"),
        "rejects": os.path.join(folder, "rejects"),
        "stats": os.path.join(folder, "batch_stats"),
        "checkpoint": os.path.join(folder, "checkpoint"),
    }
    stream = scoring.message_stream(spark, messages_path, max_files_per_trigger)
    _run(
        scoring.start_scoring(
            stream,
            saved_model(spark, tables_dir),
            paths["predictions"],
            paths["rejects"],
            paths["stats"],
            paths["checkpoint"],
            AVAILABLE_NOW,
        )
    )
    return paths


def score_flow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the flow-message table as a stream with the saved model; rejects and per-batch intake go to their own tables."""
    folder = run_folder(spark, "score-flow-stream")
    paths = score_stream_into(spark, tables_dir, table_path(tables_dir, "flow_messages"), folder)
    return scoring.read_predictions(spark, paths["predictions"]).select(*scoring.PREDICTION_COLUMNS)


def stream_bounded_intake(spark: SparkSession, tables_dir: str, per_partition: int = INTAKE_PER_PARTITION) -> DataFrame:
    """Publish the messages as a segmented log, then score it with at most one segment per partition per trigger."""
    messages = read_table(spark, tables_dir, "flow_messages")
    partitions = max(1, messages.select("msg_partition").distinct().count())
    folder = run_folder(spark, "bounded-intake")
    log = os.path.join(folder, "message_log")
    publish_message_log(messages, log, per_partition)
    paths = score_stream_into(spark, tables_dir, log, folder, max_files_per_trigger=partitions)
    return scoring.read_batch_stats(spark, paths["stats"])


def running_class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running correct and total predictions per true class over the scored-flows log read as a stream."""
    folder = run_folder(spark, "running-accuracy")
    out = os.path.join(folder, "accuracy")
    stream = metrics.scored_stream(spark, table_path(tables_dir, "scored_flows"))
    classes = read_table(spark, tables_dir, "traffic_classes")
    _run(metrics.start_running_accuracy(stream, classes, out, os.path.join(folder, "checkpoint"), AVAILABLE_NOW))
    return metrics.read_running_accuracy(spark, out)


def stream_server_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-server traffic and attack rates per one-second event-time window, final once the 10 s watermark passes."""
    folder = run_folder(spark, "stream-server-rates")
    out = os.path.join(folder, "rates")
    stream = metrics.scored_stream(spark, table_path(tables_dir, "scored_flows"))
    _run(metrics.start_window_rates(stream, out, os.path.join(folder, "checkpoint"), trigger=AVAILABLE_NOW))
    if not table_exists(spark, out):
        return spark.createDataFrame(
            [],
            "window_start timestamp, window_end timestamp, destination string, traffic long, attacks long, "
            "traffic_rate double, attack_rate double",
        )
    return read_batches(spark, out).drop("batch_id")


def publish_server_rate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-second window, counts and rates of every destination seen plus zero rows for unseen roster servers, kept current as rows arrive."""
    folder = run_folder(spark, "rate-snapshots")
    out = os.path.join(folder, "snapshots")
    stream = metrics.scored_stream(spark, table_path(tables_dir, "scored_flows"))
    servers = read_table(spark, tables_dir, "servers")
    _run(metrics.start_rate_snapshots(stream, servers, out, os.path.join(folder, "checkpoint"), trigger=AVAILABLE_NOW))
    return metrics.read_rate_snapshots(spark, out)


def stream_distinct_sources_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute and destination on the message stream: exact message count and estimated distinct sources."""
    folder = run_folder(spark, "distinct-sources")
    out = os.path.join(folder, "sources")
    stream = scoring.message_stream(spark, table_path(tables_dir, "flow_messages"))
    _run(metrics.start_distinct_sources(stream, out, os.path.join(folder, "checkpoint"), trigger=AVAILABLE_NOW))
    return metrics.read_distinct_sources(spark, out)


def publish_accuracy_snapshots(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Append one cumulative accuracy snapshot per scored batch, and read all back.

    With the `folder` of an earlier run only batches after its last one are
    read and written.
    """
    folder = folder or run_folder(spark, "accuracy-snapshots")
    scored = read_table(spark, tables_dir, "scored_flows")
    done = published_accuracy(spark, folder).agg(F.max("batch_id")).first()[0]
    new = scored if done is None else scored.where(F.col("batch_id") > done)
    publish_accuracy(new, read_table(spark, tables_dir, "traffic_classes"), folder)
    return published_accuracy(spark, folder)


def stream_latest_predictions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Classify the message stream into a store with one row per flow key, compact it, and show it as its readers see it.

    With the `folder` of an earlier run the stream goes on where that one ended.
    """
    folder = folder or run_folder(spark, "latest-predictions")
    store = latest.latest_store(spark, f"{folder}/store")
    stream = scoring.message_stream(spark, table_path(tables_dir, "flow_messages"))
    _run(latest.start_latest_predictions(stream, saved_model(spark, tables_dir), store, f"{folder}/checkpoint", AVAILABLE_NOW))
    store.compact(latest.newest_message)
    return latest.read_latest(store)
