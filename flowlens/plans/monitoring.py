"""Jobs that run the whole way from raw input to a report: decode, classify, store, then report on what was stored.

Each function takes (spark, tables_dir) and returns a DataFrame. All use the
model saved for these tables; output goes to a new folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import accuracy, drift, traffic
from flowlens.operators import model as mdl
from flowlens.operators.store import scored_flows
from flowlens.plans.streams import score_stream_into
from flowlens.plans.training import fitted_model, model_path
from flowlens.schema import HOT_THRESHOLD
from flowlens.sources import replay_lines
from flowlens.sources.messages import decode_flow_messages
from flowlens.sources.sinks import written
from flowlens.sources.tables import read_table, run_folder, table_path
from flowlens.streaming import scoring
from flowlens.streaming.snapshots import publish_rate_snapshots, published_rate_snapshots

log = logging.getLogger(__name__)


def monitor_servers_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the message stream, publish rate snapshots, and read back every server's rates in each active second."""
    servers = read_table(spark, tables_dir, "servers")
    folder = run_folder(spark, "monitor-servers")
    paths = score_stream_into(spark, tables_dir, table_path(tables_dir, "flow_messages"), folder)
    classes = mdl.class_dictionary(spark, fitted_model(spark, tables_dir).labels)
    snapshots = f"{folder}/rate_snapshots"
    publish_rate_snapshots(scored_flows(scoring.read_predictions(spark, paths["predictions"]), classes), servers, snapshots)

    rates = traffic.unpivot_server_rates(published_rate_snapshots(spark, snapshots), servers).where(F.col("address").isNotNull())
    of = lambda series: F.max(F.when(F.col("series") == series, F.col("rate"))).alias(f"{series}_rate")
    return rates.groupBy("t", "address", "slot").agg(of("traffic"), of("attack")).withColumn("is_hot", F.col("traffic_rate") > HOT_THRESHOLD)


def replay_files_to_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish replay files as messages, classify and store these, and report recall of the most frequent classes.

    Files are numbered by name and their lines keep their numbers, so that of
    two lines with one flow key the later one is stored. Rejected files are
    written to a table of their own with the columns they lack.
    """
    lines = read_table(spark, tables_dir, "flow_csv_lines")
    folder = run_folder(spark, "replay-to-report")
    replay_lines.rejected_files(lines).write.parquet(f"{folder}/rejected_files")
    messages = replay_lines.as_message_log(replay_lines.replay_csv_to_messages(lines))
    messages.write.parquet(f"{folder}/messages")

    paths = score_stream_into(spark, tables_dir, f"{folder}/messages", folder)
    classes = mdl.class_dictionary(spark, fitted_model(spark, tables_dir).labels)
    return accuracy.class_accuracy_report(scored_flows(scoring.read_predictions(spark, paths["predictions"]), classes), classes)


def train_from_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a forest on labelled CSV lines, columns found by name, and show its predictions on the held-out ones."""
    flows = replay_lines.read_replay_csv(read_table(spark, tables_dir, "flow_csv_lines")).where("label <> ''")
    model, rows = mdl.train(flows.withColumn("flow_uid", F.struct("file_name", "line_no")))
    model.save(f"{model_path(spark, tables_dir)}-csv")
    scored = model.score(rows.drop("features")).select(
        "file_name", "line_no", "label", "is_test", F.when(F.col("is_test"), F.col("predicted_label")).alias("predicted_label")
    )
    stored = written(scored, f"{run_folder(spark, 'train-from-csv')}/predictions")
    held_out = stored.where("is_test").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("predicted_label") == F.col("label")).alias("correct")).first()
    log.info("held-out accuracy: %d of %d lines", held_out["correct"], held_out["rows"])
    return stored


def feature_drift_since_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model feature, the distance between the values of the training flows and of the live messages."""
    training = mdl.labelled_rows(read_table(spark, tables_dir, "labelled_flows"))
    return drift.feature_drift(training, decode_flow_messages(read_table(spark, tables_dir, "flow_messages")))
