"""Report jobs over the scored-flows log, the rate snapshots and the roster.

Each function takes (spark, tables_dir) and returns the report DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import accuracy, campaigns, history, store, traffic
from flowlens.sources.tables import read_table, run_folder


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_flows")


def _classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_classes")


def _servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "servers")


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_snapshots")


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored flows per true traffic class, copies of a row counted once; null labels form their own group."""
    return accuracy.class_counts(_scored(spark, tables_dir))


def correct_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct predictions per true class: rows whose predicted class name equals the label."""
    return accuracy.correct_per_class(_scored(spark, tables_dir), _classes(spark, tables_dir))


def top_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six most frequent true labels, ranked, ties by label text."""
    return accuracy.top_classes(_scored(spark, tables_dir))


def top_correct_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six classes with the most correct predictions, ranked, ties by label text."""
    return accuracy.top_correct_classes(_scored(spark, tables_dir), _classes(spark, tables_dir))


def overall_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed correct over summed totals of the six largest stored classes, with percent text."""
    return accuracy.overall_accuracy(_scored(spark, tables_dir), _classes(spark, tables_dir))


def rank_slot_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running accuracy per rank slot as the live counters kept it: each batch's i-th largest correct count and total added to slot i."""
    return accuracy.rank_slot_accuracy(_scored(spark, tables_dir), _classes(spark, tables_dir))


def class_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class recall of the stored predictions (latest row per flow key) for the six largest classes."""
    return accuracy.class_accuracy_report(_scored(spark, tables_dir), _classes(spark, tables_dir))


def accuracy_report_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-class recall report as three rows (class, accuracy, total) with classes as columns."""
    return accuracy.accuracy_report_wide(_scored(spark, tables_dir), _classes(spark, tables_dir))


def accuracy_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative per-class accuracy after every scored batch for the six largest classes and their sum."""
    return accuracy.accuracy_snapshots(_scored(spark, tables_dir), _classes(spark, tables_dir))


def label_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class ids named through the class dictionary; unknown ids give null."""
    rows = store.distinct_seq(_scored(spark, tables_dir).select("seq", "prediction"))
    return accuracy.with_predicted_label(rows, _classes(spark, tables_dir)).select("seq", "prediction", "predicted_label")


def correct_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scored flows whose predicted class name equals their true label."""
    return accuracy.correct_predictions(_scored(spark, tables_dir), _classes(spark, tables_dir))


def top_class_predicted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored flows predicted as one of the six most frequent stored labels."""
    return accuracy.top_class_predicted_rows(_scored(spark, tables_dir), _classes(spark, tables_dir))


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the scored-flows log into the keyed store table and read it back.

    The store is rewritten whole from the log, so replaying a batch into the
    log (identical rows, same seq) leaves the store unchanged.
    """
    path = os.path.join(run_folder(spark, "prediction-store"), "store")
    store.stored_predictions(_scored(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def overwritten_predictions_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, how many scored flows the keyed store overwrote: stream rows minus stored rows."""
    return store.overwritten_per_server(_scored(spark, tables_dir))


def predicted_attack_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scored flows predicted as any class but benign."""
    return traffic.predicted_attack_flows(_scored(spark, tables_dir)).select("seq", "destination", "label", "prediction")


def attack_mix_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted attacks per server broken down by predicted class name."""
    return traffic.attack_mix_per_server(_scored(spark, tables_dir), _classes(spark, tables_dir))


def attacks_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted attacks per destination; servers without any are absent."""
    return traffic.attacks_per_server(_scored(spark, tables_dir))


def traffic_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct scored flows per destination."""
    return traffic.traffic_per_server(_scored(spark, tables_dir))


def server_window_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and attack counts and per-second rates per one-second window and destination."""
    return traffic.server_window_rates(_scored(spark, tables_dir))


def roster_filled_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rates for every roster server in every active window, zero where it saw nothing."""
    return traffic.roster_filled_rates(_scored(spark, tables_dir), _servers(spark, tables_dir))


def flag_hot_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rates per destination flagged when traffic exceeds 300 flows per second."""
    return traffic.flag_hot_servers(_scored(spark, tables_dir))


def overloaded_server_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overload alerts: every second in which a server received more than 300 flows."""
    return traffic.overloaded_server_seconds(_scored(spark, tables_dir))


def complete_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows in which all 13 servers have traffic and all 13 have predicted attacks."""
    return traffic.complete_windows(_scored(spark, tables_dir))


def server_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations numbered in text order, as the reports list them."""
    return traffic.server_positions(_scored(spark, tables_dir))


def top_attacking_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sources sending the most predicted attack flows, with how many servers they hit."""
    return traffic.top_attacking_sources(_scored(spark, tables_dir))


def server_attack_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each server's predicted attacks as incidents: start, end, number of flows and of sources."""
    return traffic.server_attack_incidents(_scored(spark, tables_dir)).select("destination", "started_at", "ended_at", "attacks", "sources")


def attack_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents on different servers joined into campaigns where the same sources are behind them at the same time."""
    return campaigns.attack_campaigns(_scored(spark, tables_dir))


def roll_up_rate_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the rate snapshots into the hourly and daily history of each server, and show all that it holds.

    With the `folder` of an earlier run its history goes on: hours whose
    snapshots were deleted since are kept.
    """
    scratch = run_folder(spark, "rate-history")
    kept = f"{folder or scratch}/history"
    history.keep_rate_history(_snapshots(spark, tables_dir), _servers(spark, tables_dir), kept, scratch)
    return history.rate_history(history.kept_counts(spark, kept))


def server_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period traffic, attacks and attack share per roster server."""
    return traffic.server_traffic_summary(_scored(spark, tables_dir), _servers(spark, tables_dir))


def pivot_server_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active window, a traffic row and an attack row with one rate column per roster slot."""
    return traffic.pivot_server_rates(_scored(spark, tables_dir), _servers(spark, tables_dir))


def unpivot_server_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rate snapshots back to one row per snapshot and server."""
    return traffic.unpivot_server_rates(_snapshots(spark, tables_dir), _servers(spark, tables_dir))


def latest_rate_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest traffic and attack snapshot rows."""
    return traffic.latest_rate_snapshot(_snapshots(spark, tables_dir))


def server_rates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rate of every server per series from the newest snapshots, with position and overload flag."""
    return traffic.server_rates_report(_snapshots(spark, tables_dir), _servers(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scored flows per (true label, predicted class name)."""
    return accuracy.confusion_counts(_scored(spark, tables_dir), _classes(spark, tables_dir))


def attack_family_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted attacks per minute, destination and attack family."""
    return traffic.attack_family_rates(_scored(spark, tables_dir), _classes(spark, tables_dir))
