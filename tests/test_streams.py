"""Streaming jobs against their SQL statements or the matching batch jobs."""

import os
import time

import pandas as pd
import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from flowlens.plans import sql_statement, reports, streams
from flowlens.sources.sinks import read_batches
from flowlens.streaming import metrics, scoring
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import tables_dir

STREAM_JOBS = {
    "running_class_accuracy": streams.running_class_accuracy,
    "publish_accuracy_snapshots": streams.publish_accuracy_snapshots,
    "publish_server_rate_snapshots": streams.publish_server_rate_snapshots,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_stream_matches_sql(spark, name, scale):
    tables = tables_dir(scale)
    result = STREAM_JOBS[name](spark, tables)
    columns, expected = duck_rows(duck(tables), sql_statement(name))
    assert result.columns == columns
    assert spark_rows(result) == expected


def test_window_rates_stream_emits_final_batch_counts(spark):
    tables = tables_dir("sf0.01")
    live = streams.stream_server_rates(spark, tables)
    batch = reports.server_window_rates(spark, tables)
    assert live.count() > 0
    assert live.exceptAll(batch).count() == 0


def test_bounded_intake_respects_cap(spark):
    tables = tables_dir("sf0.01")
    cap = 300
    stats = streams.stream_bounded_intake(spark, tables, per_partition=cap).toPandas()
    total = spark.read.parquet(f"{tables}/flow_messages.parquet").count()
    partitions = spark.read.parquet(f"{tables}/flow_messages.parquet").select("msg_partition").distinct().count()
    assert stats["rows_read"].sum() == total
    assert (stats["rows_read"] >= 1).all()
    assert (stats["rows_read"] <= cap * partitions).all()
    assert len(stats) > 1


def test_streaming_accuracy_snapshot_matches_running_totals(spark, tmp_path):
    tables = tables_dir("sf0.01")
    stream = metrics.scored_stream(spark, f"{tables}/scored_flows.parquet")
    classes = spark.read.parquet(f"{tables}/traffic_classes.parquet")
    out = str(tmp_path / "snap")
    query = metrics.start_accuracy_snapshots(stream, classes, out, str(tmp_path / "ck"), trigger={"availableNow": True})
    query.awaitTermination()
    progress = metrics.progress_table(spark, query).collect()
    assert sum(p["rows_read"] for p in progress) == spark.read.parquet(f"{tables}/scored_flows.parquet").count()
    snap = spark.read.parquet(out)
    last = snap.where(F.col("batch_id") == snap.agg(F.max("batch_id")).collect()[0][0]).toPandas()
    running = streams.running_class_accuracy(spark, tables).toPandas()
    top = running.sort_values(["total", "label"], ascending=[False, True]).head(6)
    ranked = last[last["rank"] <= 6].sort_values("rank")
    assert ranked["label"].tolist() == top["label"].tolist()
    assert ranked["correct"].tolist() == top["correct"].tolist()
    overall = last[last["rank"] == 7].iloc[0]
    assert overall["total"] == top["total"].sum() and overall["correct"] == top["correct"].sum()


def test_rate_snapshots_with_lateness_bound_keep_in_time_rows(spark, tmp_path):
    tables = tables_dir("sf0.01")
    stream = metrics.scored_stream(spark, f"{tables}/scored_flows.parquet")
    out = str(tmp_path / "snap")
    servers = spark.read.parquet(f"{tables}/servers.parquet")
    query = metrics.start_rate_snapshots(
        stream, servers, out, str(tmp_path / "ck"), trigger={"availableNow": True}, lateness="1 hour"
    )
    query.awaitTermination()
    bounded = metrics.read_rate_snapshots(spark, out)
    unbounded = streams.publish_server_rate_snapshots(spark, tables)
    assert bounded.exceptAll(unbounded).count() == 0 and unbounded.exceptAll(bounded).count() == 0


@pytest.fixture(scope="module")
def scattered_log(spark, tmp_path_factory):
    """The scored log in four files, newest rows first, to be read one per micro-batch; the oldest repeats some newer rows."""
    log = str(tmp_path_factory.mktemp("log"))
    scored = spark.read.parquet(f"{tables_dir('sf0.01')}/scored_flows.parquet")
    quarter = F.ntile(4).over(Window.orderBy(F.desc("seq")))
    numbered = scored.withColumn("part", quarter).cache()
    for part in (1, 2, 3, 4):
        rows = numbered.where((F.col("part") == part) | ((F.lit(part) == 4) & (F.col("part") == 1) & (F.col("seq") % 3 == 0)))
        rows.drop("part").coalesce(1).write.mode("append").parquet(log)
        time.sleep(1)  # the file source orders files by their time
    numbered.unpersist()
    return log


def test_running_accuracy_counts_every_row_however_late(spark, scattered_log, tmp_path):
    tables = tables_dir("sf0.01")
    classes = spark.read.parquet(f"{tables}/traffic_classes.parquet")
    out = str(tmp_path / "accuracy")
    query = metrics.start_running_accuracy(metrics.scored_stream(spark, scattered_log, 1), classes, out, str(tmp_path / "ck"), {"availableNow": True})
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 4
    assert spark_rows(metrics.read_running_accuracy(spark, out)) == spark_rows(streams.running_class_accuracy(spark, tables))


def test_rate_snapshots_count_every_row_however_late(spark, scattered_log, tmp_path):
    tables = tables_dir("sf0.01")
    out = str(tmp_path / "rates")
    servers = spark.read.parquet(f"{tables}/servers.parquet")
    metrics.start_rate_snapshots(metrics.scored_stream(spark, scattered_log, 1), servers, out, str(tmp_path / "ck"), trigger={"availableNow": True}).awaitTermination()
    stored = read_batches(spark, out).join(servers, F.col("destination") == F.col("address"))
    assert stored.groupBy("batch_id", "window_start").count().where(F.col("count") != servers.count()).isEmpty()
    assert spark_rows(metrics.read_rate_snapshots(spark, out)) == spark_rows(streams.publish_server_rate_snapshots(spark, tables))


def test_only_batches_with_the_same_offsets_are_looked_up():
    span = lambda partition, first, last: Row(msg_partition=partition, first=first, last=last)
    earlier = {0: [span(0, 0, 99)], 1: [span(0, 100, 199), span(1, 0, 9)], 2: [span(1, 10, 99)], 3: None, 4: [span(0, 0, 500)]}
    assert scoring.overlapping([span(0, 150, 160)], earlier, 4) == [1, 3]
    assert scoring.overlapping([span(1, 5, 10)], earlier, 4) == [1, 2, 3]


def test_messages_are_decoded_once_where_batches_overlap(spark, tmp_path, monkeypatch):
    tables = tables_dir("sf0.01")
    log = str(tmp_path / "log")
    messages = spark.read.parquet(f"{tables}/flow_messages.parquet").where("msg_partition = 0").dropDuplicates(["msg_offset"])
    offsets = sorted(r["msg_offset"] for r in messages.select("msg_offset").collect())
    for first, last in ((0, 199), (190, 389)):
        messages.where(F.col("msg_offset").between(offsets[first], offsets[last])).coalesce(1).write.mode("append").parquet(log)
    seen = spark.sparkContext.accumulator(0)

    def counted(value):
        seen.add(1)
        return value

    plain, count = scoring.decoded_batch, F.udf(counted, "string").asNondeterministic()
    monkeypatch.setattr(scoring, "decoded_batch", lambda parsed: plain(parsed).withColumn("value", count("value")))
    paths = streams.score_stream_into(spark, tables, log, str(tmp_path / "out"), max_files_per_trigger=1)
    assert seen.value == 400
    held = scoring.read_predictions(spark, paths["predictions"]).count() + read_batches(spark, paths["rejects"], "msg_offset long, batch_id long").count()
    assert held == 390
