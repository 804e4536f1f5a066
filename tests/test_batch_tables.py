"""Tables written by batch: compaction, the keyed store that a stream feeds, and snapshots that go on from earlier ones."""

import os

import pytest
from pyspark.sql import functions as F

from flowlens.operators import accuracy
from flowlens.plans import streams
from flowlens.sources.sinks import write_by_batch
from flowlens.streaming.snapshots import publish_accuracy, published_accuracy
from tests.compare import spark_rows
from tests.conftest import tables_dir


def files_below(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def numbered(spark, *rows):
    return spark.createDataFrame(list(rows), "k string, v long")


def newest(rows):
    return rows.groupBy("k").agg(F.max_by("v", "batch_id").alias("v"), F.max("batch_id").alias("batch_id"))


def test_accuracy_snapshots_go_on_from_earlier_ones(spark, tmp_path):
    tables = tables_dir("sf0.01")
    scored, classes = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("scored_flows", "traffic_classes"))
    whole = spark_rows(streams.publish_accuracy_snapshots(spark, tables))
    path = str(tmp_path / "accuracy")
    middle = scored.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    publish_accuracy(scored.where(F.col("batch_id") <= middle), classes, path)
    written = {name: os.stat(f"{path}/snapshots/{name}").st_mtime_ns for name in os.listdir(f"{path}/snapshots") if name.startswith("batch_id=")}
    assert spark_rows(streams.publish_accuracy_snapshots(spark, tables, path)) == whole
    publish_accuracy(scored.where(F.col("batch_id") == middle), classes, path)
    assert spark_rows(published_accuracy(spark, path)) == whole
    rewritten = {name for name, time in written.items() if os.stat(f"{path}/snapshots/{name}").st_mtime_ns != time}
    assert rewritten == {f"batch_id={middle}"}


def test_many_batches_are_written_by_many_tasks_in_one_file_each(spark, tmp_path):
    rows = spark.range(400).select("id", (F.col("id") % 40).alias("batch_id"))
    write_by_batch(rows.repartition("batch_id"), str(tmp_path / "t"))
    names = [name for _, _, found in os.walk(tmp_path / "t") for name in found if name.endswith(".parquet")]
    assert len(names) == 40
    assert len({name.split("-")[1] for name in names}) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 400


def test_counts_beside_accuracy_snapshots_take_few_files(spark, tmp_path):
    tables = tables_dir("sf0.01")
    scored, classes = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("scored_flows", "traffic_classes"))
    publish_accuracy(scored, classes, str(tmp_path))
    batches = scored.select("batch_id").distinct().count()
    assert files_below(tmp_path / "snapshots") == batches
    assert files_below(tmp_path / "totals") < batches / 2
