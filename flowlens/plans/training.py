"""Training and held-out evaluation jobs over the labelled flows.

Each function takes (spark, tables_dir) and returns a DataFrame. Each folder
of tables has one place for its model under the session's shared checkpoint
folder. Training replaces the model there; scoring and evaluation load it,
in any process, and train only if there is none yet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.text import format_percent
from flowlens.operators import model as mdl
from flowlens.sources.sinks import table_exists
from flowlens.sources.tables import read_table, run_folder, work_root


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_flows")


def cast_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21 training features as 32-bit floats, null and non-finite values as 0."""
    flows = _labelled(spark, tables_dir)
    return mdl.cast_features(flows).select("flow_uid", *mdl.FEATURE_COLUMNS, "label")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned features packed into one array in model order."""
    flows = mdl.cast_features(_labelled(spark, tables_dir))
    return flows.select("flow_uid", mdl.feature_array().alias("features"))


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class ids: labels numbered by descending row count, ties by label text."""
    return mdl.label_index(_labelled(spark, tables_dir)).select("label", "flows", "label_index")


def prepare_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready rows: feature array and class id of every labelled flow."""
    flows = _labelled(spark, tables_dir)
    rows = mdl.indexer(mdl.ordered_labels(flows)).transform(mdl.labelled_rows(flows))
    return rows.select("flow_uid", mdl.feature_array().alias("features"), "target")


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic 75/25 split on a hash of flow_uid."""
    flows = _labelled(spark, tables_dir).where(F.col("label").isNotNull())
    return flows.select("flow_uid", mdl.is_test().alias("is_test"))


def model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the model of these tables is kept."""
    return f"{work_root(spark)}/flowlens/models/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _fit_and_save(spark: SparkSession, tables_dir: str) -> tuple[mdl.FittedModel, DataFrame]:
    model, rows = mdl.train(_labelled(spark, tables_dir))
    model.save(model_path(spark, tables_dir))
    return model, rows


def saved_model(spark: SparkSession, tables_dir: str) -> str:
    """Path of the model of these tables, fitting one if there is none."""
    path = model_path(spark, tables_dir)
    if not table_exists(spark, f"{path}/stages"):
        _fit_and_save(spark, tables_dir)
    return path


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the 100-tree forest on the training rows and describe it."""
    model, _ = _fit_and_save(spark, tables_dir)
    facts = mdl.describe_forest(model)
    return spark.createDataFrame(
        [(facts["num_trees"], facts["max_depth"], facts["num_features"], facts["num_classes"])],
        "num_trees int, max_depth int, num_features int, num_classes int",
    )


def _test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out flows, dealt evenly to every core.

    A forest takes far longer to classify a row than Spark to read it, and a
    file with few row groups would otherwise be classified by as few tasks.
    """
    flows = _labelled(spark, tables_dir)
    partitions = max(spark.sparkContext.defaultParallelism, flows.rdd.getNumPartitions())
    return mdl.labelled_rows(flows.where(mdl.is_test()).repartition(partitions))


def fitted_model(spark: SparkSession, tables_dir: str) -> mdl.FittedModel:
    """The saved forest of these tables."""
    return mdl.FittedModel.load(saved_model(spark, tables_dir))


def score_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out flows with the predicted class id and name."""
    model = fitted_model(spark, tables_dir)
    return model.score(_test_rows(spark, tables_dir)).select("flow_uid", "label", "prediction", "predicted_label")


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of held-out flows predicted correctly."""
    scored = score_flows(spark, tables_dir)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("predicted_label") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")))


def holdout_class_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class recall on held-out flows with percent text."""
    scored = score_flows(spark, tables_dir)
    per_label = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("predicted_label") == F.col("label")).alias("correct"),
    )
    return per_label.select(
        "label",
        "total",
        "correct",
        (F.col("correct") / F.col("total")).alias("recall"),
        format_percent(F.col("correct"), F.col("total")).alias("accuracy"),
    )


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted model over an earlier copy, load it in a fresh read, and compare predictions row by row.
    """
    model = fitted_model(spark, tables_dir)
    path = f"{run_folder(spark, 'model-copy')}/forest"
    model.save(path)
    model.save(path)
    loaded = mdl.FittedModel.load(path)
    before = model.score(_test_rows(spark, tables_dir)).select(
        "flow_uid", *mdl.FEATURE_COLUMNS, F.col("predicted_label").alias("before")
    )
    after = loaded.score(before).select("flow_uid", "before", F.col("predicted_label").alias("after"))
    return after.withColumn("same", F.coalesce(F.col("before") == F.col("after"), F.lit(False)))


def train_flow_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest, save it with its labels, and report split sizes and held-out accuracy."""
    model, rows = _fit_and_save(spark, tables_dir)
    test = model.score(rows.where(F.col("is_test")).drop("features"))
    held_out = test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("predicted_label") == F.col("label")).alias("correct"),
    )
    train_rows = rows.where(~F.col("is_test")).count()
    return held_out.select(
        F.lit(train_rows).cast("long").alias("train_rows"),
        "test_rows",
        F.lit(len(model.labels)).cast("int").alias("num_classes"),
        F.lit(model.forest.getNumTrees).cast("int").alias("num_trees"),
        F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")).alias("accuracy"),
    )
