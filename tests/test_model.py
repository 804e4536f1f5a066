"""Model preparation against SQL, split laws, fit facts and a save/load round trip."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.operators import model as mdl
from flowlens.plans import training
from tests.conftest import tables_dir

PREP_JOBS = {
    "cast_training_features": training.cast_training_features,
    "assemble_features": training.assemble_features,
    "index_labels": training.index_labels,
    "prepare_training_set": training.prepare_training_set,
}


def test_split_ignores_partitioning(spark):
    tables = tables_dir("sf0.1")
    flows = spark.read.parquet(f"{tables}/labelled_flows.parquet").where(F.col("label").isNotNull())
    one = flows.coalesce(1).select("flow_uid", mdl.is_test().alias("t"))
    many = flows.repartition(7, "label").orderBy(F.rand(5)).select("flow_uid", mdl.is_test().alias("t"))
    assert sorted(one.collect()) == sorted(many.collect())
    frame = flows.select("label", mdl.is_test().alias("t")).toPandas()
    assert abs(frame["t"].mean() - 0.25) < 0.01
    by_label = frame.groupby("label")["t"].agg(["mean", "size"])
    for _, row in by_label[by_label["size"] >= 2000].iterrows():
        assert abs(row["mean"] - 0.25) < 0.05


def test_fit_beats_majority_and_round_trips(spark):
    tables = tables_dir("sf0.01")
    facts = training.train_forest(spark, tables).collect()[0]
    labelled = pd.read_parquet(f"{tables}/labelled_flows.parquet")
    assert facts["num_trees"] == 100 and facts["num_features"] == 21
    assert facts["max_depth"] <= 5
    assert facts["num_classes"] == labelled["label"].dropna().nunique()
    scored = training.score_flows(spark, tables).toPandas()
    labels = training.index_labels(spark, tables).toPandas()["label"].tolist()
    assert scored["predicted_label"].isin(labels).all()
    share = scored["label"].value_counts(normalize=True).iloc[0]
    assert (scored["predicted_label"] == scored["label"]).mean() > share
    summary = training.train_flow_classifier(spark, tables).collect()[0]
    assert summary["train_rows"] + summary["test_rows"] == labelled["label"].notna().sum()
    assert summary["accuracy"] > share
    trip = training.model_round_trip(spark, tables)
    assert trip.count() == len(scored)
    assert trip.where(~F.col("same")).count() == 0


def test_holdout_reports_agree(spark):
    tables = tables_dir("sf0.01")
    acc = training.holdout_accuracy(spark, tables).collect()[0]
    recall = training.holdout_class_recall(spark, tables).toPandas()
    assert recall["total"].sum() == acc["test_rows"]
    assert recall["correct"].sum() == acc["correct"]
    assert (recall["correct"] <= recall["total"]).all()


def test_held_out_flows_of_one_file_are_classified_by_all_cores(spark, tmp_path):
    values = [(i, *[float(i % 2 + n) for n in range(21)], "Benign" if i % 2 else "Flood") for i in range(60)]
    flows = spark.createDataFrame(values, ", ".join(["flow_uid long", *[f"{c} double" for c in mdl.FEATURE_COLUMNS], "label string"]))
    flows.coalesce(1).write.parquet(f"{tmp_path}/labelled_flows.parquet")
    trip = training.model_round_trip(spark, str(tmp_path))
    assert trip.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism > 1
    assert sorted(r["flow_uid"] for r in trip.collect()) == sorted(r["flow_uid"] for r in flows.where(mdl.is_test()).collect())
