"""Training files, retraining and alarm thresholds, against the rows that they are made from."""

import pytest
from pyspark.sql import functions as F

from flowlens.operators.alarms import alarm_threshold_curve
from flowlens.operators.model import FittedModel
from flowlens.schema import FEATURE_COLUMNS
from flowlens.sources.csv import read_training_csv, write_training_csv

#: Made up: labels that a careless CSV writer or reader would change.
ODD_LABELS = ["", " ", " outer ", 'a "quoted", one', "back\\slash\\", 'ends in \\"', "two\nlines", "carriage\r\nreturn\r", "Ünï", "null", "\t", "#", ",", '"', "\n"]


def test_training_files_keep_any_label_and_column_order(spark, tmp_path):
    values = [(i, *[i / 7 + n for n in range(21)], label) for i, label in enumerate([*ODD_LABELS, None])]
    flows = spark.createDataFrame(values, ", ".join(["flow_uid long", *[f"{c} float" for c in FEATURE_COLUMNS], "label string"]))
    write_training_csv(flows, f"{tmp_path}/files/one")
    write_training_csv(flows.withColumn("flow_uid", F.col("flow_uid") + 100).select("label", *FEATURE_COLUMNS[::-1], "flow_uid"), f"{tmp_path}/files/other", rows_per_file=2)
    assert read_training_csv(spark, f"{tmp_path}/files/*").columns[0] == "flow_uid"
    back = read_training_csv(spark, f"{tmp_path}/files/*")
    kept = flows.where("label is not null")
    expected = kept.union(kept.withColumn("flow_uid", F.col("flow_uid") + 100))
    found = back.select(flows.columns)
    assert found.count() == expected.count() == 2 * len(ODD_LABELS)
    assert found.exceptAll(expected).isEmpty()
    assert back.where("msg_partition is not null or msg_offset is not null").isEmpty()


def test_alarm_curve_matches_brute_force(spark):
    scores = [i / 100 for i in range(101)] + [0.29, 0.57, 0.58, 0.575, 1e-17, 0.9999999999, 1.0, 1.0]
    rows = [("Benign" if i % 3 else "benign", s) for i, s in enumerate(scores)]
    found = alarm_threshold_curve(spark.createDataFrame(rows, "label string, attack_score double")).orderBy("threshold_percent").collect()
    for percent, row in enumerate(found):
        caught = sum(label != "Benign" and s >= percent / 100 for label, s in rows)
        false = sum(label == "Benign" and s >= percent / 100 for label, s in rows)
        assert (row["threshold_percent"], row["caught"], row["false_alarms"]) == (percent, caught, false)
        assert (row["attacks"], row["benign"]) == (found[0]["caught"], found[0]["false_alarms"])
    empty = alarm_threshold_curve(spark.createDataFrame([], "label string, attack_score double")).collect()
    assert len(empty) == 101 and {r["detection_rate"] for r in empty} == {None}
