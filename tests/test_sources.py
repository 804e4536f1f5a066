"""Readers and writers round-trip the tables they are given."""

import os

import pytest
from pyspark.sql import functions as F

from flowlens.schema import FEATURES
from flowlens.sources.csv import read_labelled_csv
from tests.conftest import tables_dir


def test_labelled_csv_reads_by_header_name(spark, tmp_path):
    flows = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "labelled_flows.parquet"))
    wire = {column: wire for wire, column in FEATURES}
    shuffled = [c for _, c in FEATURES][::-1]
    out = str(tmp_path / "labelled_csv")
    flows.select(
        F.col("dst_port").alias("Dst Port"),
        *[F.col(c).alias(wire[c]) for c in shuffled],
        F.col("label").alias("Label"),
    ).write.option("header", "true").csv(out)
    back = read_labelled_csv(spark, out)
    assert back.columns == [c for _, c in FEATURES] + ["label"]
    expected = flows.select(*[c for _, c in FEATURES], "label")
    def norm(df):
        return df.select(
            *[F.when(F.isnan(c), F.lit(-7.0)).otherwise(F.coalesce(F.col(c), F.lit(-9.0))).alias(c) for _, c in FEATURES],
            "label",
        )

    left, right = norm(back), norm(expected)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_labelled_csv_names_missing_columns(spark, tmp_path):
    out = str(tmp_path / "bad_csv")
    spark.createDataFrame([(1.0, "Bot")], "`Bwd Pkt Len Min` double, Label string").write.option("header", "true").csv(out)
    with pytest.raises(ValueError, match="Subflow Fwd Byts"):
        read_labelled_csv(spark, out)


def test_message_log_segments_hold_at_most_the_cap(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from flowlens.sources.sinks import publish_message_log

    messages = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "flow_messages.parquet"))
    out = str(tmp_path / "log")
    publish_message_log(messages, out, 400)
    files = glob.glob(f"{out}/msg_partition=*/*.parquet")
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in files]
    assert max(sizes) <= 400 and sum(sizes) == messages.count()
    back = spark.read.parquet(out).select("msg_partition", "msg_offset", "arrival_time", "topic", "value")
    assert back.exceptAll(messages.select(*back.columns)).count() == 0


def test_csv_files_of_different_column_order_read_the_same(spark, tmp_path):
    wires = [wire for wire, _ in FEATURES]
    for name, header in (("a b.csv", [*wires, "Label"]), ("c+d.csv", ["Label", "extra", *reversed(wires)]), ("e.csv", [*wires, "Label"])):
        values = {wire: str(i) for i, wire in enumerate(wires)} | {"Label": "Benign", "extra": "x"}
        (tmp_path / name).write_text("\n".join([",".join(header), ",".join(values[h] for h in header)]) + "\n")
    rows = read_labelled_csv(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [(*map(float, range(21)), "Benign")] * 3
