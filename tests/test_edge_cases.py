"""Hand-made inputs for the rules that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowlens.functions import coerce_float_text, format_percent
from flowlens.operators import accuracy, store, traffic
from flowlens.schema import PREDICTIONS_SCHEMA

CLASSES = [(0, "Benign", "benign"), (1, "x", "ddos"), (2, "y", "dos"), (3, "z", "bot")]


def classes_df(spark):
    return spark.createDataFrame(CLASSES, "class_id int, label string, family string")


def scored_df(spark, rows):
    """rows: (seq, batch_id, ts_text, source, destination, label, prediction)."""
    full = [(s, b, dt.datetime(2026, 3, 2), ts, src, dst, lab, pred) for s, b, ts, src, dst, lab, pred in rows]
    return spark.createDataFrame(full, PREDICTIONS_SCHEMA)


def test_percent_text_rounds_half_up_exactly(spark):
    pairs = [(1, 16), (3, 2000), (23, 80), (2, 3), (5, 5), (0, 0), (0, 7)]
    df = spark.createDataFrame(pairs, "c long, t long")
    got = [r[0] for r in df.select(format_percent(F.col("c"), F.col("t"))).collect()]
    assert got == ["6.3%", "0.2%", "28.8%", "66.7%", "100.0%", None, "0.0%"]


def test_feature_text_coercion(spark):
    tokens = ["1e3", "+3", ".5", "5.", " 1.5 ", "", None, "abc", "1d", "1f", "0x1p3", "1_000", "NaN", "Infinity",
              "-inf", "1e39", "-0.25", "3.4028235e38", "1E-3", "1e+2", "."]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r[0] for r in df.select(coerce_float_text(F.col("t"))).collect()]
    expected = [1000.0, 3.0, 0.5, 5.0, 1.5] + [0.0] * 11 + [-0.25, pytest.approx(3.4028235e38, rel=1e-7), pytest.approx(0.001), 100.0, 0.0]
    assert got == expected


def test_slot_accuracy_differs_from_accuracy_by_name(spark):
    # One batch: label x has 10 rows, 1 correct; label y has 8 rows, all correct.
    rows = [(i, 1, f"t{i}", "s", "d", "x", 1.0 if i == 0 else 2.0) for i in range(10)]
    rows += [(100 + i, 1, f"u{i}", "s", "d", "y", 2.0) for i in range(8)]
    scored = scored_df(spark, rows)
    by_name = {r["label"]: r["accuracy"] for r in accuracy.class_accuracy_report(scored, classes_df(spark)).collect()}
    assert by_name == {"x": "10.0%", "y": "100.0%"}
    slots = {r["slot"]: r["accuracy"] for r in accuracy.rank_slot_accuracy(scored, classes_df(spark)).collect()}
    assert slots[1] == "80.0%" and slots[2] == "12.5%"
    assert slots[3] is None and slots[7] == "50.0%"


def test_ties_and_fewer_than_six_classes(spark):
    # Three labels; y and z tie on totals; z is never predicted correctly.
    rows = [(1, 1, "a", "s", "d", "x", 1.0), (2, 1, "b", "s", "d", "x", 1.0), (3, 1, "c", "s", "d", "x", 0.0),
            (4, 1, "e", "s", "d", "z", 0.0), (5, 1, "f", "s", "d", "y", 2.0), (6, 1, "g", "s", "d", None, 1.0)]
    report = accuracy.class_accuracy_report(scored_df(spark, rows), classes_df(spark)).collect()
    assert [(r["rank"], r["label"], r["total"], r["correct"], r["accuracy"]) for r in report] == [
        (1, "x", 3, 2, "66.7%"), (2, "y", 1, 1, "100.0%"), (3, "z", 1, 0, "0.0%")]
    wide = {r["metric"]: [r[f"c{i}"] for i in range(1, 7)] for r in accuracy.accuracy_report_wide(
        scored_df(spark, rows), classes_df(spark)).collect()}
    assert wide["Traffic Class"] == ["x", "y", "z", None, None, None]
    assert wide["Total"] == ["3", "1", "1", None, None, None]


def test_latest_row_per_key_wins_and_copies_count_once(spark):
    rows = [(1, 1, "t", "s", "d", "x", 1.0), (5, 2, "t", "s", "d", "y", 2.0), (5, 2, "t", "s", "d", "y", 2.0),
            (3, 1, "t", "s", "d ", "x", 0.0)]
    scored = scored_df(spark, rows)
    latest = {(r["destination"], r["seq"]) for r in store.stored_predictions(scored).collect()}
    assert latest == {("d", 5), ("d ", 3)}
    counts = {r["label"]: r["flows"] for r in accuracy.class_counts(scored).collect()}
    assert counts == {"x": 2, "y": 1}
    gap = {r["destination"]: (r["stream_rows"], r["stored_rows"], r["overwritten"])
           for r in store.overwritten_per_server(scored).collect()}
    assert gap == {"d": (2, 1, 1), "d ": (1, 1, 0)}


def test_rates_windows_and_roster_fill(spark):
    # Ten flows to one server inside a five-second window, one flow to a server outside the roster.
    rows = [(i, 1, f"02/03/2026 10:00:0{i % 5}", "s", "10.0.0.1", "x", 1.0 if i % 2 else 0.0) for i in range(10)]
    rows.append((50, 1, "02/03/2026 10:00:01", "s", "10.9.9.9", "x", 0.0))
    rows.append((51, 1, "n/a", "s", "10.0.0.1", "x", 0.0))
    scored = scored_df(spark, rows)
    servers = spark.createDataFrame([("10.0.0.1", "a", "h1", "w"), ("10.0.0.2", "b", "h2", "e")],
                                    "address string, slot string, hostname string, site string")
    five = traffic.server_window_rates(scored, 5).where(F.col("destination") == "10.0.0.1").collect()
    assert len(five) == 1 and five[0]["traffic_rate"] == 2.0 and five[0]["attack_rate"] == 1.0
    filled = traffic.roster_filled_rates(scored, servers, 5).collect()
    assert sorted((r["address"], r["traffic"]) for r in filled) == [("10.0.0.1", 10), ("10.0.0.2", 0)]
    wide = traffic.pivot_server_rates(scored, servers, 5).collect()
    assert {r["series"]: (r["a"], r["b"], r["c"]) for r in wide} == {"traffic": (2.0, 0.0, 0.0), "attack": (1.0, 0.0, 0.0)}
    gate = traffic.complete_windows(scored, 5, 2).collect()
    assert gate == []
    assert traffic.complete_windows(scored, 5, 1).count() == 0


def test_hot_threshold_is_strict(spark):
    rows = [(i, 1, "02/03/2026 10:00:00", "s", "a", "x", 0.0) for i in range(300)]
    rows += [(1000 + i, 1, "02/03/2026 10:00:01", "s", "a", "x", 1.0) for i in range(301)]
    scored = scored_df(spark, rows)
    flags = {r["window_start"].second: r["is_hot"] for r in traffic.flag_hot_servers(scored).collect()}
    assert flags == {0: False, 1: True}
    alerts = traffic.overloaded_server_seconds(scored).collect()
    assert [(a["traffic"], a["attacks"]) for a in alerts] == [(301, 301)]


def _replay_lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_store_is_unchanged_when_a_batch_is_replayed(spark, tmp_path):
    from flowlens.plans import reports

    folder = tmp_path / "tables"
    folder.mkdir()
    rows = [(1, 1, "t", "s", "d", "x", 1.0), (2, 2, "t", "s", "d", "y", 2.0), (3, 2, "u", "s", "d", "y", 0.0)]
    scored_df(spark, rows).write.parquet(str(folder / "scored_flows.parquet"))
    once = sorted(reports.latest_predictions(spark, str(folder)).collect())
    replayed = tmp_path / "replayed"
    replayed.mkdir()
    scored_df(spark, rows + [r for r in rows if r[1] == 2]).write.parquet(str(replayed / "scored_flows.parquet"))
    twice = sorted(reports.latest_predictions(spark, str(replayed)).collect())
    assert once == twice
    assert [(r["ts_text"], r["seq"]) for r in once] == [("t", 2), ("u", 3)]


def test_global_positions_match_a_sort(spark):
    from flowlens.operators.ranking import global_positions

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    got = global_positions(df, ["g", "k"], partitions=7).select("g", "k", "position").collect()
    expected = sorted((r["g"], r["k"]) for r in df.collect())
    assert sorted((r["position"], r["g"], r["k"]) for r in got) == [(i + 1, g, k) for i, (g, k) in enumerate(expected)]


def test_wide_report_has_three_rows_without_labels(spark):
    rows = [(1, 1, "a", "s", "d", None, 1.0), (2, 1, "b", "s", "d", None, 0.0)]
    wide = accuracy.accuracy_report_wide(scored_df(spark, rows), classes_df(spark)).collect()
    assert sorted(r["metric"] for r in wide) == ["Accuracy", "Total", "Traffic Class"]
    assert all(r[f"c{i}"] is None for r in wide for i in range(1, 7))
