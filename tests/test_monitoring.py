"""Jobs from raw input to a report, against counts made from their parts, and feature drift against numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators.drift import feature_drift
from flowlens.plans import reports
from flowlens.schema import FEATURE_COLUMNS
from flowlens.sources.tables import read_table
from flowlens.streaming.snapshots import publish_rate_snapshots, published_rate_snapshots
from tests.conftest import tables_dir


def test_snapshots_published_batch_by_batch_equal_those_published_at_once(spark, tmp_path):
    tables = tables_dir("sf0.001")
    scored, servers = read_table(spark, tables, "scored_flows"), read_table(spark, tables, "servers")
    scored = scored.withColumn("batch_id", F.pmod("seq", F.lit(3)))
    for newest in (0, 1, 1, 2):
        publish_rate_snapshots(scored.where(F.col("batch_id") <= newest), servers, f"{tmp_path}/stepwise")
    publish_rate_snapshots(scored, servers, f"{tmp_path}/once")
    one, other = (published_rate_snapshots(spark, f"{tmp_path}/{name}").drop("batch_id") for name in ("stepwise", "once"))
    assert one.count() == other.count() == 2 * reports.server_window_rates(spark, tables).select("window_start").distinct().count()
    assert one.exceptAll(other).isEmpty()


def _rows(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "v float").select(*[F.col("v").alias(c) for c in FEATURE_COLUMNS])


def test_drift_is_the_largest_gap_between_cumulative_shares(spark):
    random = np.random.default_rng(5)
    one = np.concatenate([random.normal(0, 3, 300), [0.0, -0.0, 1e-40, 3e38, -3e38]]).astype(np.float32)
    other = np.concatenate([random.normal(1, 2, 200), one[:50], [-0.0] * 9]).astype(np.float32)
    share = lambda side, x: np.searchsorted(np.sort(side), x, side="right") / len(side)
    points = np.concatenate([one, other])
    expected = np.abs(share(one, points) - share(other, points)).max()
    for a, b in ((one, other), (other, one)):
        found = feature_drift(_rows(spark, a), _rows(spark, b)).collect()
        assert len(found) == len(FEATURE_COLUMNS)
        assert all(r["drift"] == pytest.approx(expected) and (r["train_rows"], r["live_rows"]) == (len(a), len(b)) for r in found)
    assert {r["drift"] for r in feature_drift(_rows(spark, one), _rows(spark, one)).collect()} == {0.0}
    assert {(r["live_rows"], r["drift"]) for r in feature_drift(_rows(spark, one), _rows(spark, [])).collect()} == {(0, None)}
