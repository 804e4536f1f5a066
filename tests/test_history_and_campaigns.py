"""The rate history as snapshots are deleted, and attack campaigns against brute force."""

import pytest
from pyspark.sql import functions as F

from flowlens.operators.campaigns import attack_campaigns
from flowlens.operators.traffic import incident_flows
from flowlens.plans import reports
from flowlens.sources.tables import read_table
from tests.conftest import tables_dir


def test_history_outlives_its_snapshots(spark, tmp_path):
    tables = tables_dir("sf0.01")
    snapshots = read_table(spark, tables, "rate_snapshots")
    read_table(spark, tables, "servers").write.parquet(f"{tmp_path}/late/servers.parquet")
    # What is left after a clean-up in the middle of an hour.
    cut = snapshots.select(F.percentile_approx(F.unix_seconds("t"), 0.5)).first()[0]
    snapshots.where(F.unix_seconds("t") > cut).write.parquet(f"{tmp_path}/late/rate_snapshots.parquet")
    whole = reports.roll_up_rate_history(spark, tables, f"{tmp_path}/kept").toPandas()
    again = reports.roll_up_rate_history(spark, f"{tmp_path}/late", f"{tmp_path}/kept").toPandas()
    order = ["period", "period_start", "series", "address"]
    assert whole.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    fresh = reports.roll_up_rate_history(spark, f"{tmp_path}/late")
    assert 0 < fresh.count() < len(whole)
    assert whole.where(whole.period == "day").readings.sum() == whole.where(whole.period == "hour").readings.sum()


def brute_force(flows):
    incidents = {}
    for row in flows:
        one = incidents.setdefault((row["started_at"], row["destination"]), {"end": row["event_time"], "sources": set(), "attacks": 0})
        one["end"] = max(one["end"], row["event_time"])
        one["sources"].add(row["source"])
        one["attacks"] += row["flows"]
    names, changed = {key: key for key in incidents}, True
    while changed:
        changed = False
        for a, x in incidents.items():
            for b, y in incidents.items():
                if names[b] < names[a] and a[0] <= y["end"] and b[0] <= x["end"] and (x["sources"] & y["sources"]) - {None}:
                    names[a], changed = names[b], True
    campaigns = {}
    for key, name in names.items():
        campaigns.setdefault(name, []).append(key)
    return sorted(
        (*name, max(incidents[k]["end"] for k in keys), len(keys), len({d for _, d in keys}), len(set().union(*(incidents[k]["sources"] for k in keys)) - {None}), sum(incidents[k]["attacks"] for k in keys))
        for name, keys in campaigns.items()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_campaigns_match_brute_force(spark, scale):
    scored = read_table(spark, tables_dir(scale), "scored_flows")
    found = reports.attack_campaigns(spark, tables_dir(scale)).collect()
    assert sorted(map(tuple, found)) == brute_force(incident_flows(scored).collect())


def test_campaigns_join_through_others_and_at_a_single_second(spark):
    """Made-up attacks: (second, source, destination)."""
    attacks = [(0, "s", "a"), (30, "s", "a"), (30, "s", "b"), (50, "r", "b"), (50, "r", "c"), (51, "q", "c"), (52, "s", "d"), (300, "s", "a"), (20, None, "e"), (20, None, "f")]
    rows = [(i, f"02/03/2026 10:{t // 60:02d}:{t % 60:02d}", source, server, 1.0) for i, (t, source, server) in enumerate(attacks)]
    scored = spark.createDataFrame(rows, "seq long, ts_text string, source string, destination string, prediction double")
    found = sorted(map(tuple, attack_campaigns(scored).collect()))
    assert found == brute_force(incident_flows(scored).collect())
    assert [(r[1], r[3]) for r in found] == [("a", 3), ("e", 1), ("f", 1), ("d", 1), ("a", 1)]
    assert attack_campaigns(scored.where("false")).isEmpty()
