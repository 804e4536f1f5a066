"""Physical plans: built-in expressions only, broadcast dimensions, pruned scans."""

import re

import pytest

from flowlens.plans import reports
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_class_dictionary_is_broadcast(spark):
    plan = plan_of(reports.correct_per_class(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(reports.attacks_per_server(spark, tables_dir("sf0.01")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<seq:bigint,destination:string,prediction:double>"
    assert "Not(EqualTo(prediction,0.0))" in plan


def test_counts_aggregate_before_shuffle(spark):
    plan = plan_of(reports.traffic_per_server(spark, tables_dir("sf0.01")))
    assert plan.count("partial_count") == 1
