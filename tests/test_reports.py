"""Report jobs against their plain-SQL statements, on a regular and an irregular table set."""

import pytest

from flowlens.plans import sql_statement, reports
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import tables_dir

REPORT_JOBS = {
    "class_counts": reports.class_counts,
    "correct_per_class": reports.correct_per_class,
    "top_classes": reports.top_classes,
    "top_correct_classes": reports.top_correct_classes,
    "overall_accuracy": reports.overall_accuracy,
    "rank_slot_accuracy": reports.rank_slot_accuracy,
    "class_accuracy_report": reports.class_accuracy_report,
    "accuracy_report_wide": reports.accuracy_report_wide,
    "label_lookup": reports.label_lookup,
    "correct_predictions": reports.correct_predictions,
    "top_class_predicted_rows": reports.top_class_predicted_rows,
    "latest_predictions": reports.latest_predictions,
    "overwritten_predictions_per_server": reports.overwritten_predictions_per_server,
    "predicted_attack_flows": reports.predicted_attack_flows,
    "attack_mix_per_server": reports.attack_mix_per_server,
    "attacks_per_server": reports.attacks_per_server,
    "traffic_per_server": reports.traffic_per_server,
    "server_window_rates": reports.server_window_rates,
    "flag_hot_servers": reports.flag_hot_servers,
    "overloaded_server_seconds": reports.overloaded_server_seconds,
    "complete_windows": reports.complete_windows,
    "server_positions": reports.server_positions,
    "top_attacking_sources": reports.top_attacking_sources,
    "server_traffic_summary": reports.server_traffic_summary,
    "roster_filled_rates": reports.roster_filled_rates,
    "pivot_server_rates": reports.pivot_server_rates,
    "unpivot_server_rates": reports.unpivot_server_rates,
    "latest_rate_snapshot": reports.latest_rate_snapshot,
    "server_rates_report": reports.server_rates_report,
    "confusion_counts": reports.confusion_counts,
    "attack_family_rates": reports.attack_family_rates,
    "server_attack_incidents": reports.server_attack_incidents,
    "roll_up_rate_history": reports.roll_up_rate_history,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_JOBS))
def test_report_matches_sql(spark, name, scale):
    tables = tables_dir(scale)
    result = REPORT_JOBS[name](spark, tables)
    columns, expected = duck_rows(duck(tables), sql_statement(name))
    assert result.columns == columns
    assert spark_rows(result) == expected


def test_minute_windows_match_sql(spark):
    from flowlens.operators import traffic

    tables = tables_dir("odd")
    scored = spark.read.parquet(f"{tables}/scored_flows.parquet")
    result = traffic.server_window_rates(scored, 60)
    sql = (
        sql_statement("server_window_rates")
        .replace("date_trunc('second', event_time) + INTERVAL 1 SECOND", "date_trunc('minute', event_time) + INTERVAL 60 SECOND")
        .replace("date_trunc('second', event_time)", "date_trunc('minute', event_time)")
        .replace("CAST(count(*) AS DOUBLE) AS traffic_rate", "count(*) / 60.0 AS traffic_rate")
        .replace("CAST(count(*) FILTER (WHERE prediction <> 0) AS DOUBLE) AS attack_rate", "count(*) FILTER (WHERE prediction <> 0) / 60.0 AS attack_rate")
    )
    columns, expected = duck_rows(duck(tables), sql)
    assert result.columns == columns
    assert spark_rows(result) == expected
