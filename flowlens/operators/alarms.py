"""How many attacks an alarm catches, and how many false alarms it raises, for each threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schema import BENIGN_LABEL


def alarm_threshold_curve(scored: DataFrame) -> DataFrame:
    """One row for each threshold from 0 to 100 percent; `scored` has `label` and `attack_score` (0 to 1).

    A flow raises an alarm when its score reaches the threshold. Flows are
    first counted by the highest threshold that they reach, so that only 101
    rows meet the thresholds. Rates are null where there is nothing to divide by.
    """
    reaches = lambda percent: F.col("attack_score") >= percent / F.lit(100.0)
    # Scaling may round across a threshold, so its neighbours are compared as well.
    near = F.floor(F.col("attack_score") * 100)
    highest = F.when(reaches(near + 1), near + 1).when(reaches(near), near).otherwise(near - 1)
    benign = F.col("label") == BENIGN_LABEL
    reached = scored.groupBy(F.least(highest, F.lit(100)).alias("threshold_percent")).agg(F.count_if(~benign).alias("_attacks"), F.count_if(benign).alias("_benign"))

    thresholds = scored.sparkSession.range(101).select(F.col("id").alias("threshold_percent"))
    from_here = Window.orderBy(F.desc("threshold_percent")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("threshold_percent").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = lambda column, rows: F.coalesce(F.sum(column).over(rows), F.lit(0))
    counted = thresholds.join(reached, "threshold_percent", "left").select(
        F.col("threshold_percent").cast("int").alias("threshold_percent"),
        total("_attacks", everything).alias("attacks"),
        total("_benign", everything).alias("benign"),
        total("_attacks", from_here).alias("caught"),
        total("_benign", from_here).alias("false_alarms"),
    )
    return counted.withColumns(
        {"detection_rate": F.try_divide("caught", "attacks"), "false_alarm_rate": F.try_divide("false_alarms", "benign")}
    )
