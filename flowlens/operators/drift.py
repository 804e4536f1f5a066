"""How far live feature values have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schema import FEATURE_COLUMNS
from flowlens.sources.tables import work_root


def _bucket(value: Column) -> Column:
    """Whole numbers that rise with 32-bit `value`, 256 for each factor of e, so each holds a bounded number of values."""
    size = F.floor(F.ln(F.abs(value.cast("double"))) * 256) + 40_000
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0)).cast("int")


def _values(rows: DataFrame, train: int, live: int) -> DataFrame:
    values = rows.select(*FEATURE_COLUMNS).unpivot([], FEATURE_COLUMNS, "feature", "value")
    return values.groupBy("feature", "value").agg((F.count(F.lit(1)) * train).alias("train"), (F.count(F.lit(1)) * live).alias("live"))


def feature_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """Per model feature the rows on each side and the largest gap between their cumulative shares.

    Both sides carry the cleaned 32-bit features. `drift` is 0 for equal
    distributions, 1 for disjoint ones, and null when a side has no rows.
    Equal values are counted first. Running sums then go over buckets of
    values and inside each bucket, so no task sorts a whole feature.
    """
    spark = training.sparkSession
    work_root(spark)
    both = _values(training, 1, 0).unionByName(_values(live, 0, 1)).groupBy("feature", "value")
    counts = both.agg(F.sum("train").alias("train"), F.sum("live").alias("live")).withColumn("bucket", _bucket(F.col("value"))).checkpoint()

    feature = Window.partitionBy("feature")
    below = feature.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy("feature", "bucket").agg(F.sum("train").alias("t"), F.sum("live").alias("l"))
    buckets = sums.select(
        "feature",
        "bucket",
        F.coalesce(F.sum("t").over(below), F.lit(0)).alias("train_below"),
        F.coalesce(F.sum("l").over(below), F.lit(0)).alias("live_below"),
        F.sum("t").over(feature).alias("train_rows"),
        F.sum("l").over(feature).alias("live_rows"),
    )
    upto = Window.partitionBy("feature", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.select("feature", "bucket", F.sum("train").over(upto).alias("train"), F.sum("live").over(upto).alias("live"))
    share = lambda side: F.try_divide(F.col(f"{side}_below") + F.col(side), F.col(f"{side}_rows"))
    drift = running.join(buckets, ["feature", "bucket"]).groupBy("feature").agg(
        F.max("train_rows").alias("train_rows"), F.max("live_rows").alias("live_rows"), F.max(F.abs(share("train") - share("live"))).alias("drift")
    )
    names = spark.createDataFrame([(name,) for name in FEATURE_COLUMNS], "feature string")
    number = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    return names.join(drift, "feature", "left").select("feature", number("train_rows"), number("live_rows"), "drift")
