"""Hourly and daily history of server rates, which outlives the snapshots that it is made from.

What is kept of each hour is how often each server had each rate. Such counts
add up, so a day is made of its hours, percentiles included, and a quiet
server takes one row an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators.traffic import unpivot_server_rates
from flowlens.sources.sinks import read_batches, table_exists, write_by_batch, written

HOUR, DAY = 3600, 86400
COUNTS_SCHEMA = "series string, address string, rate double, readings long, first_at timestamp, hour_start long"
#: A rate is the 95th percentile if at least so many percent of the readings don't exceed it.
PERCENT = 95


def rate_counts(snapshots: DataFrame, servers: DataFrame) -> DataFrame:
    """How often each server had each rate in each hour (UTC), and when first; null, NaN and infinite rates aren't readings."""
    rates = unpivot_server_rates(snapshots, servers).where(F.col("address").isNotNull() & (F.abs("rate") < float("inf")))
    hour = (F.floor(F.unix_seconds("t") / HOUR) * HOUR).alias("hour_start")
    return rates.groupBy("series", "address", "rate", hour).agg(F.count(F.lit(1)).alias("readings"), F.min("t").alias("first_at"))


def keep_rate_history(snapshots: DataFrame, servers: DataFrame, path: str, scratch: str) -> None:
    """Write the counts of each hour to the history at `path`, one partition an hour.

    An hour with fewer readings than the history has of it lost some of its
    snapshots since, so it stays as it was. Running twice changes nothing.
    `scratch` is a new folder for this run.
    """
    spark = snapshots.sparkSession
    new = written(rate_counts(snapshots, servers), f"{scratch}/counts")
    if table_exists(spark, path):
        per_hour = lambda counts, name: counts.groupBy("hour_start").agg(F.sum("readings").alias(name))
        known = per_hour(kept_counts(spark, path), "_known").join(per_hour(new, "_new"), "hour_start").where("_known > _new")
        new = written(new.join(known, "hour_start", "left_anti"), f"{scratch}/newer")
    write_by_batch(new.repartition("hour_start"), path, "hour_start")


def kept_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, COUNTS_SCHEMA, "hour_start")


def rate_history(counts: DataFrame) -> DataFrame:
    """Readings, mean, peak, its first time, and 95th percentile for each hour and day, series and server."""
    start = lambda seconds: F.timestamp_seconds(F.floor(F.col("hour_start") / seconds) * seconds)
    period = lambda name, seconds: F.struct(F.lit(name).alias("period"), start(seconds).alias("period_start"))
    key = ["period", "period_start", "series", "address"]
    timed = counts.select("*", F.inline(F.array(period("hour", HOUR), period("day", DAY))))
    total = F.sum("readings").over(Window.partitionBy(*key))
    up_to_rate = F.sum("readings").over(Window.partitionBy(*key).orderBy("rate"))
    ranked = timed.withColumn("_enough", 100 * up_to_rate >= PERCENT * total)
    return ranked.groupBy(*key).agg(
        F.sum("readings").alias("readings"),
        (F.sum(F.col("rate") * F.col("readings")) / F.sum("readings")).alias("mean_rate"),
        F.max("rate").alias("peak_rate"),
        F.min(F.struct(-F.col("rate"), "first_at"))["first_at"].alias("peak_at"),
        F.min(F.when(F.col("_enough"), F.col("rate"))).alias("p95_rate"),
    )
