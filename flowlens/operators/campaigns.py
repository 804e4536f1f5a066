"""Attack incidents on different servers that the same sources are behind at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.components import connected_components
from flowlens.operators.traffic import incident_flows


def attack_campaigns(scored: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Incidents joined into campaigns: two belong together if they overlap in time and share a source, directly or through others.

    The incidents of one source are taken in order of time. One that starts
    before all earlier ones have ended overlaps the one that lasts longest, so
    each is linked to the first of such a run, and no pairs are compared.
    """
    incident = F.struct("started_at", "destination").alias("incident")
    flows = incident_flows(scored, gap_seconds)
    ends = flows.groupBy("destination", "started_at").agg(F.max("event_time").alias("ended_at"))
    attacks = flows.groupBy("destination", "started_at", "source").agg(F.sum("flows").alias("flows"))
    taking_part = attacks.join(ends, ["destination", "started_at"]).select(incident, "source", "ended_at", "flows")

    by_time = Window.partitionBy("source").orderBy("incident")
    ended = F.max("ended_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(ended.isNull() | (ended < F.col("incident.started_at")), F.col("incident"))
    runs = taking_part.where(F.col("source").isNotNull()).withColumn("_opens", opens)
    links = runs.select(F.col("incident").alias("a"), F.last("_opens", ignorenulls=True).over(by_time).alias("b"))

    # The smallest incident, after which a campaign is named, is the one that starts first.
    named = connected_components(links).withColumnRenamed("node", "incident")
    campaigns = taking_part.join(named, "incident", "left").groupBy(F.coalesce("component", "incident").alias("first"))
    return campaigns.agg(
        F.max("ended_at").alias("ended_at"),
        F.count_distinct("incident").alias("incidents"),
        F.count_distinct("incident.destination").alias("servers"),
        F.count_distinct("source").alias("sources"),
        F.sum("flows").alias("attacks"),
    ).select("first.started_at", F.col("first.destination").alias("first_server"), "ended_at", "incidents", "servers", "sources", "attacks")
