"""Per-server traffic and attack rates.

A flow is an attack when its predicted class id is not the benign id (0).
Rates are counts per event-time window divided by the window length, with
windows aligned to multiples of the length since the epoch. The server
roster (`servers`) names the monitored servers and their snapshot slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.timefmt import parse_event_time
from flowlens.operators.store import distinct_seq
from flowlens.schema import BENIGN_CLASS_ID, HOT_THRESHOLD, RATE_WINDOW_SECONDS, SERVER_COUNT, SLOT_COLUMNS


def is_attack(benign_id: int = BENIGN_CLASS_ID) -> Column:
    return F.col("prediction") != F.lit(float(benign_id))


def with_event_time(scored: DataFrame) -> DataFrame:
    """Parse `ts_text` to `event_time`; rows whose text does not parse are left out."""
    return scored.withColumn("event_time", parse_event_time(F.col("ts_text"))).where(F.col("event_time").isNotNull())


def _window(seconds: int) -> Column:
    return F.window("event_time", f"{int(seconds)} seconds")


def window_counts(rows: DataFrame, seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Traffic and attack counts and per-second rates per (window, destination).

    `rows` carries `event_time`, `destination` and `prediction`. The count is
    a partial-then-final hash aggregate: a destination that takes a quarter
    of all traffic is summed inside every task before the shuffle.
    """
    return (
        rows.groupBy(_window(seconds).alias("w"), "destination")
        .agg(F.count(F.lit(1)).alias("traffic"), F.count_if(is_attack()).alias("attacks"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "destination",
            "traffic",
            "attacks",
            (F.col("traffic") / F.lit(float(seconds))).alias("traffic_rate"),
            (F.col("attacks") / F.lit(float(seconds))).alias("attack_rate"),
        )
    )


def _flows_for_windows(scored: DataFrame) -> DataFrame:
    return with_event_time(distinct_seq(scored.select("seq", "ts_text", "destination", "prediction")))


def server_window_rates(scored: DataFrame, seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Rates per event-time window and destination over distinct scored rows."""
    return window_counts(_flows_for_windows(scored), seconds)


def flag_hot_servers(
    scored: DataFrame, seconds: int = RATE_WINDOW_SECONDS, threshold: float = HOT_THRESHOLD
) -> DataFrame:
    """Window rates with `is_hot`: traffic rate strictly above the threshold."""
    return server_window_rates(scored, seconds).withColumn("is_hot", F.col("traffic_rate") > F.lit(float(threshold)))


def overloaded_server_seconds(scored: DataFrame, threshold: float = HOT_THRESHOLD) -> DataFrame:
    """Every one-second window in which a destination received more than `threshold` flows."""
    return (
        server_window_rates(scored, 1)
        .where(F.col("traffic") > F.lit(threshold))
        .select("window_start", "destination", "traffic", "attacks")
    )


def attacks_per_server(scored: DataFrame) -> DataFrame:
    """Predicted attacks per destination; destinations with none are absent."""
    rows = distinct_seq(scored.select("seq", "destination", "prediction"))
    return rows.where(is_attack()).groupBy("destination").agg(F.count(F.lit(1)).alias("attacks"))


def traffic_per_server(scored: DataFrame) -> DataFrame:
    """All distinct scored rows per destination."""
    rows = distinct_seq(scored.select("seq", "destination"))
    return rows.groupBy("destination").agg(F.count(F.lit(1)).alias("traffic"))


def predicted_attack_flows(scored: DataFrame) -> DataFrame:
    """Distinct scored rows predicted as any class but benign, unknown ids included."""
    rows = distinct_seq(scored.select("seq", "destination", "label", "prediction"))
    return rows.where(is_attack())


def attack_mix_per_server(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Predicted attacks per destination broken down by predicted class name."""
    from flowlens.operators.accuracy import with_predicted_label

    attacks = predicted_attack_flows(scored).select("destination", "prediction")
    per_id = attacks.groupBy("destination", "prediction").agg(F.count(F.lit(1)).alias("flows"))
    named = with_predicted_label(per_id, classes)
    return named.groupBy("destination", "predicted_label").agg(F.sum("flows").cast("long").alias("flows"))


def complete_windows(scored: DataFrame, seconds: int = RATE_WINDOW_SECONDS, servers: int = SERVER_COUNT) -> DataFrame:
    """Windows in which exactly `servers` destinations have traffic and as many have attacks."""
    per_server = server_window_rates(scored, seconds)
    return (
        per_server.groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).cast("int").alias("servers"),
            F.count_if(F.col("attacks") > 0).cast("int").alias("attacked"),
        )
        .where((F.col("servers") == servers) & (F.col("attacked") == servers))
    )


def server_positions(scored: DataFrame) -> DataFrame:
    """Distinct destinations numbered from 1 in byte-wise text order, as the reports list them.

    Positions come from range partitions with per-partition offsets, so the
    distinct set never has to fit one task.
    """
    from flowlens.operators.ranking import global_positions

    destinations = scored.select("destination").distinct()
    return global_positions(destinations, ["destination"]).select(
        "destination", F.col("position").cast("int").alias("position")
    )


def top_attacking_sources(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k sources with the most predicted attack flows and how many servers they hit.

    Counting distinct destinations per source is planned as an aggregate on
    (source, destination) first, so a flooding source is reduced map-side.
    """
    rows = distinct_seq(scored.select("seq", "source", "destination", "prediction")).where(is_attack())
    per_source = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("attacks"), F.countDistinct("destination").alias("servers")
    )
    top = per_source.orderBy(F.col("attacks").desc(), F.col("source").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("attacks").desc(), F.col("source").asc())).cast("int")
    return top.select(rank.alias("rank"), "source", "attacks", "servers")


def server_traffic_summary(scored: DataFrame, servers: DataFrame) -> DataFrame:
    """Whole-period traffic, attacks and attack share for every roster server, zero-filled.

    Flows are aggregated to one row per destination before meeting the roster.
    """
    rows = distinct_seq(scored.select("seq", "destination", "prediction"))
    per_dest = rows.groupBy("destination").agg(
        F.count(F.lit(1)).alias("traffic"), F.count_if(is_attack()).alias("attacks")
    )
    roster = servers.select("address", "slot")
    joined = roster.join(per_dest, roster["address"] == per_dest["destination"], "left")
    traffic = F.coalesce(F.col("traffic"), F.lit(0)).cast("long")
    attacks = F.coalesce(F.col("attacks"), F.lit(0)).cast("long")
    return joined.select(
        "address",
        "slot",
        traffic.alias("traffic"),
        attacks.alias("attacks"),
        F.when(traffic > 0, attacks / traffic).alias("attack_share"),
    )


def roster_filled_rates(scored: DataFrame, servers: DataFrame, seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """One row per active window and roster server; servers without rows get zeros.

    Window counts are tagged with the roster (a broadcast dimension join),
    then gathered per window into a map holding only roster destinations, so
    it never exceeds the roster's size. Each window then meets every roster
    server, which is what the result holds, and looks it up in that map. The
    log is read once.
    """
    counts = server_window_rates(scored, seconds)
    roster = servers.select(F.col("address").alias("destination"), F.lit(True).alias("_in_roster"))
    tagged = counts.join(roster, "destination", "left")
    entry = F.when(
        F.col("_in_roster"),
        F.struct(F.col("destination"), F.struct(F.col("traffic"), F.col("attacks"))),
    )
    per_window = tagged.groupBy("window_start", "window_end").agg(
        F.map_from_entries(F.collect_list(entry)).alias("_seen")
    )
    spread = per_window.crossJoin(servers.select("address", "slot"))
    hit = F.element_at(F.col("_seen"), F.col("address"))
    traffic = F.coalesce(hit["traffic"], F.lit(0)).cast("long")
    attacks = F.coalesce(hit["attacks"], F.lit(0)).cast("long")
    return spread.select(
        "window_start",
        "window_end",
        "address",
        "slot",
        traffic.alias("traffic"),
        attacks.alias("attacks"),
        (traffic / F.lit(float(seconds))).alias("traffic_rate"),
        (attacks / F.lit(float(seconds))).alias("attack_rate"),
    )


def pivot_server_rates(scored: DataFrame, servers: DataFrame, seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Each active window as two wide rows (traffic, attack) with one rate column per slot a..m.

    A conditional aggregate per slot letter does the pivot; destinations
    outside the roster keep their window active but fill no column.
    """
    counts = server_window_rates(scored, seconds)
    roster = servers.select(F.col("address").alias("destination"), "slot")
    tagged = counts.join(roster, "destination", "left")
    div = F.lit(float(seconds))
    cells = []
    for slot in SLOT_COLUMNS:
        cells.append(F.sum(F.when(F.col("slot") == slot, F.col("traffic")).otherwise(0)).alias(f"t_{slot}"))
        cells.append(F.sum(F.when(F.col("slot") == slot, F.col("attacks")).otherwise(0)).alias(f"x_{slot}"))
    wide = tagged.groupBy("window_start", "window_end").agg(*cells)
    series = F.array(
        F.struct(F.lit("traffic").alias("series"), *[(F.col(f"t_{s}") / div).alias(s) for s in SLOT_COLUMNS]),
        F.struct(F.lit("attack").alias("series"), *[(F.col(f"x_{s}") / div).alias(s) for s in SLOT_COLUMNS]),
    )
    return wide.select("window_start", "window_end", F.inline(series)).select(
        "series", "window_start", "window_end", *SLOT_COLUMNS
    )


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Rate snapshots with exact repeats counted once."""
    return snapshots.select("series", "t", "batch_id", *SLOT_COLUMNS).distinct()


def unpivot_server_rates(snapshots: DataFrame, servers: DataFrame) -> DataFrame:
    """Wide snapshots back to one row per snapshot and slot, named by roster address."""
    long_rows = snapshot_rows(snapshots).unpivot(["series", "t", "batch_id"], SLOT_COLUMNS, "slot", "rate")
    roster = servers.select("slot", "address")
    return long_rows.join(roster, "slot", "left").select("series", "t", "batch_id", "slot", "address", "rate")


def latest_rate_snapshot(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot row per series: greatest `t`, ties to the higher `batch_id`."""
    rows = snapshot_rows(snapshots)
    rest = ["t", "batch_id", *SLOT_COLUMNS]
    return (
        rows.groupBy("series")
        .agg(F.max_by(F.struct(*rest), F.struct("t", "batch_id")).alias("_row"))
        .select("series", *[F.col("_row." + c).alias(c) for c in rest])
    )


def server_rates_report(
    snapshots: DataFrame, servers: DataFrame, threshold: float = HOT_THRESHOLD
) -> DataFrame:
    """Current rate of every roster server per series, its list position and an overload flag."""
    latest = latest_rate_snapshot(snapshots).unpivot(["series", "t", "batch_id"], SLOT_COLUMNS, "slot", "rate")
    roster = servers.select("address", "slot").withColumn(
        "position", F.row_number().over(Window.orderBy("address")).cast("int")
    )
    joined = latest.join(roster, "slot")
    hot = F.when(F.col("rate").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.col("series") == "traffic") & (F.col("rate") > F.lit(float(threshold)))
    )
    return joined.select("series", "t", "batch_id", "address", "slot", "position", "rate", hot.alias("is_hot"))


def ingest_throughput(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """Messages received per arrival-time window and per second; copies counted once."""
    rows = messages.select("msg_partition", "msg_offset", "arrival_time").dropDuplicates(["msg_partition", "msg_offset"])
    return (
        rows.groupBy(F.window("arrival_time", f"{int(seconds)} seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            F.col("w.start").alias("window_start"),
            "messages",
            (F.col("messages") / F.lit(float(seconds))).alias("per_second"),
        )
    )


def late_arrivals_per_server(decoded: DataFrame, delay_seconds: float = 10.0) -> DataFrame:
    """Per destination: valid messages, unparsed times, arrivals later than the delay, worst lag."""
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return decoded.groupBy("destination").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("event_time").isNull()).alias("unparsed"),
        F.count_if(lag > F.lit(float(delay_seconds))).alias("late"),
        F.max(lag).alias("max_lag_seconds"),
    )



def attack_family_rates(scored: DataFrame, classes: DataFrame, seconds: int = 60) -> DataFrame:
    """Predicted attacks per window, destination and attack family, with per-second rates.

    The family comes from the class dictionary; an id it does not hold is
    reported under a null family. Rows whose time does not parse are left out.
    """
    names = classes.select(F.col("class_id").alias("_class_id"), "family")
    rows = _flows_for_windows(scored).where(is_attack())
    per_id = rows.groupBy(_window(seconds).alias("w"), "destination", "prediction").agg(
        F.count(F.lit(1)).alias("attacks")
    )
    named = per_id.join(names, per_id["prediction"] == names["_class_id"], "left")
    return (
        named.groupBy(F.col("w.start").alias("window_start"), "destination", "family")
        .agg(F.sum("attacks").cast("long").alias("attacks"))
        .withColumn("attack_rate", F.col("attacks") / F.lit(float(seconds)))
    )


def incident_flows(scored: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Predicted attacks per destination, second and source, with the start of the incident that they belong to.

    More than `gap_seconds` without any attack separate two incidents. They are
    found on one row per destination and second, however many flows a flood
    sends; only then do the sources join them.
    """
    rows = with_event_time(distinct_seq(scored.select("seq", "ts_text", "source", "destination", "prediction"))).where(is_attack())
    flows = rows.groupBy("destination", "event_time", "source").agg(F.count(F.lit(1)).alias("flows"))
    order = Window.partitionBy("destination").orderBy("event_time")
    quiet = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(order))
    first = F.when(quiet.isNull() | (quiet > gap_seconds * 1_000_000), F.col("event_time"))
    times = flows.select("destination", "event_time").distinct().withColumn("_first", first)
    incidents = times.select("destination", "event_time", F.last("_first", ignorenulls=True).over(order).alias("started_at"))
    return flows.join(incidents, ["destination", "event_time"])


def server_attack_incidents(scored: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Predicted attacks per destination, grouped into incidents that more than `gap_seconds` without any separate."""
    return incident_flows(scored, gap_seconds).groupBy("destination", "started_at").agg(
        F.max("event_time").alias("ended_at"), F.sum("flows").alias("attacks"), F.count_distinct("source").alias("sources")
    )
