"""Live metrics over the scored-flows log and the message stream.

Scored rows written twice by a replayed batch share their `seq`. Copies are
dropped by keeping every key seen so far in the query's state, so no row is
lost however late or out of order it comes; where a job takes a `lateness`,
that bounds the state instead. Aggregates keep their state in the query
checkpoint, so a restart resumes the counts instead of zeroing them. With
months of keys, use the RocksDB state store, which keeps them on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.accuracy import running_class_accuracy, with_predicted_label
from flowlens.operators.traffic import is_attack
from flowlens.schema import MESSAGE_KEY, PREDICTIONS_SCHEMA, RATE_WINDOW_SECONDS
from flowlens.functions.timefmt import parse_event_time
from flowlens.sources.messages import text_field, with_parsed
from flowlens.sources.sinks import latest_by_batch, overwrite_batch, read_batches
from flowlens.sources.tables import stream_path

def scored_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The scored-flows append log as a stream."""
    reader = spark.readStream.schema(PREDICTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def distinct_scored(stream: DataFrame) -> DataFrame:
    """Drop the copies a replayed batch wrote again (same seq), whenever they come."""
    return stream.dropDuplicates(["seq"])


def _start(frame: DataFrame, mode: str, sink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        frame.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, path, batch_id)

    return write


def start_running_accuracy(
    scored: DataFrame, classes: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running correct and total counts per true label since the job started.

    State is one row per label. Each micro-batch writes the full current
    table as its own partition; the newest partition is the answer.
    """
    rows = with_predicted_label(distinct_scored(scored).select("seq", "label", "prediction", "written_at"), classes)
    return _start(running_class_accuracy(rows), "complete", _batch_writer(out_path), checkpoint, trigger)


def read_running_accuracy(spark: SparkSession, path: str) -> DataFrame:
    table = read_batches(spark, path)
    newest = table.agg(F.max("batch_id").alias("batch_id"))
    return table.join(newest, "batch_id", "left_semi").select("label", "correct", "total", "accuracy")


def _rates(rows: DataFrame, seconds: int) -> DataFrame:
    return rows.groupBy(F.window("event_time", f"{int(seconds)} seconds").alias("w"), "destination").agg(
        F.count(F.lit(1)).alias("traffic"), F.count_if(is_attack()).alias("attacks")
    )


def _rate_columns(seconds: int) -> list:
    return [
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "destination",
        "traffic",
        "attacks",
        (F.col("traffic") / F.lit(float(seconds))).alias("traffic_rate"),
        (F.col("attacks") / F.lit(float(seconds))).alias("attack_rate"),
    ]


def start_window_rates(
    scored: DataFrame,
    out_path: str,
    checkpoint: str,
    seconds: int = RATE_WINDOW_SECONDS,
    watermark: str = "10 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-server rates per event-time window, final once the watermark passes the window.

    Rows later than the watermark are dropped; window state is evicted as
    the watermark advances, so state stays bounded.
    """
    rows = (
        scored.withColumn("event_time", parse_event_time(F.col("ts_text")))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
        .dropDuplicatesWithinWatermark(["seq"])
    )
    rates = _rates(rows, seconds).select(*_rate_columns(seconds))
    return _start(rates, "append", _batch_writer(out_path), checkpoint, trigger)


def _with_idle_servers(counts: DataFrame, roster: DataFrame) -> DataFrame:
    """`counts` with a zero row for every roster server in each of their windows, where it has no row of its own.

    `roster` is one row that holds all addresses.
    """
    count = lambda destination, traffic, attacks: F.struct(destination.alias("destination"), traffic.cast("long").alias("traffic"), attacks.cast("long").alias("attacks"))
    idle = F.transform("roster", lambda address: count(address, F.lit(0), F.lit(0)))
    own = F.array(count(F.col("destination"), F.col("traffic"), F.col("attacks")))
    rows = counts.crossJoin(F.broadcast(roster)).select("window_start", "window_end", F.inline(F.concat(own, idle)))
    return rows.groupBy("window_start", "window_end", "destination").agg(F.max("traffic").alias("traffic"), F.max("attacks").alias("attacks"))


def start_rate_snapshots(
    scored: DataFrame,
    servers: DataFrame,
    out_path: str,
    checkpoint: str,
    seconds: int = RATE_WINDOW_SECONDS,
    trigger: dict | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Per-window counts of every destination seen and every roster server, kept up to date as rows arrive, however late.

    Update mode emits only the (window, destination) rows a batch changed.
    Each batch writes them as its own partition, stamped with the window end,
    with zero rows for the other servers of the roster.
    State holds one small row per (window, destination); with `lateness`
    set, windows older than that behind the newest event are closed and
    their state dropped, at the price of ignoring rows that arrive later.
    """
    timed = scored.withColumn("event_time", parse_event_time(F.col("ts_text"))).where(F.col("event_time").isNotNull())
    if lateness:
        # Copies share their event time, so the event-time watermark also bounds deduplication.
        rows = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["seq"])
    else:
        rows = distinct_scored(timed)
    counts = _rates(rows, seconds).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "destination", "traffic", "attacks")
    roster = servers.agg(F.collect_set("address").alias("roster"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rate = lambda column: F.col(column) / F.lit(float(seconds))
        overwrite_batch(_with_idle_servers(batch, roster).withColumns({"traffic_rate": rate("traffic"), "attack_rate": rate("attacks")}), out_path, batch_id)

    return _start(counts, "update", write, checkpoint, trigger)


def read_rate_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Current snapshot rows, one per window and destination.

    Counts only rise, so the row with most traffic is the newest, and a zero
    row never hides what an earlier batch has counted.
    """
    return latest_by_batch(read_batches(spark, path), ["window_start", "destination"], "traffic").select(
        "window_start", "window_end", "destination", "traffic", "attacks", "traffic_rate", "attack_rate"
    )


def start_distinct_sources(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    seconds: int = 60,
    log2_registers: int = 14,
    trigger: dict | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Per minute and destination: exact message count and estimated distinct sources.

    The estimate is a HyperLogLog sketch per group, exact for few sources and
    of at most 2^`log2_registers` registers, so state per group stays a few
    kilobytes however many sources flood a server. By default nothing is dropped for lateness;
    with `lateness` set, minutes older than that behind the newest event
    are closed and their sketches evicted.
    """
    parsed = with_parsed(messages.select("msg_partition", "msg_offset", "arrival_time", "value"))
    timed = parsed.where(F.col("_valid")).select(
        "msg_partition",
        "msg_offset",
        "arrival_time",
        text_field("Source").alias("source"),
        text_field("Destination").alias("destination"),
        parse_event_time(text_field("Timestamp")).alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    # Copies share their event time; a watermark that bounds the aggregation state also bounds deduplication.
    bounded = lateness and timed.withWatermark("event_time", lateness)
    rows = bounded.dropDuplicatesWithinWatermark(MESSAGE_KEY) if lateness else timed.dropDuplicates(MESSAGE_KEY)
    counts = rows.groupBy(F.window("event_time", f"{int(seconds)} seconds").alias("w"), "destination").agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("source", log2_registers)), F.lit(0)).alias("sources")
    )
    return _start(
        counts.select(F.col("w.start").alias("window_start"), "destination", "messages", "sources"),
        "update",
        _batch_writer(out_path),
        checkpoint,
        trigger,
    )


def read_distinct_sources(spark: SparkSession, path: str) -> DataFrame:
    table = read_batches(spark, path)
    return latest_by_batch(table, ["window_start", "destination"]).select(
        "window_start", "destination", "messages", "sources"
    )


def start_accuracy_snapshots(
    scored: DataFrame,
    classes: DataFrame,
    out_path: str,
    checkpoint: str,
    k: int = 6,
    trigger: dict | None = None,
) -> StreamingQuery:
    """After every micro-batch, write the running accuracy of the k largest labels and their sum.

    The running per-label counts are streaming state (one row per label);
    each micro-batch ranks them and writes k + 1 rows under its own batch id,
    so a replayed batch rewrites only its own snapshot.
    """
    from pyspark.sql import Window

    from flowlens.functions.text import format_percent

    rows = with_predicted_label(distinct_scored(scored).select("seq", "label", "prediction", "written_at"), classes)
    running = running_class_accuracy(rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        order = Window.orderBy(F.col("total").desc(), F.col("label").asc())
        top = batch.orderBy(F.col("total").desc(), F.col("label").asc()).limit(k).withColumn(
            "rank", F.row_number().over(order).cast("int")
        )
        overall = top.agg(
            F.lit(k + 1).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("label"),
            F.coalesce(F.sum("correct"), F.lit(0)).cast("long").alias("correct"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
        )
        snapshot = top.select("rank", "label", "correct", "total").unionByName(overall)
        overwrite_batch(snapshot.withColumn("accuracy", format_percent(F.col("correct"), F.col("total"))), out_path, batch_id)

    return _start(running, "complete", write, checkpoint, trigger)


def progress_table(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """Recent micro-batches of a query: rows read, input and processing rates, duration.

    Read from the query's progress reports (small driver-side metadata), the
    live counterpart of the per-window throughput table.
    """
    rows = [
        (
            int(p["batchId"]),
            int(p.get("numInputRows", 0)),
            float(p.get("inputRowsPerSecond") or 0.0),
            float(p.get("processedRowsPerSecond") or 0.0),
            int((p.get("durationMs") or {}).get("triggerExecution", 0)),
        )
        for p in query.recentProgress
    ]
    return spark.createDataFrame(
        rows, "batch_id long, rows_read long, input_per_second double, processed_per_second double, duration_ms long"
    )
