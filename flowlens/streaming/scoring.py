"""The scoring stream: decode flow messages, classify them, store predictions.

The model is loaded once when the query starts. Each micro-batch is decoded
with a declared schema; messages that are not JSON objects go to the reject
table with their partition, offset and value; valid messages are scored and
appended to the predictions table. Both writes replace only the batch's own
partition, so a batch replayed after a crash leaves no duplicates, and a
message that earlier batches have stored isn't stored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.model import FittedModel
from flowlens.schema import INTAKE_PER_PARTITION, MESSAGE_KEY, MESSAGES_SCHEMA
from flowlens.sources.messages import decoded_columns, distinct_messages, reject_invalid, with_parsed
from flowlens.sources.sinks import overwrite_batch, read_batches, table_exists
from flowlens.sources.tables import stream_path

PREDICTION_COLUMNS = [
    "msg_partition",
    "msg_offset",
    "arrival_time",
    "event_time",
    "ts_text",
    "source",
    "destination",
    "label",
    "prediction",
    "predicted_label",
]


STORED_KEYS_SCHEMA = "msg_partition int, msg_offset long"
SPANS = "array<struct<msg_partition: int, first: bigint, last: bigint>>"
STATS_SCHEMA = f"rows_read long, spans {SPANS}, batch_id long"


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flow messages from a parquet message log (a folder, or one file) as a stream."""
    reader = spark.readStream.schema(MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def kafka_message_stream(
    spark: SparkSession, servers: str, topic: str, partitions: int, per_partition: int = INTAKE_PER_PARTITION
) -> DataFrame:
    """Flow messages from a Kafka topic, from the earliest offset, capped per trigger.

    Needs the Kafka connector on the classpath. The cap is a total over all
    partitions: `per_partition` records times the partition count.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", int(per_partition) * int(partitions))
        .load()
    )
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
    )


def parse_batch(batch: DataFrame, partitions: int | None = None) -> DataFrame:
    """One batch of raw messages, copies dropped, with the decoded struct and validity flag.

    A micro-batch is spread over at least as many tasks as the cluster has
    cores, and as many as its shuffles have, by hashing the message key.
    That one shuffle also groups copies for the distinct, and adaptive
    execution does not merge it into a few partitions by byte size, which
    would leave the CPU-heavy decoding and scoring to a few cores.
    """
    spark = batch.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = batch.select("msg_partition", "msg_offset", "arrival_time", "value").repartition(int(parts), *MESSAGE_KEY)
    return with_parsed(distinct_messages(spread))


def offset_spans(batch: DataFrame) -> list[Row]:
    """Per topic partition in the batch: how many messages it has, and the first and last offset."""
    spans = batch.groupBy("msg_partition").agg(F.count(F.lit(1)).alias("rows"), F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
    return spans.coalesce(1).collect()


def overlapping(spans: list[Row], earlier: dict[int, list[Row] | None], batch_id: int) -> list[int]:
    """The batches before `batch_id` that may hold messages of `spans`; one whose spans are unknown may."""

    def meets(others: list[Row] | None) -> bool:
        return others is None or any(
            a["msg_partition"] == b["msg_partition"] and a["first"] <= b["last"] and b["first"] <= a["last"] for a in spans for b in others
        )

    return [number for number, others in earlier.items() if number < batch_id and meets(others)]


def not_yet_stored(batch: DataFrame, tables: list[str], batches: list[int]) -> DataFrame:
    """The messages of a batch that none of the given earlier `batches` has written to any of `tables`.

    Only the folders of these batches are opened, so that a batch takes no
    longer the more there were before it.
    """
    spark = batch.sparkSession
    for path in tables:
        if folders := [f for f in (f"{path}/batch_id={number}" for number in batches) if table_exists(spark, f)]:
            batch = batch.join(spark.read.schema(STORED_KEYS_SCHEMA).parquet(*folders), MESSAGE_KEY, "left_anti")
    return batch


def decoded_batch(parsed: DataFrame) -> DataFrame:
    """The typed fields of each message of a parsed batch, and its raw value only where it is invalid."""
    return parsed.select("msg_partition", "msg_offset", "arrival_time", "_valid", F.when(~F.col("_valid"), F.col("value")).alias("value"), *decoded_columns())


def score_batch(decoded: DataFrame, model: FittedModel) -> tuple[DataFrame, DataFrame]:
    """Split a decoded batch into scored rows and rejected messages."""
    return model.score(decoded.where("_valid")).select(*PREDICTION_COLUMNS), reject_invalid(decoded)


def start_scoring(
    messages: DataFrame,
    model_path: str,
    predictions_path: str,
    rejects_path: str,
    stats_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the scoring query over a message stream.

    Per micro-batch it writes scored rows, rejected messages and one
    statistics row (rows read, and their offsets per topic partition), each
    under the batch's own partition.
    """
    model = FittedModel.load(model_path)
    spark = messages.sparkSession
    known = read_batches(spark, stats_path, STATS_SCHEMA).collect() if table_exists(spark, stats_path) else []
    stored = {row["batch_id"]: row["spans"] for row in known}

    def process(batch: DataFrame, batch_id: int) -> None:
        spans = offset_spans(batch)
        if not spans:
            return
        # Decoded once and kept for both outputs; a lost block is recomputed from the batch's offsets. Stored messages
        # are left out afterwards: Spark computes what it keeps anew when a table that it was read from is written.
        decoded = decoded_batch(parse_batch(batch)).persist()
        try:
            new = not_yet_stored(decoded, [predictions_path, rejects_path], overlapping(spans, stored, batch_id))
            scored, rejected = score_batch(new, model)
            overwrite_batch(scored, predictions_path, batch_id)
            overwrite_batch(rejected, rejects_path, batch_id)
            places = F.array(*[F.struct(*[F.lit(span[c]).alias(c) for c in ("msg_partition", "first", "last")]) for span in spans])
            stats = batch.sparkSession.range(1, numPartitions=1).select(F.lit(sum(span["rows"] for span in spans)).cast("long").alias("rows_read"), places.cast(SPANS).alias("spans"))
            overwrite_batch(stats, stats_path, batch_id)
            stored[batch_id] = spans
        finally:
            decoded.unpersist()

    return (
        messages.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path)


def read_batch_stats(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path).select("batch_id", "rows_read")
