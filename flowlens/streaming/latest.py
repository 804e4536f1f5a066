"""The keyed prediction store, fed by the scoring stream itself.

Every micro-batch writes the newest message of each flow key that it read.
Readers merge batches by the same rule, so they see one row per key at any
time, in whatever order messages come, and a batch that is written again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.model import FittedModel
from flowlens.operators.store import latest_per_key
from flowlens.schema import STORE_KEY
from flowlens.sources.batch_tables import BatchTable
from flowlens.sources.messages import decode_valid
from flowlens.streaming.scoring import parse_batch

LATEST_SCHEMA = (
    "ts_text string, source string, destination string, msg_partition int, msg_offset long, arrival_time timestamp, "
    "label string, prediction double, predicted_label string"
)
#: Batches after which a running stream compacts its store.
COMPACTED_EVERY = 600


def newest_message(rows: DataFrame) -> DataFrame:
    """Per flow key, the row of the message that arrived last; equal times are told apart by partition and offset."""
    ordered = rows.withColumn("_order", F.struct("arrival_time", "msg_partition", "msg_offset"))
    return latest_per_key(ordered, STORE_KEY, "_order").select(rows.columns)


def latest_store(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, LATEST_SCHEMA)


def read_latest(store: BatchTable) -> DataFrame:
    """The store as its readers see it: one row per flow key."""
    return newest_message(store.read()).drop("batch_id")


def start_latest_predictions(messages: DataFrame, model_path: str, store: BatchTable, checkpoint: str, trigger: dict | None = None, compacted_every: int = COMPACTED_EVERY) -> StreamingQuery:
    """Classify a message stream and keep the newest prediction of each flow key in `store`.

    Only the newest message of a key is classified. The store is compacted
    after every `compacted_every` batches.
    """
    model = FittedModel.load(model_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        newest = newest_message(decode_valid(parse_batch(batch)))
        store.write(model.score(newest).select(*STORE_KEY, "msg_partition", "msg_offset", "arrival_time", "label", "prediction", "predicted_label"), batch_id)
        if (batch_id + 1) % compacted_every == 0:
            store.compact(newest_message)

    return messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start()
