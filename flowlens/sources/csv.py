"""Reading labelled flows from headered CSV files.

Training files name the 21 features and `Label` in their header, in any
order and among other columns. Every column is read as text (no schema
inference pass over the data); the model columns are then picked by header
name and cast, so a file with reordered or extra columns reads the same.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schema import FEATURES


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files below `path` under the first line of each; one short row per file comes to the driver."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").withColumn("place", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "place").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.orderBy("file").collect():
        files.setdefault(row["header"], []).append(unquote(row["file"]))
    return files


def _require_columns(raw: DataFrame, file: str) -> None:
    missing = [wire for wire in [*(wire for wire, _ in FEATURES), "Label"] if wire not in raw.columns]
    if missing:
        raise ValueError(f"labelled CSV lacks columns: {', '.join(missing)} ({file})")


def read_labelled_csv(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Labelled flows from headered CSV: 21 features as doubles (null when not a number) and `label`.

    Spark takes one header for all files that it reads together, so files are
    read by header. One that lacks a feature or `Label` column fails with an
    error naming it.
    """
    read = []
    for files in _files_by_header(spark, path).values():
        raw = spark.read.options(header="true", sep=separator, inferSchema="false", mode="PERMISSIVE").csv(files)
        _require_columns(raw, files[0])
        read.append(raw.select(*[F.col(f"`{wire}`").try_cast("double").alias(column) for wire, column in FEATURES], F.col("Label").alias("label")))
    if not read:
        raise ValueError(f"no labelled CSV file with a header at {path}")
    return reduce(DataFrame.unionByName, read)


#: Every value is quoted and quotes are doubled, so that any text comes back as it was, with its line breaks and outer spaces.
EXACT_TEXT = {
    "header": "true", "quoteAll": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: A file with line breaks inside values is read by one task, so its rows are bounded.
ROWS_PER_FILE = 500_000
#: What identifies a training row: a recorded flow by its number, a live one by its message.
IDENTIFIERS = {"flow_uid": "long", "msg_partition": "int", "msg_offset": "long"}


def write_training_csv(flows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write flows as CSV files for training, features and `Label` under their wire names, all other columns under their own.

    Rows without a label can't be trained on and are left out.
    """
    wire = {column: name for name, column in [*FEATURES, ("Label", "label")]}
    named = flows.where(F.col("label").isNotNull()).select(*[F.col(c).alias(wire.get(c, c)) for c in flows.columns])
    named.write.options(**EXACT_TEXT).option("maxRecordsPerFile", int(rows_per_file)).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Training rows from CSV files written by `write_training_csv`, whatever the column order of each.

    Features come back as 32-bit floats, the label as the same text, an empty
    one included. Identifiers that a file lacks are null; a folder without
    files gives no rows.
    """
    read = []
    for files in _files_by_header(spark, path).values():
        raw = spark.read.options(**EXACT_TEXT).csv(files)
        _require_columns(raw, files[0])
        identifiers = [(F.col(c) if c in raw.columns else F.lit(None)).cast(kind).alias(c) for c, kind in IDENTIFIERS.items()]
        # Spark reads an empty text as null, and no row is written with a null label.
        label = F.coalesce("Label", F.lit("")).alias("label")
        read.append(raw.select(*identifiers, *[F.col(f"`{wire}`").try_cast("float").alias(column) for wire, column in FEATURES], label))
    if not read:
        # Nothing to train on was written, not even a header.
        return spark.createDataFrame([], ", ".join([*(f"{c} {kind}" for c, kind in IDENTIFIERS.items()), *(f"{column} float" for _, column in FEATURES), "label string"]))
    return reduce(DataFrame.unionByName, read)


def write_messages_text(messages: DataFrame, path: str) -> None:
    """Write flow messages to a folder, one JSON object per line."""
    messages.select("value").write.mode("errorifexists").text(path)


def write_messages_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send flow messages to a Kafka topic, unkeyed (needs the Kafka connector)."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
