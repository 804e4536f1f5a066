"""From raw documents to training tokens: each stage filters or rewrites what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import byte_bpe, jaccard_join, jobs, phrase_index, secrets, toxicity
from flowlens.llm.storage import stored
from flowlens.sources.tables import read_table


def _with_row(docs: DataFrame) -> DataFrame:
    """Documents with `_row`, which tells rows apart that share an id but not a text."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't scored as toxic.

    Only the keys of toxic documents are stored, so that texts needn't come
    back from the scoring tasks.
    """
    rows = _with_row(docs)
    scored = toxicity.score(rows.select("_row", "text"), jobs.toxicity_weights(spark, sf_dir, docs), score="_toxicity")
    toxic = stored(scored.where(F.col("_toxicity") >= jobs.TOXIC_SCORE).select("_row").distinct(), "toxic")
    return rows.join(toxic, "_row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows with the same id and text are one document, of which one row stays;
    rows that share only the id are different documents.
    """
    rows = _with_row(docs)
    repeated = stored(rows.groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows")
    copies = stored(jaccard_join.near_duplicates(rows, "_row").where("component_id <> _row").select("_row"), "near-copies")
    # Only repeated rows are gathered; all others stay where they are.
    single = rows.join(repeated, "_row", "left_anti").unionByName(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return single.join(copies, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark; rows that share an id are judged by themselves."""
    # One number for id and text, since the index names the document of every word.
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = phrase_index.contamination(rows, read_table(spark, sf_dir, "benchmark"), "_row")
    contaminated = stored(found.where(F.size("hit_places") > 0).select("_row"), "contaminated")
    return rows.join(contaminated, "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced and `n_chars` counted anew."""
    return secrets.redact_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids, with the text that these decode to.

    The ids are stored before they are decoded, so that a task has one Python
    worker with its vocabulary at a time, not two.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = stored(byte_bpe.encode(docs, ranks).drop("text"), "token-ids")
    decoded = byte_bpe.decode(encoded, ranks)
    return decoded.withColumn("text", F.col("decoded").cast("string")).withColumn("n_tokens", F.size("token_ids").cast("long")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
