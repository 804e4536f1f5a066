"""Corpus jobs over the tables of one folder: `job(spark, tables_dir) -> DataFrame`, one row per document, page or conversation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import alignment, byte_bpe, chat_format, jaccard_join, language_id, phrase_index, quality_rules, repeats, secrets, token_counts, toxicity, url_filter
from flowlens.llm.fitting import bounded_sample, in_training_folds
from flowlens.sources.tables import read_table

#: A document of more tokens does not fit one training sequence.
SEQUENCE_TOKENS = 512
#: Labelled documents that the toxicity and language models learn from, at most (about).
TOXICITY_ROWS = 12_000
LANGUAGE_ROWS = 4_000
#: From this score on a document counts as toxic.
TOXIC_SCORE = 0.7
#: Sections of sites that are let in or kept out whatever their pages look like.
SITE_RULES = [
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
]


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _hex_digest(column: Column | str) -> Column:
    return F.sha2(column, 256)


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both let a reader check the round trip."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hex_digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _hex_digest("decoded").alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def toxicity_weights(spark: SparkSession, tables_dir: str, documents: DataFrame) -> toxicity.Weights:
    """Weights learned from the labelled documents outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    sample = bounded_sample(labels.where(F.col("label").isNotNull() & in_training_folds(F.col("doc_id"))), "doc_id", TOXICITY_ROWS)
    # The sample is bounded, so it is the side to send around; the texts stay where they are.
    return toxicity.train(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; `held_out` marks those whose labels the model never sees."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_weights(spark, tables_dir, docs), score="score")
    return scored.select("doc_id", (~in_training_folds(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the known languages outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    known = docs.where(F.col("lang").isNotNull() & in_training_folds(F.col("doc_id")))
    model = language_id.train(bounded_sample(known, "doc_id", LANGUAGE_ROWS))
    return language_id.predict(docs.drop("lang"), model).select(
        "doc_id",
        (~in_training_folds(F.col("doc_id"))).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.col("language_accepted").alias("accepted"),
    )


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it is kept: long enough, not mostly repeated, and of ordinary compressibility."""
    measured = quality_rules.measure(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept")
    )


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each fixed pattern, where they are, and where further passwords are."""
    found = secrets.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        _hex_digest(listed(fixed)).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read them back, as digests of their turns and of the text to learn."""
    turns = conversations.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))
    formatted = chat_format.format_conversations(turns)
    read = formatted.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _hex_digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        _hex_digest("learned").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Let in or keep out every page by its address: by the longest fitting rule, else by what is known of its path template.

    The last number in an address names the document that the page shows.
    Pages of documents labelled as toxic or of low quality are known as bad ones.
    """
    bad, good = (F.col("toxic") == 1) | (F.col("quality") == 0), F.col("toxic").isNotNull() | F.col("quality").isNotNull()
    labels = read_table(spark, tables_dir, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        # Of contradicting labels the worse one counts, and `block` comes after `allow`.
        F.max(F.when(bad, url_filter.BLOCK).when(good, url_filter.ALLOW)).alias("label")
    )
    _, path = url_filter.host_and_path(F.col("url"))
    shown = F.regexp_extract(path, r"([0-9]+)[^0-9]*\z", 1).try_cast("long")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", shown.alias("doc_id")).join(labels, "doc_id", "left")
    judged = url_filter.judge_urls(pages, SITE_RULES, label="label")
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document are passages of the benchmark, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = phrase_index.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    counted = docs.select("doc_id", F.size(phrase_index.words(F.col("text"))).cast("long").alias("n_words")).join(found, "doc_id", "left")
    number = lambda column: F.coalesce(F.size(column), F.lit(0)).cast("long")
    return counted.select(
        "doc_id",
        "n_words",
        number("hit_places").alias("n_hit"),
        number("items").alias("n_items"),
        _hex_digest(F.coalesce(F.array_join("items", ","), F.lit(""))).alias("items_sha256"),
        (number("hit_places") > 0).alias("contaminated"),
        number("near_items").alias("n_near_items"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, named after its smallest id."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def align_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual its links are in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir), _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("n_groups") > 0, _hex_digest("groups")).otherwise("")
    return alignment.weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus, as a digest with its sizes."""
    cleaned = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        _hex_digest("kept").alias("kept_sha256"),
    )
