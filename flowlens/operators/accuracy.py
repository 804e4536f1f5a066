"""Class counts, correct predictions and accuracy reports over scored flows.

The live report measures per-class recall: for each true label, the share of
its rows whose predicted class name equals the label. Predicted class ids are
named through the class dictionary (`traffic_classes`); an id it does not
hold names no class and is never correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.text import format_percent
from flowlens.operators.store import distinct_seq, latest_per_key
from flowlens.schema import TOP_K


def with_predicted_label(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Add `predicted_label`: the dictionary name of `prediction`, null for an unknown id.

    The dictionary is a fixed dimension of a few rows; Spark broadcasts it by
    its measured size, and the join keeps every scored row.
    """
    names = classes.select(F.col("class_id").alias("_class_id"), F.col("label").alias("predicted_label"))
    return scored.join(names, scored["prediction"] == names["_class_id"], "left").drop("_class_id")


def is_correct(predicted: str = "predicted_label", label: str = "label"):
    """True when the predicted name equals the label exactly; nulls never match."""
    return F.coalesce(F.col(predicted) == F.col(label), F.lit(False))


def class_counts(scored: DataFrame) -> DataFrame:
    """Scored rows per true label, copies of a row counted once; null labels form a group."""
    return distinct_seq(scored.select("seq", "label")).groupBy("label").agg(F.count(F.lit(1)).alias("flows"))


def correct_predictions(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct scored rows whose predicted class name equals their label."""
    rows = with_predicted_label(distinct_seq(scored.select("seq", "label", "destination", "prediction")), classes)
    return rows.where(is_correct()).select("seq", "label", "destination")


def correct_per_class(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Correct predictions per label, for labels with at least one."""
    return correct_predictions(scored, classes).groupBy("label").agg(F.count(F.lit(1)).alias("correct"))


def top_k(counts: DataFrame, count_col: str, k: int = TOP_K, key: str = "label") -> DataFrame:
    """The k rows with the largest `count_col`, ties by `key` ascending, ranked 1..k.

    The limit runs as a per-partition top-k followed by one merge of at most
    k rows per partition, so no partition is sorted whole.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col(key).asc())).cast("int")
    return top.withColumn("rank", rank)


def top_classes(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent non-null true labels."""
    counts = class_counts(scored).where(F.col("label").isNotNull())
    return top_k(counts, "flows", k).select("rank", "label", "flows")


def top_correct_classes(scored: DataFrame, classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k labels with the most correct predictions."""
    return top_k(correct_per_class(scored, classes), "correct", k).select("rank", "label", "correct")


def stored_class_accuracy(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Per label over the stored population (latest row per key): total and correct rows."""
    stored = latest_per_key(scored.select("ts_text", "source", "destination", "seq", "label", "prediction"))
    rows = with_predicted_label(stored.where(F.col("label").isNotNull()), classes)
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_correct()).alias("correct"),
    )


def class_accuracy_report(scored: DataFrame, classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Recall of the k most frequent stored labels, with totals and percent text."""
    top = top_k(stored_class_accuracy(scored, classes), "total", k)
    return top.select(
        "rank", "label", "total", "correct", format_percent(F.col("correct"), F.col("total")).alias("accuracy")
    )


def overall_accuracy(scored: DataFrame, classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Summed correct over summed totals of the k tracked labels, as one row."""
    top = top_k(stored_class_accuracy(scored, classes), "total", k)
    sums = top.agg(
        F.coalesce(F.sum("correct"), F.lit(0)).cast("long").alias("correct"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
    )
    return sums.withColumn("accuracy", format_percent(F.col("correct"), F.col("total")))


def accuracy_report_wide(scored: DataFrame, classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The report as three rows (class names, accuracy, totals) with classes as columns c1..ck.

    Columns follow frequency order. The k-row report is folded into a single
    row by a global conditional aggregate (one row even when no class
    exists), then unfolded into the three metric rows, so nothing but k rows
    is moved.
    """
    report = class_accuracy_report(scored, classes, k)
    texts = {
        "Traffic Class": F.col("label"),
        "Accuracy": F.col("accuracy"),
        "Total": F.col("total").cast("string"),
    }
    folded = report.agg(
        *[
            F.max(F.when(F.col("rank") == i, text)).alias(f"{n}_{i}")
            for n, (_, text) in enumerate(texts.items())
            for i in range(1, k + 1)
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(metric).alias("metric"), *[F.col(f"{n}_{i}").alias(f"c{i}") for i in range(1, k + 1)])
            for n, metric in enumerate(texts)
        ]
    )
    return folded.select(F.inline(rows))


def top_class_predicted_rows(scored: DataFrame, classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Stored rows whose predicted class is one of the k most frequent stored labels.

    The k labels are joined back as a left-semi join; a k-row side is
    broadcast by its measured size.
    """
    stored = latest_per_key(scored.select("ts_text", "source", "destination", "seq", "label", "prediction"))
    counts = stored.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("total"))
    top = top_k(counts, "total", k).select(F.col("label").alias("_top_label"))
    named = with_predicted_label(stored, classes)
    return named.join(top, named["predicted_label"] == top["_top_label"], "left_semi").select(
        "seq", "label", "predicted_label"
    )


def _per_batch_label_counts(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Total and correct rows per (batch, label) over distinct rows; null labels keep their batch listed."""
    rows = with_predicted_label(distinct_seq(scored.select("seq", "batch_id", "label", "prediction")), classes)
    return rows.groupBy("batch_id", "label").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_correct()).alias("correct"),
    )


def rank_slot_accuracy(scored: DataFrame, classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Cumulative accuracy by rank slot, as the live job's running counters kept it.

    In each batch the i-th largest total and the i-th largest correct count
    are added to slot i, so one slot may pair different classes; slot k+1
    sums slots 1..k. The table is read once: every (batch, label) count
    contributes its total to the slot of its total rank and its correct
    count to the slot of its correct rank (and both to slot k+1 when the
    rank is within k), plus zeros for every slot, and the contributions are
    summed per (batch, slot). Running sums then run
    per slot in batch order over one small row per (batch, slot).
    """
    counts = _per_batch_label_counts(scored, classes)
    by_batch = Window.partitionBy("batch_id")
    unlabelled = F.col("label").isNull()
    no_correct = unlabelled | (F.col("correct") == 0)
    ranked = counts.select(
        "batch_id",
        "label",
        "total",
        "correct",
        F.row_number().over(by_batch.orderBy(unlabelled.asc(), F.col("total").desc(), F.col("label").asc())).alias("total_rank"),
        F.row_number().over(by_batch.orderBy(no_correct.asc(), F.col("correct").desc(), F.col("label").asc())).alias("correct_rank"),
    )
    zero = F.lit(0).cast("long")
    counts_total = ~unlabelled & (F.col("total_rank") <= k)
    counts_correct = ~no_correct & (F.col("correct_rank") <= k)

    def part(when: Column, slot: Column, correct: Column, total: Column) -> Column:
        return F.when(when, F.struct(slot.alias("slot"), correct.alias("c"), total.alias("t")))

    parts = F.array(
        part(counts_total, F.col("total_rank"), zero, F.col("total")),
        part(counts_total, F.lit(k + 1), zero, F.col("total")),
        part(counts_correct, F.col("correct_rank"), F.col("correct"), zero),
        part(counts_correct, F.lit(k + 1), F.col("correct"), zero),
        *[F.struct(F.lit(i).alias("slot"), zero.alias("c"), zero.alias("t")) for i in range(1, k + 2)],
    )
    contributions = ranked.select("batch_id", F.inline(F.filter(parts, lambda p: p.isNotNull())))
    all_slots = contributions.groupBy("batch_id", "slot").agg(
        F.sum("c").cast("long").alias("correct"), F.sum("t").cast("long").alias("total")
    )
    running = Window.partitionBy("slot").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return all_slots.select(
        "batch_id",
        F.col("slot").cast("int").alias("slot"),
        F.sum("correct").over(running).cast("long").alias("cum_correct"),
        F.sum("total").over(running).cast("long").alias("cum_total"),
    ).withColumn("accuracy", format_percent(F.col("cum_correct"), F.col("cum_total")))


def cumulative_label_counts(scored: DataFrame, classes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """(batch_id, label, correct, total) after each batch of `scored`, for every label seen so far.

    `earlier` has the same counts after the batch before, from which they go
    on; so only the rows of new batches are read. Null labels are left out,
    though a batch of nothing else still repeats the counts before it.
    """
    counts = _per_batch_label_counts(scored, classes).select("batch_id", "label", "total", "correct")
    by_batch = counts.groupBy("batch_id").agg(F.collect_list(F.when(F.col("label").isNotNull(), F.struct("label", "total", "correct"))).alias("_new"))
    labels = counts.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("batch_id").alias("_first"))
    if earlier is not None:
        before = earlier.select("label", F.col("total").alias("_total"), F.col("correct").alias("_correct"))
        labels = labels.join(before, "label", "full")
    else:
        labels = labels.withColumns({"_total": F.lit(0).cast("long"), "_correct": F.lit(0).cast("long")})
    # Every batch gets a row for every label, which is what a snapshot ranks.
    grid = by_batch.join(labels, F.col("_total").isNotNull() & (F.col("_total") > 0) | (F.col("batch_id") >= F.col("_first")))
    own = F.get(F.filter("_new", lambda n: n["label"] == F.col("label")), F.lit(0))
    running = Window.partitionBy("label").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = lambda name: (F.sum(F.coalesce(F.col(f"_own.{name}"), F.lit(0))).over(running) + F.coalesce(F.col(f"_{name}"), F.lit(0))).cast("long").alias(name)
    return grid.withColumn("_own", own).select("batch_id", "label", carried("correct"), carried("total"))


def ranked_snapshots(cumulative: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per batch the k labels with most rows so far, ranked, and their sum under rank k + 1."""
    order = Window.partitionBy("batch_id").orderBy(F.col("total").desc(), F.col("label").asc())
    ranked = cumulative.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("batch_id", "rank", "label", "correct", "total")
    overall = ranked.groupBy("batch_id").agg(
        F.lit(k + 1).alias("rank"), F.lit(None).cast("string").alias("label"), F.sum("correct").cast("long").alias("correct"), F.sum("total").cast("long").alias("total")
    )
    return ranked.unionByName(overall).select(
        "batch_id", F.col("rank").cast("int").alias("rank"), "label", "correct", "total", format_percent(F.col("correct"), F.col("total")).alias("accuracy")
    )


def accuracy_snapshots(scored: DataFrame, classes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Cumulative per-label accuracy after every batch, for the k largest labels and their sum."""
    return ranked_snapshots(cumulative_label_counts(scored, classes), k)


def running_class_accuracy(rows: DataFrame) -> DataFrame:
    """Per true label: total rows and correct rows, with percent text.

    Works on a batch or a streaming DataFrame that already carries
    `predicted_label`; rows with a null label are left out.
    """
    return (
        rows.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_correct()).alias("correct"))
        .select("label", "correct", "total", format_percent(F.col("correct"), F.col("total")).alias("accuracy"))
    )


def confusion_counts(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct scored rows per (true label, predicted class name): the confusion table.

    Null labels and unknown predicted ids form their own groups, so the
    counts add up to every scored row.
    """
    rows = with_predicted_label(distinct_seq(scored.select("seq", "label", "prediction")), classes)
    return rows.groupBy("label", "predicted_label").agg(F.count(F.lit(1)).alias("flows"))
