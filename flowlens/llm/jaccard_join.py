"""Near-duplicate documents: a grouped prefix join on the Jaccard similarity of word shingles.

Two sets that are similar enough share a shingle among the first ones of each,
whatever the order of shingles, if only it is the same for all. With the
rarest first, few others share any. Documents of the same size and the same
first shingles form a group; groups that meet are filtered by size and by the
places where they meet, and only then expanded to their members, whose whole
sets decide.

Many near copies of one text would still meet in all pairs. Since the result
is the components of the links, each group first meets just one group per
shingle, the one with most documents. After that only documents that are still
in different components need comparing, and no link between them is missed.
Texts that share a notice or a licence have its shingles late in their order,
where few sizes can still link; they meet by those sizes, so not in all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowlens.llm.batches import ROWS_AT_ONCE, bound_batches, with_columns
from flowlens.llm.storage import Steps
from flowlens.llm.words import WordHashes, run_hashes
from flowlens.operators.components import connected_components

SHINGLE_WORDS = 5
#: Two documents link when their sets share at least this many percent of their union.
PERCENT = 80
#: Counters by which shingles are ordered, and the pieces in which they are summed up.
COUNTERS, PIECES = 1 << 20, 64
#: Sizes of sets are told apart by bands, each so many times as wide as the one before.
BAND = 1.05


class _Shingles:
    """The shingles of a text, repeated ones included: runs of five words, or all words if there are fewer."""

    def __init__(self):
        self.words = WordHashes()

    def of(self, text: str | None) -> np.ndarray:
        words = self.words.of((text or "").encode().lower().split())
        return run_hashes(words, min(SHINGLE_WORDS, len(words))) if len(words) else words


def count_shingles(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in all texts; many shingles share a counter.

    Every task sums up its own texts, and tasks are summed by Spark, so that a
    fixed 4 MB arrive here, whatever the number of documents.
    """

    def count(batches):
        shingles, totals = _Shingles(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                found = [shingles.of(t) for t in batch.column(0).slice(start, ROWS_AT_ONCE).to_pylist()]
                totals += np.bincount((np.concatenate(found) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        pieces = [p.tobytes() for p in totals.astype(np.uint32).reshape(PIECES, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(pieces, pa.binary())], names=["piece", "counts"])

    def add(batches):
        totals = {}
        for batch in batches:
            for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[piece] = totals.get(piece, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=["piece", "counts"])

    bound_batches(texts.sparkSession)
    parts = texts.mapInArrow(count, "piece int, counts binary").repartition("piece").mapInArrow(add, "piece int, counts binary")
    totals = np.zeros((PIECES, COUNTERS // PIECES), np.int64)
    for row in parts.collect():
        totals[row["piece"]] += np.frombuffer(row["counts"], np.int64)
    return totals.ravel()


def signatures(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `n_shingles`, the hash `set_hash` of the whole set, and its `prefix`: the rarest shingles, in order.

    `n_rare` of the prefix are no more frequent than chance lets a counter be;
    the rest may be shared by very many documents. `group` is the hash of size
    and prefix.
    """
    counts = count_shingles(docs.select(text))
    usual = counts.mean() + 6 * np.sqrt(counts.mean()) + 100
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32))

    def prepare():
        shingles, frequency = _Shingles(), shared.value

        def sign(value: str | None) -> tuple:
            found = np.unique(shingles.of(value))
            size = len(found)
            counted = frequency[found & np.uint64(COUNTERS - 1)]
            order = np.argsort(counted.astype(np.uint64) << np.uint64(32) | found >> np.uint64(32), kind="stable")
            first = order[: size - -(-PERCENT * size // 100) + 1] if size else order
            prefix = found[first].view(np.int64)
            group = xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=size) - (1 << 63)
            return size, xxhash.xxh3_128_digest(found.tobytes()), group, int((counted[first] <= usual).sum()), prefix

        return lambda texts: list(zip(*map(sign, texts), strict=True))

    return with_columns(docs, "n_shingles long, set_hash binary, `group` long, n_rare int, prefix array<long>", prepare, text)


def _enough_overlap(size: Column, other: Column) -> Column:
    """The least number of common shingles with which two sets of these sizes link."""
    return F.ceil(PERCENT * (size + other) / (100 + PERCENT))


def _meetings(classes: DataFrame) -> DataFrame:
    """(shingle, place, group, n, docs): the prefixes of all groups, without shingles that only one set has."""
    groups = classes.groupBy("group").agg(F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("sets"), F.max("n_shingles").alias("n"), F.max("n_rare").alias("n_rare"), F.any_value("prefix").alias("prefix"))
    places = groups.select("group", "docs", "sets", "n", "n_rare", F.posexplode("prefix").alias("place", "shingle"))
    # A frequent shingle is never alone, so it needs no counting, and no task gets all its groups.
    rare = places.where("place < n_rare").withColumn("_groups", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("_groups > 1 or sets > 1")
    return rare.drop("_groups").unionByName(places.where("place >= n_rare")).select("shingle", "place", "group", "n", "docs")


def _similar_sizes(size: Column, other: Column) -> Column:
    return 100 * F.least(size, other) >= PERCENT * F.greatest(size, other)


def _within_reach(one: str, other: str) -> Column:
    """Whether two sets can link if this shingle is the first that they share, so that all they share starts here.

    Of all shingles that two sets share, the first decides; a pair that links
    passes there, and needn't at the others.
    """
    n, m = F.col(f"{one}n"), F.col(f"{other}n")
    return _similar_sizes(n, m) & (F.least(n - F.col(f"{one}place"), m - F.col(f"{other}place")) >= _enough_overlap(n, m))


def _reachable_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets of different components that share a shingle within reach of both.

    `members` has shingle, place, n, first and component. The further back a
    shingle stands in a set, the fewer sizes can link with it. So entries meet
    by shingle and by the size bands of both sides, the smaller set on the left.
    """
    size = F.col("n")
    band = lambda value: F.floor(F.log(value) / F.log(F.lit(BAND)))
    largest = F.floor((100 + PERCENT) * (size - F.col("place")) / PERCENT) - size
    between = lambda low, high: F.explode(F.when(high >= low, F.sequence(band(low), band(high))))
    smaller = members.select("*", band(size).alias("left_band"), between(size, largest).alias("right_band")).alias("x")
    larger = members.select("*", band(size).alias("right_band"), between(F.ceil(PERCENT * size / 100), F.least(size, largest)).alias("left_band")).alias("y")
    meet = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("shingle", "left_band", "right_band")]
    ordered = (F.col("x.n") < F.col("y.n")) | (F.col("x.n") == F.col("y.n")) & (F.col("x.component") < F.col("y.component"))
    apart = (F.col("x.component") != F.col("y.component")) & ordered & _within_reach("x.", "y.")
    return smaller.join(larger, [*meet, apart]).select(F.col("x.first").alias("a"), F.col("y.first").alias("b")).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, steps: Steps) -> DataFrame:
    """The pairs (a, b) of documents whose whole sets are similar enough."""
    pairs = steps.stored(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    wanted = steps.stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct())

    def prepare():
        shingles = _Shingles()
        return lambda texts: [[np.unique(shingles.of(t)).view(np.int64) for t in texts]]

    sets = steps.stored(with_columns(docs.join(wanted, "doc", "left_semi"), "shingles array<long>", prepare, "text").select("doc", "shingles"))
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("shingles").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    compared = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    links = steps.stored(compared.where(100 * F.col("common") >= PERCENT * (F.col("sizes") - F.col("common"))).select("a", "b"))
    steps.delete(pairs, wanted, sets)
    return links


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document; a component is named after its smallest id.

    Documents without words, or with a null text, have no shingles and link
    with nothing, not even with each other. Ids should be unique; rows that
    share one count as copies if their texts are equal.
    """
    texts = docs.select(F.col(doc).alias("doc"), F.col(text).alias("text"))
    steps = Steps(docs.sparkSession, "near-duplicates")
    signed = steps.stored(signatures(texts).drop("text"))
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("set_hash", "group", "n_shingles").agg(
        F.min("doc").alias("first"), F.count(F.lit(1)).alias("docs"), F.any_value("n_rare").alias("n_rare"), F.any_value("prefix").alias("prefix")
    )
    meetings = steps.stored(_meetings(classes))
    sets = steps.stored(filled.groupBy("set_hash", "group").agg(F.min("doc").alias("first")))

    # First, every set meets the largest group of each of its shingles, and the first set of its own group.
    heads = sets.groupBy("group").agg(F.min("first").alias("head"))
    largest = meetings.groupBy("shingle").agg(F.max(F.struct("docs", "group", "n", "place")).alias("top"))
    stars = meetings.join(largest, "shingle").where((F.col("group") != F.col("top.group")) & _within_reach("", "top."))
    starred = stars.select(F.col("group").alias("a"), F.col("top.group").alias("b")).distinct()
    across = starred.join(sets.select(F.col("group").alias("a"), "first"), "a").join(heads.select(F.col("group").alias("b"), "head"), "b")
    within = sets.join(heads, "group")
    links = _verified(across.select(F.col("first").alias("a"), F.col("head").alias("b")).union(within.select("first", "head")), texts, steps)
    named = connected_components(links)

    # Then, where a shingle still has sets of several components, those of different ones meet.
    members = meetings.join(sets, "group").join(named.withColumnRenamed("node", "first"), "first", "left").select(
        "shingle", "place", "n", "first", F.coalesce("component", "first").alias("component")
    )
    mixed = members.groupBy("shingle").agg(F.min("component").alias("_least"), F.max("component").alias("_most")).where("_least <> _most").select("shingle")
    further = _verified(_reachable_pairs(steps.stored(members.join(mixed, "shingle"))), texts, steps)
    components = named if further.isEmpty() else connected_components(links.union(further))

    named_sets = sets.join(components.withColumnRenamed("node", "first"), "first", "left").select("set_hash", F.coalesce("component", "first").alias("component_id"))
    named_docs = signed.select("doc", "n_shingles", "set_hash").join(named_sets, "set_hash", "left").select(
        F.col("doc").alias(doc), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id")
    )
    return steps.finished(named_docs)
