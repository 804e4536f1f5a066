"""Finding passages of a test set in training documents with a positional inverted index.

The index stores where in which document each term of the test set occurs.
For every window of test words the lists of its two rarest terms are shifted
by the terms' places in the item; where they meet, the document may hold the
window, and its own words decide. The same lists tell where the rare terms of
an item stand close together in order, though not word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.storage import stored

WINDOW_WORDS = 10
#: Items are near a passage when so many of their rare terms are, each at most so many words out of place.
NEAR_SHARE, NEAR_WORDS = 0.6, 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters with A-Z in lower case; none in a null text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS), "")


def read_items(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct items that have words: `item_id`, `item_words`, and `item` as their key."""
    rows = benchmark.select(F.col(item).cast("string").alias("item_id"), words(F.col(text)).alias("item_words"))
    return rows.where(F.size("item_words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "item_words"))


def build_index(docs: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored postings (term, doc, place) of all terms that the items have, from whole texts.

    Terms are hashed; the final comparison of words makes a clash harmless.
    """
    terms = items.select(F.explode("item_words").alias("_word")).distinct()
    occurrences = docs.select(F.col(doc).alias("doc"), F.posexplode(words(F.col(text))).alias("place", "_word"))
    return stored(occurrences.join(terms, "_word").select(F.xxhash64("_word").alias("term"), "doc", "place"), "phrase-index")


def rarest_terms(index: DataFrame, items: DataFrame) -> DataFrame:
    """For each item the `windows` it has, each as the places of its rarest and second rarest term in the item."""
    frequency = index.groupBy("term").agg(F.count(F.lit(1)).alias("_n"))
    placed = items.select("item", F.posexplode("item_words").alias("_place", "_word")).withColumn("term", F.xxhash64("_word"))
    ranked = placed.join(frequency, "term", "left").groupBy("item").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_place", F.coalesce("_n", F.lit(0)).alias("_n")))), lambda t: F.struct(t["_n"].alias("n"), t["_place"].alias("place"))).alias("_terms")
    )
    last = F.greatest(F.size("_terms") - WINDOW_WORDS + 1, F.lit(1))

    def rarest_two(start: Column) -> Column:
        window = F.slice("_terms", start, F.lit(WINDOW_WORDS))
        first = F.array_min(window)
        second = F.array_min(F.filter(window, lambda t: t != first))
        return F.struct(first["place"].alias("first"), F.coalesce(second["place"], first["place"]).alias("second"))

    return ranked.select("item", F.array_distinct(F.transform(F.sequence(F.lit(1), last), rarest_two)).alias("windows"))


def _aligned(index: DataFrame, items: DataFrame, windows: DataFrame) -> DataFrame:
    """Postings of the rare terms with the item they come from and `shift`, where the item would start in the document."""
    places = F.array_distinct(F.flatten(F.transform("windows", lambda w: F.array(w["first"], w["second"]))))
    rare = windows.select("item", F.explode(places).alias("item_place")).join(items, "item")
    rare = rare.select("item", "item_place", F.xxhash64(F.get("item_words", F.col("item_place"))).alias("term"))
    return index.join(rare, "term").select("doc", "item", "item_place", (F.col("place") - F.col("item_place")).alias("shift"))


def phrase_matches(docs: DataFrame, items: DataFrame, index: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Each place where whole windows of an item occur in a document: doc, item_id, shift and the document's `hit_places`.

    Documents that share an id are matched together.
    """
    windows = stored(rarest_terms(index, items), "phrase-windows")
    met = _aligned(index, items, windows).groupBy("doc", "item", "shift").agg(F.collect_set("item_place").alias("_met"))
    both = lambda w: F.array_contains("_met", w["first"]) & F.array_contains("_met", w["second"])
    candidates = stored(met.join(windows, "item").where(F.exists("windows", both)).select("doc", "item", "shift"), "phrase-candidates")

    # Written before, the candidates have a known size, by which Spark decides how to fetch their documents' words.
    texts = docs.join(candidates.select(F.col("doc").alias(doc)).distinct(), doc, "left_semi")
    compared = texts.select(F.col(doc).alias("doc"), words(F.col(text)).alias("_words")).join(candidates.join(items, "item"), "doc")
    length = F.size("item_words")
    window = F.least(length, F.lit(WINDOW_WORDS))
    same = F.transform("item_words", lambda word, i: F.coalesce(F.when(F.col("shift") + i >= 0, F.get("_words", F.col("shift") + i)) == word, F.lit(False)))
    whole = F.filter(F.sequence(F.lit(1), length - window + 1), lambda start: ~F.array_contains(F.slice("_same", start, window), False))
    places = F.array_distinct(F.flatten(F.transform(whole, lambda start: F.sequence(F.col("shift") + start - 1, F.col("shift") + start + window - 2))))
    return compared.withColumn("_same", same).select("doc", "item_id", "shift", places.alias("hit_places")).where(F.size("hit_places") > 0)


def near_matches(items: DataFrame, index: DataFrame) -> DataFrame:
    """Pairs (doc, item_id) where most rare terms of an item, three at least, stand in its order within a few words of their places."""
    windows = rarest_terms(index, items)
    needed = windows.select("item", F.size(F.array_distinct(F.flatten(F.transform("windows", lambda w: F.array(w["first"], w["second"]))))).alias("_rare"))
    # Bands overlap by half, so that any terms at most NEAR_WORDS apart share one.
    band = F.floor(F.col("shift") / NEAR_WORDS)
    banded = _aligned(index, items, windows).select("doc", "item", "item_place", F.explode(F.array(band, band + 1)).alias("_band"))
    close = banded.groupBy("doc", "item", "_band").agg(F.size(F.collect_set("item_place")).alias("_close"))
    enough = (F.col("_close") >= 3) & (F.col("_close") >= NEAR_SHARE * F.col("_rare"))
    return close.where("_close >= 3").join(needed, "item").where(enough).join(items, "item").select("doc", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document id with a passage of the test set: `hit_places` (words inside a window), `items`, and `near_items`.

    An item of fewer than `WINDOW_WORDS` words is one window, one without
    words none. An item without an id marks words but isn't listed.
    """
    items = stored(read_items(benchmark), "phrase-items")
    index = build_index(docs, items, doc, text)
    exact = phrase_matches(docs, items, index, doc, text).groupBy("doc").agg(
        F.array_distinct(F.flatten(F.collect_list("hit_places"))).alias("hit_places"), F.sort_array(F.collect_set("item_id")).alias("items")
    )
    near = near_matches(items, index).groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("near_items"))
    return exact.join(near, "doc", "full").withColumnRenamed("doc", doc)
