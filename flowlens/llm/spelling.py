"""Spelling variants: words that are one letter apart, found by sorted permuterm rotations.

A word is marked at its end and written in all its rotations. The rotation that
ends with some letter, without this letter, is a prefix that the word has in
common with every word that has another letter there, and it is a whole
rotation of the word that lacks the letter. So once the rotations are sorted,
all near words lie in such prefix ranges. No two words of a range have the same
letter in the skipped place, so a range is never longer than the alphabet, and
scanning it gives each word its near ones without writing out pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import Steps

SHORTEST_WORD, LEAST_OCCURRENCES = 7, 2
#: A near word is a word's usual form from so many times its occurrences on.
FORM_RATIO = 10

_LETTER = r"[A-Za-zÀ-ÿ]"
_END = "$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def long_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a row and a column `word` for each word that is long enough to count, in place of `text`; a null text has none.

    Only A-Z are turned into lower case.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(f"{_LETTER}{{{SHORTEST_WORD},}}"), F.lit(0))
    kept = [c for c in docs.columns if c not in (text, "word")]
    return docs.select(*kept, F.explode(found).alias("_word")).select(*kept, F.translate("_word", _UPPER, _LOWER).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """(word, n) for the long ones of `words` (one row per occurrence) that occur more than once."""
    long = words.where(F.length("word") >= SHORTEST_WORD)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def _rotations(counts: DataFrame) -> DataFrame:
    """Each word once for every prefix range that it belongs to.

    `whole` marks the range of longer words, which a whole rotation opens.
    `new_letter` is false where the skipped letter repeats the one before it:
    without either, the same shorter word is left, and it counts only once.
    """
    letter = lambda at: F.substr("word", at, F.lit(1))
    rotated = lambda start, end: F.concat(F.substr("word", start + 1), F.lit(_END), F.substr("word", F.lit(1), end))
    whole = F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.struct(rotated(i, i).alias("range"), F.lit(True).alias("whole"), F.lit(False).alias("new_letter")))
    skipping = F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda i: F.struct(rotated(i, i - 1).alias("range"), F.lit(False).alias("whole"), ((i == 1) | (letter(i) != letter(i - 1))).alias("new_letter")),
    )
    return counts.select("word", "n", F.inline(F.concat(whole, skipping)))


def near_words(counts: DataFrame) -> DataFrame:
    """For each word of `counts` (word, n) with near words: their number `n_near`, and `near` with the most frequent one.

    Of equally frequent near words the first in code-point order is taken.
    """
    span = Window.partitionBy("range")
    by_count = span.orderBy(F.desc("n"), "word")
    word = F.struct("n", "word")
    scanned = _rotations(counts).select(
        "word",
        "whole",
        "new_letter",
        F.when(F.row_number().over(by_count) == 1, F.lead(word).over(by_count)).otherwise(F.first(word).over(by_count)).alias("near"),
        F.count_if(~F.col("whole")).over(span).alias("_longer"),
        F.count_if("new_letter").over(span).alias("_lacking_one"),
        F.max("whole").over(span).alias("_shorter"),
    )
    others = F.when(F.col("whole"), F.col("_lacking_one")).otherwise(F.col("_longer") - 1 + (F.col("_shorter") & F.col("new_letter")).cast("long"))
    most_frequent = F.min(F.struct((-F.col("near.n")).alias("n"), F.col("near.word").alias("word")))
    met = scanned.where(F.col("near").isNotNull()).groupBy("word").agg(F.sum(others).alias("n_near"), most_frequent.alias("near"))
    return met.select("word", "n_near", F.struct((-F.col("near.n")).alias("n"), F.col("near.word").alias("word")).alias("near"))


def _roots(forms: DataFrame, steps: Steps) -> DataFrame:
    """(word, root): the last word of each chain of forms. Counts grow tenfold along a chain, so few rounds are needed."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = roots.join(further, "root", "left")
        moved = steps.stored(joined.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        roots = moved.select("word", "root")
        if moved.where("_moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each long word that has more than one row in `words`, such as those of `long_words`.

    `form` is the near word with most occurrences if it has ten times those of
    the word, else null; `root` is where following forms ends, the word itself
    if it has none. Null and empty texts have no words, and repeated rows count
    as often as they occur.
    """
    steps = Steps(words.sparkSession, "spelling-variants")
    counts = steps.stored(count_words(words))
    usual = F.col("near.n") >= FORM_RATIO * F.col("n")
    judged = steps.stored(
        counts.join(near_words(counts), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near.word")).alias("form"), F.when(usual, F.col("near.n")).alias("form_n")
        )
    )
    roots = _roots(judged.where(F.col("form").isNotNull()), steps)
    rooted = judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    return steps.finished(rooted)
