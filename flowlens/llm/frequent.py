"""The most frequent words or other pieces of all texts, found in bounded memory."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import bound_batches

#: Counters that a task keeps, and those that it reports.
COUNTERS = 100_000
REPORTED = 10_000
#: Longer pieces aren't counted, which bounds the memory of a task and the size of the result.
LONGEST = 64


class _Frequent(Counter):
    """Counts of the most frequent pieces in bounded memory: when full, all counts drop by the median."""

    def add(self, pieces: list[str]) -> None:
        self.update([p for p in pieces if len(p) <= LONGEST])
        if len(self) > COUNTERS:
            least = int(np.median(np.fromiter(self.values(), np.int64, len(self))))
            kept = {p: n - least for p, n in self.items() if n > least}
            self.clear()
            super().update(kept)


def _table(counts: list[tuple[str, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p for p, _ in counts], pa.string()), pa.array([n for _, n in counts], pa.int64())], names=["piece", "n"])


def exactly_most_frequent(texts: DataFrame, prepare: Callable[[], Callable[[str], list[str]]], most: int) -> list[str]:
    """As `most_frequent`, but from exact counts, so that the result doesn't depend on how the texts are partitioned.

    A task hands its counts on whenever its counters are full.
    """

    def count(batches):
        split, seen = prepare(), Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(p for p in split(value.as_py() or "") if len(p) <= LONGEST)
                if len(seen) > COUNTERS:
                    yield _table(list(seen.items()))
                    seen.clear()
        yield _table(list(seen.items()))

    bound_batches(texts.sparkSession)
    counts = texts.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    # Put into one partition, the most frequent pieces of all partitions are merged in a task instead of on the driver.
    top = counts.orderBy(F.desc("n"), "piece").limit(most).repartition(1).collect()
    return [row["piece"] for row in sorted(top, key=lambda row: (-row["n"], row["piece"]))]


def most_frequent(texts: DataFrame, prepare: Callable[[], Callable[[str], list[str]]], most: int) -> list[str]:
    """The (about) `most` most frequent pieces of the only column of `texts`, the first one most frequent.

    `prepare` runs once per task and returns the function that splits a text.
    Each task reports at most `REPORTED` candidates with their counts, so the
    rows that move depend on the number of tasks, not on that of pieces.
    """

    def count(batches):
        split = prepare()
        seen = _Frequent()
        for batch in batches:
            for value in batch.column(0):
                seen.add(split(value.as_py() or ""))
        yield _table(seen.most_common(REPORTED))

    bound_batches(texts.sparkSession)
    counts = texts.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [row["piece"] for row in counts.orderBy(F.desc("n"), "piece").limit(most).collect()]
