"""Training rows for models that are small enough to be fitted in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def in_training_folds(key: Column) -> Column:
    """Whether a row may be learned from: two of three folds by the checksum of its key; the third is held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 != 1, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About `limit` of the rows at most, picked by the hash of `key`; all of them if there are no more."""
    n = rows.count()
    return rows if n <= limit else rows.where(F.pmod(F.xxhash64(key), F.lit(_SLOTS)) < int(_SLOTS * limit / n))


def fit_in_one_task(rows: DataFrame, fit: Callable, schema: str) -> list:
    """The rows that `fit` yields from `rows`, a bounded sample, brought together in a fixed order."""
    ordered = rows.withColumn("_order", F.xxhash64(*rows.columns)).repartition(1).sortWithinPartitions("_order").drop("_order")
    return ordered.mapInArrow(fit, schema).collect()
