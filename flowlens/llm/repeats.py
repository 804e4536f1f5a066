"""Removing passages that repeat exactly anywhere in a corpus, by suffix sorting.

A byte goes if it lies in a string of 100 bytes that also starts earlier. All
strings of that length would be too many to compare, so each is filed under its
anchor, the part of 40 bytes with the least hash. Equal strings have equal
anchors, and neighbouring strings mostly share theirs, so that they stay
together as a run. Runs whose anchor occurs only once are done with. Of equal
runs only the first stays. What is left under an anchor differs somewhere;
there the suffixes of the runs' texts are sorted to find the strings that agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import with_columns
from flowlens.llm.storage import Steps
from flowlens.llm.suffixes import equal_beginnings

LENGTH, ANCHOR = 100, 40
#: An anchor with more different runs than this isn't sorted in one task; its strings are compared by their hashes.
RUNS_TOGETHER = 5_000
#: Bytes that a task sorts at a time, and bytes hashed at a time.
_SORTED_AT_ONCE, _SLICE = 1 << 20, 1 << 18

_RUNS = "runs array<struct<start:int,windows:int,anchor:long,content:long>>"
_SPANS = "removed array<struct<start:int,end:int>>"


class _Hashes:
    """Hashes of parts of a text from sums over its beginnings: bytes weighed by powers of an odd base, which has an inverse."""

    def __init__(self):
        base = 0x9E3779B97F4A7C15
        self.byte = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
        self.power, self.inverse = (np.multiply.accumulate(np.append(np.uint64(1), np.full(_SLICE + LENGTH, b, np.uint64))) for b in (base, pow(base, -1, 1 << 64)))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(self.byte[data] * self.power[: len(data)]))

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[end] - sums[start]) * self.inverse[start]


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each `reach` neighbouring values, from running minima of blocks of this size in both directions."""
    blocks = np.append(values, np.full(-len(values) % reach, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, reach)
    onwards = np.minimum.accumulate(blocks, axis=1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backwards[: len(values) - reach + 1], onwards[reach - 1 : len(values)])


def anchored_runs(hashes: _Hashes, data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Start, number of strings, anchor hash and content hash of all runs in texts that lie in a row and end at `ends`."""
    found = []
    for low in range(0, len(data) - LENGTH + 1, _SLICE):
        part = data[low : low + _SLICE + LENGTH - 1]
        at = np.arange(len(part) - LENGTH + 1)
        sums = hashes.sums(part)
        places = np.arange(len(part) - ANCHOR + 1)
        anchors = hashes.between(sums, places, places + ANCHOR)
        mixed = anchors * np.uint64(0xD6E8FEB86659FD93) & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64)
        chosen = (_least_in_reach(mixed, LENGTH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        texts = slice(np.searchsorted(ends, low, "right"), np.searchsorted(ends, low + len(at), "left") + 1)
        text_ends = np.repeat(ends[texts], np.diff(np.clip(np.append(low, ends[texts]), low, low + len(at))))
        inside = low + at + LENGTH <= text_ends
        breaks = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1]), [True]])
        first, last = np.flatnonzero(inside & breaks[:-1]), np.flatnonzero(inside & breaks[1:])
        content = hashes.between(sums, first, last + LENGTH)
        found.append([low + first, last - first + 1, anchors[chosen[first]].view(np.int64), content.view(np.int64)])
    return [np.concatenate(column) for column in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4


def _laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text ends."""
    texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    lengths = np.fromiter((len(t.as_buffer()) for t in texts), np.int64, len(texts))
    return np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8), np.cumsum(lengths)


def _runs(texts: DataFrame) -> DataFrame:
    """(doc, start, windows, anchor, content) of all runs."""

    def prepare():
        hashes = _Hashes()

        def find(texts: pa.Array) -> list[pa.Array]:
            data, ends = _laid_out(texts)
            start, *others = anchored_runs(hashes, data, ends)
            number = np.searchsorted(ends, start, "right")
            fields = [start - np.append(0, ends)[number], *others]
            types = (np.int32, np.int32, np.int64, np.int64)
            runs = pa.StructArray.from_arrays([pa.array(f.astype(t)) for f, t in zip(fields, types, strict=True)], names=["start", "windows", "anchor", "content"])
            return [pa.ListArray.from_arrays(np.searchsorted(number, np.arange(len(texts) + 1)).astype(np.int32), runs)]

        return find

    return with_columns(texts, _RUNS, prepare, "text", arrow=True).select("doc", F.inline("runs"))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that are sorted by their first column, in tables of bounded size that don't cut its groups."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= _SORTED_AT_ONCE:
            table = pa.Table.from_batches(waiting).combine_chunks()
            anchors = table.column(0).to_numpy()
            done = int(np.searchsorted(anchors, anchors[-1]))
            if done:
                yield table.slice(0, done)
            waiting = table.slice(done).to_batches()
            size = sum(b.nbytes for b in waiting) if done else 0
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _repeated_in_sorted(pieces: DataFrame) -> DataFrame:
    """(doc, start, end) of the strings in `pieces` (anchor, doc, start, piece) that an earlier piece of the same anchor has, too."""

    def search(batches):
        for table in filter(len, _whole_groups(batches)):
            data, ends = _laid_out(table.column("piece").chunk(0))
            begins = np.append(0, ends[:-1])
            windows = ends - begins - LENGTH + 1
            piece = np.repeat(np.arange(len(ends)), windows)
            offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
            members, classes = equal_beginnings(data, begins[piece] + offset, LENGTH)
            # Pieces lie in the order of their texts, and none has the same string twice.
            first = np.full(len(piece), len(ends))
            np.minimum.at(first, classes, piece[members])
            later = np.sort(members[piece[members] > first[classes]])
            new = np.append(True, np.diff(later) > 1)[: len(later)] | np.append(True, np.diff(piece[later]) > 0)[: len(later)]
            opened, closed = later[new], later[np.append(new[1:], True)[: len(later)]]
            rows = table.take(pa.array(piece[opened]))
            start = rows.column("start").to_numpy() + offset[opened]
            spans = [pa.array(s.astype(np.int32)) for s in (start, start + (closed - opened) + LENGTH)]
            yield from pa.table([rows.column("doc"), *spans], names=["doc", "start", "end"]).to_batches()

    # Rows that repeat a document would give its pieces twice.
    grouped = pieces.repartition("anchor").dropDuplicates(["anchor", "doc", "start"]).sortWithinPartitions("anchor", "doc", "start")
    schema = grouped.select("doc", "start", F.col("start").alias("end")).schema
    return grouped.mapInArrow(search, schema)


def _repeated_by_hash(strings: DataFrame) -> DataFrame:
    """(doc, start, end) of all `strings` (doc, start, content) but the first of each content."""
    first = strings.groupBy("content").agg(F.min(F.struct("doc", "start")).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return strings.join(first, "content").where(F.struct("doc", "start") > F.col("_first")).select("doc", "start", (F.col("start") + LENGTH).alias("end"))


def _pieces(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, anchor, crowded, start, piece, strings) for the `wanted` runs: their bytes, or of crowded anchors the hash of each string."""
    listed = wanted.groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "anchor", "crowded")).alias("_wanted"))

    def prepare():
        hashes = _Hashes()

        def cut(values: list[str], runs: list[list[dict]]) -> list[list]:
            out = []
            for value, wanted_runs in zip(values, runs, strict=True):
                data, found = value.encode(), []
                for run in wanted_runs:
                    piece = data[run["start"] : run["start"] + run["windows"] + LENGTH - 1]
                    strings = None
                    if run["crowded"]:
                        sums, at = hashes.sums(np.frombuffer(piece, np.uint8)), np.arange(run["windows"])
                        piece, strings = None, hashes.between(sums, at, at + LENGTH).view(np.int64).tolist()
                    found.append({"anchor": run["anchor"], "start": run["start"], "piece": piece, "strings": strings})
                out.append(found)
            return [out]

        return cut

    schema = "pieces array<struct<anchor:long,start:int,piece:binary,strings:array<long>>>"
    return with_columns(texts.join(listed, "doc"), schema, prepare, "text", "_wanted").select("doc", F.inline("pieces"))


def _merged(spans: DataFrame) -> DataFrame:
    """`spans` (doc, start, end) as one row per document, with those that touch or overlap made one."""

    def prepare():
        def merge(rows: list[list[dict]]) -> list[list]:
            out = []
            for row in rows:
                merged: list[dict] = []
                for span in sorted(row, key=lambda s: s["start"]):
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                out.append(merged)
            return [out]

        return merge

    listed = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    return with_columns(listed, _SPANS, prepare, "_spans").select("doc", "removed")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(doc, removed) for each of `texts` (doc, text) with bytes in a string of `LENGTH` bytes that starts earlier, too."""
    steps = Steps(texts.sparkSession, "repeated-spans")
    runs = steps.stored(_runs(texts))
    again = steps.stored(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("anchor"))
    shared = steps.stored(runs.join(again, "anchor"))
    steps.delete(runs, again)
    contents = steps.stored(shared.groupBy("anchor", "content").agg(F.min(F.struct("doc", "start", "windows")).alias("first"), F.count(F.lit(1)).alias("n")))
    equal = shared.join(contents.where("n > 1").select("anchor", "content", "first"), ["anchor", "content"])
    copied = equal.where(F.struct("doc", "start", "windows") > F.col("first")).select("doc", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))

    mixed = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("_runs")).where("_runs > 1")
    wanted = contents.join(mixed, "anchor").select("first.*", "anchor", (F.col("_runs") > RUNS_TOGETHER).alias("crowded"))
    pieces = steps.stored(_pieces(texts, wanted))
    sorted_apart = _repeated_in_sorted(pieces.where("piece is not null").select("anchor", "doc", "start", "piece"))
    strings = pieces.where("piece is null").select("doc", "start", F.posexplode("strings").alias("_at", "content"))
    by_hash = _repeated_by_hash(strings.select("doc", (F.col("start") + F.col("_at")).alias("start"), "content"))
    return steps.finished(_merged(copied.unionByName(sorted_apart).unionByName(by_hash)))


def remove_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with the spans `removed` from the UTF-8 bytes of each whole text, in order, and the bytes `kept`.

    Earlier means a smaller id, or an earlier start in the same text. Texts
    that share an id are in a fixed order of their own; rows that are equal in
    both count as one. A null text is empty, and texts under `LENGTH` bytes
    stay whole. `removed` is empty where nothing goes.
    """
    key = F.struct(F.col(doc).alias("id"), F.hash(text).alias("text"))
    spans = repeated_spans(docs.select(key.alias("doc"), F.col(text).alias("text")))

    def prepare():
        def keep(values: list[str | None], rows: list[list[dict] | None]) -> list[list]:
            removed, kept = [], []
            for value, spans in zip(values, rows, strict=True):
                data, last, parts = (value or "").encode(), 0, []
                for span in spans or []:
                    parts.append(data[last : span["start"]])
                    last = span["end"]
                removed.append(spans or [])
                kept.append(b"".join([*parts, data[last:]]))
            return [removed, kept]

        return keep

    columns = [c for c in docs.columns if c.lower() not in ("removed", "kept")]
    joined = docs.select(*columns, key.alias("_key")).join(spans.select(F.col("doc").alias("_key"), F.col("removed").alias("_spans")), "_key", "left")
    return with_columns(joined, f"{_SPANS}, kept binary", prepare, text, "_spans").drop("_key", "_spans")
