"""Aligning the tokens that two tokenizers make of the same texts.

Both token lists cover the same bytes, so their ends tell which tokens belong
together. As long as tokens correspond one to one, the two lists of ends are
equal at a fixed shift; probes of doubling length jump over such a stretch.
Where it stops, a short group of tokens is resolved end by end until both
tokenizers end at the same byte, which gives the next shift.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.batches import with_columns
from flowlens.llm.byte_bpe import SPLIT_PATTERN
from flowlens.llm.storage import Steps

_SPACE = "▁"
_REMEMBERED, _LONGEST_REMEMBERED = 150_000, 64
#: Most stretches of one-to-one tokens are shorter than the first probe would be.
_COMPARED_SINGLY = 8


def _bytes_of_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones as they are, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """Tokens of a byte-level BPE `.json` file whose ids are in the order of its merges."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        added = {token["content"] for token in file["added_tokens"]}
        byte_of = _bytes_of_characters()
        ranks = {bytes(byte_of[c] for c in name): i for name, i in file["model"]["vocab"].items() if name not in added}
        merged = [file["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary are not in the order of its merges")
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each after one space, in a row, and how many each text has."""
        rows = [self.encoding.encode_ordinary(f" {text}") for text in texts]
        return np.fromiter(chain.from_iterable(rows), np.int64), np.array(list(map(len, rows)), np.int64)


class PieceTokens:
    """Tokens of a sentencepiece `.model` file of which no piece goes on over a space.

    So the words of a text can be encoded by themselves, each with the space
    before it, and remembered. The library puts a space before what it encodes.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(re.search(f"[^{_SPACE}]{_SPACE}", name) for name in names):
            raise ValueError("the model has pieces with a space inside")
        self.bytes = [bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace(_SPACE, " ").encode() for i, name in enumerate(names)]
        self.space = [self.processor.piece_to_id(_SPACE)]
        self.known: dict[str, list[int]] = {}

    def _words(self, text: str) -> list[str]:
        words = text.split(" ")
        # Neighbouring spaces may become one piece, so they stay together.
        return words if "" not in words else [word[1:] for word in re.findall(r"\x20+[^\x20]*", f" {text}")]

    def _ids(self, words: list[str]) -> list[list[int]]:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        self.known.update(zip(new, self.processor.encode(new, num_threads=1), strict=True))
        self.known[""] = self.space
        found = [self.known[word] for word in words]
        for word in new:
            if len(word) > _LONGEST_REMEMBERED:
                del self.known[word]
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each after one space, in a row, and how many each text has."""
        rows = [self._words(text) for text in texts]
        words = pa.array(chain.from_iterable(rows), pa.string()).dictionary_encode()
        distinct = self._ids(words.dictionary.to_pylist())
        offsets = np.cumsum([0, *map(len, distinct)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(offsets, pa.array(np.fromiter(chain.from_iterable(distinct), np.int64, offsets[-1]))).take(words.indices)
        before = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
        return ids.flatten().to_numpy(), np.diff(before[np.cumsum([0, *map(len, rows)])])


def irregular_groups(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int, int, int]]:
    """The groups in which tokens of a and b don't match one to one, given where tokens end; both must end at the same byte.

    A group is given by its first and last token in a and those in b.
    """
    found = []
    a, b = [*ends_a, -1], [*ends_b, -2]
    i = j = 0
    while True:
        # While tokens match one to one, ends are equal at this shift. After a few of them the probe doubles, then halves down to the last match.
        singly = i + _COMPARED_SINGLY
        while a[i] == b[j]:
            i += 1
            j += 1
            if i == singly:
                step, growing = _COMPARED_SINGLY, True
                while step:
                    if a[i : i + step] == b[j : j + step]:
                        i, j = i + step, j + step
                    else:
                        growing = False
                    step = step * 2 if growing else step // 2
        if a[i] < 0:
            return found
        first_a, first_b = i, j
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        found.append((first_a, i, first_b, j))
        i += 1
        j += 1


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> list[np.ndarray]:
    """The least groups of tokens that cover the same bytes: how many tokens there are up to the end of each group, of a and of b."""
    irregular = np.array(irregular_groups(ends_a.tolist(), ends_b.tolist()), np.int64).reshape(-1, 4)
    cuts = []
    for ends, first, last in ((ends_a, *irregular.T[:2]), (ends_b, *irregular.T[2:])):
        inside = np.zeros(len(ends), np.int8)
        inside[first] += 1
        inside[last] -= 1
        cuts.append(np.flatnonzero(np.cumsum(inside, dtype=np.int8) == 0) + 1)
    return cuts


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes in a and in b of all tokens that share bytes: both of a one-to-one group, and in others those between neighbouring ends."""
    sizes = [np.diff(cuts, prepend=0) for cuts in (cuts_a, cuts_b)]
    single = (sizes[0] == 1) & (sizes[1] == 1)
    rest_a, rest_b = (np.flatnonzero(~np.repeat(single, size)) for size in sizes)
    stops = np.union1d(ends_a[rest_a], ends_b[rest_b])
    within = [rest[np.searchsorted(ends[rest], stops)] for rest, ends in ((rest_a, ends_a), (rest_b, ends_b))]
    return np.concatenate([cuts_a[single] - 1, within[0]]), np.concatenate([cuts_b[single] - 1, within[1]])


class _WrittenGroups:
    """Groups of token ids as text, such as `a1,a2|b1;a3|b2`."""

    _MARKS = (",", "|", ";", "")

    def __init__(self, ids: int):
        self.numbers = pa.array([f"{i}{mark}" for i in range(ids) for mark in self._MARKS], pa.string())

    def write(self, ids: list[np.ndarray], cuts: list[np.ndarray], counts: list[np.ndarray]) -> pa.Array:
        """One text for each document, of which `counts` gives the tokens of each side."""
        sizes = [np.diff(cut, prepend=0) for cut in cuts]
        codes = [side * len(self._MARKS) for side in ids]
        codes[0][cuts[0] - 1] += self._MARKS.index("|")
        codes[1][cuts[1] - 1] += self._MARKS.index(";")
        last = np.cumsum(counts[1])[counts[1] > 0] - 1
        codes[1][last] += self._MARKS.index("") - self._MARKS.index(";")
        ordered = np.empty(len(codes[0]) + len(codes[1]), np.int64)
        ordered[np.arange(len(codes[0])) + np.repeat(cuts[1] - sizes[1], sizes[0])] = codes[0]
        ordered[np.arange(len(codes[1])) + np.repeat(cuts[0], sizes[1])] = codes[1]
        offsets = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.numbers.take(pa.array(ordered))), "")


ALIGNED = "n_a long, n_b long, n_groups long, `groups` string, links array<struct<a:int,b:int,times:int>>"


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """`docs` with how the tokens of two tokenizers correspond in each whole text; strings of special tokens are plain text.

    `n_a` and `n_b` count the tokens of the byte-level `.json` file and of the
    sentencepiece `.model` file, `groups` lists the least groups of tokens that
    cover the same bytes, and `links` the distinct pairs of ids that share
    bytes, with how often they do. Both read the text after one space. A null
    or empty text has no tokens, nor has one that either tokenizer can't give
    back byte by byte.
    """
    with open(byte_level_path, encoding="utf-8") as definition, open(piece_path, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    def prepare():
        sides = ByteLevelTokens(shared.value[0]), PieceTokens(shared.value[1])
        tables = [pa.array(side.bytes, pa.binary()) for side in sides]
        lengths = [np.array(list(map(len, side.bytes))) for side in sides]
        written = _WrittenGroups(max(map(len, tables)))

        def align_all(texts: pa.Array) -> list[pa.Array]:
            texts = texts.fill_null("")
            encoded = [side.encode(texts.to_pylist()) for side in sides]
            whole = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
            usable = pc.binary_length(texts).to_numpy() > 0
            for table, (ids, counts) in zip(tables, encoded, strict=True):
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                usable &= pc.equal(pc.binary_join(pa.ListArray.from_arrays(offsets, table.take(pa.array(ids))), b""), whole).to_numpy(zero_copy_only=False)
            ids = [side[np.repeat(usable, counts)] for side, counts in encoded]
            counts = [np.where(usable, counts, 0) for _, counts in encoded]

            # The texts lie in a row, so that one pass aligns them all; a text's end is an end of both sides.
            ends = [np.cumsum(length[side]) for length, side in zip(lengths, ids, strict=True)]
            cuts = align(*ends)
            documents = [np.repeat(np.arange(len(texts)), n) for n in counts]
            links_a, links_b = linked_tokens(*ends, *cuts)
            pairs, times = np.unique(documents[0][links_a] << 48 | ids[0][links_a] << 24 | ids[1][links_b], return_counts=True)
            fields = [pairs >> 24 & 0xFFFFFF, pairs & 0xFFFFFF, times]
            links = pa.StructArray.from_arrays([pa.array(f.astype(np.int32)) for f in fields], names=["a", "b", "times"])
            link_offsets = np.searchsorted(pairs >> 48, np.arange(len(texts) + 1)).astype(np.int32)
            n_groups = np.bincount(documents[0][cuts[0] - 1], minlength=len(texts))
            return [*(pa.array(n, pa.int64()) for n in (*counts, n_groups)), written.write(ids, cuts, counts), pa.ListArray.from_arrays(link_offsets, links)]

        return align_all

    return with_columns(docs, ALIGNED, prepare, text, arrow=True)


def weigh_links(aligned: DataFrame, doc: str = "doc_id") -> DataFrame:
    """`aligned` documents, without `links`, with how usual these are in all documents.

    The count of a pair of ids is the number of documents that link it.
    `n_links` counts the links of a document, `n_best` those whose count is the
    highest of their first id, ties included, and `count_sum` adds up counts
    over links. Rows that share an id are weighed by themselves.
    """
    steps = Steps(aligned.sparkSession, "token-links")
    rows = steps.stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    pairs = rows.select("_row", F.inline("links"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("_docs"))
    # Stored, the counts have a known size, by which Spark decides how to join them.
    judged = steps.stored(counts.withColumn("_best", F.col("_docs") == F.max("_docs").over(Window.partitionBy("a"))))
    sums = pairs.join(judged, ["a", "b"]).groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("_best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("_docs")).alias("count_sum")
    )
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    kept = [c for c in aligned.columns if c != "links"]
    return steps.finished(rows.join(sums, "_row", "left").select(*kept, number("n_links"), number("n_best"), number("count_sum")))
