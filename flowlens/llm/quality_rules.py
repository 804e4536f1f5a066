"""Quality rules: counts of words, signs and repetition, and bands of compressibility.

Ordinary prose shrinks by a factor that depends on little but its length.
Repetitive text shrinks far more, random strings and encoded data hardly at
all. A text is rejected when its own factor lies outside the band for its
length, or when that of too many of its fixed-size chunks does.
"""

from __future__ import annotations

import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from flowlens.llm.batches import with_columns
from flowlens.llm.words import WordHashes, run_hashes

#: From so many bytes on, text must shrink by a factor between these two.
BANDS = [(0, 0.0, 6.0), (256, 1.15, 5.0), (1_024, 1.35, 4.0), (4_096, 1.5, 4.0), (16_384, 1.6, 4.5), (65_536, 1.6, 5.0)]
CHUNK_BYTES = 4_096
#: A text is rejected when more than this share of its chunks lies outside the bands.
BAD_CHUNKS = 0.25
REPEATED_WORDS = 8
_SIGNS = re.compile(r"[#*$%&|<>]")
_SPACES = re.compile(r"[\x20\x09-\x0D]")


def _outside_band(size: int, compressed: int) -> bool:
    low, high = next((low, high) for least, low, high in reversed(BANDS) if size >= least)
    return not low <= size / compressed <= high


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside runs of `REPEATED_WORDS` words that occur more than once."""
    runs = run_hashes(hashes, REPEATED_WORDS)
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEATED_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the counts of each whole text and whether its compressibility is ordinary (`in_band`).

    Words are what ASCII white space separates. `n_dup_lines` counts lines
    with a word that equal an earlier line; `n_repeat_words` the words in runs
    of eight that occur twice or more. A null text counts as empty; an empty
    text is in band.
    """

    def prepare():
        known, compressor = WordHashes(), zstandard.ZstdCompressor(level=3)

        def shrinks_normally(data: bytes) -> bool:
            if not data:
                return True
            if _outside_band(len(data), len(compressor.compress(data))):
                return False
            chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
            bad = sum(_outside_band(len(c), len(compressor.compress(c))) for c in chunks) if len(chunks) > 1 else 0
            return bad <= BAD_CHUNKS * len(chunks)

        def counts(value: str | None) -> tuple:
            value = value or ""
            data = value.encode()
            words = data.split()
            lines = [line for line in value.split("\n") if line.encode().split()]
            return (
                len(words),
                len(value) - len(_SPACES.findall(value)),
                len(_SIGNS.findall(value)),
                len(lines) - len(set(lines)),
                _repeated_words(known.of(words)),
                shrinks_normally(data),
            )

        return lambda texts: list(zip(*map(counts, texts), strict=True))

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, in_band boolean"
    return with_columns(docs, schema, prepare, text)
