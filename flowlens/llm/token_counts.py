"""Counting the tokens of whole texts without moving a pre-token between machines.

Two tiers answer for each pre-token: a table of the most frequent ones with
their lengths, gathered over all texts and sent to every task, and behind it
each task's own cache, which asks the tokenizer library for what is missing.
"""

from __future__ import annotations

import os

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from flowlens.llm.batches import with_columns
from flowlens.llm.byte_bpe import SPLIT_PATTERN
from flowlens.llm.frequent import LONGEST, most_frequent

#: Pre-tokens in the shared table, and those that a task's own cache remembers.
FREQUENT = 20_000
_REMEMBERED = 300_000


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens the tokenizer of a byte-level BPE `.json` file gives each whole text.

    A null text counts as empty. Added tokens inside a text (such as an
    end-of-text mark) count as the library counts them by default: a text that
    holds one goes to the library as a whole.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    pretokens = most_frequent(docs.select(text), lambda: regex.compile(SPLIT_PATTERN).findall, FREQUENT)
    lengths = np.array([len(tokenizer.encode(p, add_special_tokens=False).ids) for p in pretokens], np.uint32)
    table = spark.sparkContext.broadcast((definition, pretokens, lengths))

    def prepare():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        definition, pretokens, lengths = table.value
        library = Tokenizer.from_str(definition)
        frequent = dict(zip(pretokens, lengths.tolist(), strict=True))
        split = regex.compile(SPLIT_PATTERN).findall
        added = [t.content for t in library.get_added_tokens_decoder().values()]

        class Missing(dict):
            def __missing__(self, pretoken: str) -> int:
                if len(self) >= _REMEMBERED:
                    self.clear()
                    self.update(frequent)
                n = len(library.encode(pretoken, add_special_tokens=False).ids)
                if len(pretoken) <= LONGEST:
                    self[pretoken] = n
                return n

        known = Missing(frequent)

        def length(value: str | None) -> int:
            value = value or ""
            if any(mark in value for mark in added):
                return len(library.encode(value, add_special_tokens=False).ids)
            return sum(map(known.__getitem__, split(value)))

        return lambda texts: [[length(t) for t in texts]]

    return with_columns(docs, f"`{tokens}` long", prepare, text)
