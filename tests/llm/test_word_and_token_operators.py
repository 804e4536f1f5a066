"""Operators on words and tokens, against brute force and the tokenizer libraries."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm import alignment, spelling

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_match_brute_force(spark):
    letters = random.Random(2)
    words = {"".join(letters.choice("abé") for _ in range(letters.choice([7, 8]))) for _ in range(150)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaab", "Éclairs".lower(), "Éclairs", "unlike-others"[:6] + "zz"}
    counts = {w: letters.choice([2, 3, 30, 31, 400, 5000]) for w in words}
    got = {r["word"]: r for r in spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    assert {w: r["n_near"] for w, r in got.items()} == {w: len(v) for w, v in near.items() if v}
    most_frequent = {w: min(v, key=lambda v: (-counts[v], v)) for w, v in near.items() if v}
    assert {w: tuple(r["near"]) for w, r in got.items()} == {w: (counts[v], v) for w, v in most_frequent.items()}


def test_variants_follow_their_forms(spark):
    """Texts with misspellings made up for the test."""
    texts = ["Separate " * 300, "seperate, " * 25 + "seperatee seperatee", "SEPARATE1separate", "single short words", None, "", "Übermut übermut übermut", "separat separat"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    rows = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spelling.long_words(docs)).collect()}
    assert rows == {
        "separate": (None, "separate", 302, 2, None),
        "seperate": ("separate", "separate", 25, 2, 302),
        "seperatee": ("seperate", "separate", 2, 1, 25),
        "separat": ("separate", "separate", 2, 1, 302),
        "übermut": (None, "übermut", 2, 0, None),
    }
    assert spelling.spelling_variants(spelling.long_words(docs.where("false"))).isEmpty()


def groups_by_bytes(ends_a, ends_b):
    cuts = [0, *sorted(set(ends_a) & set(ends_b))]
    within = lambda ends, low, high: [i for i, e in enumerate(ends) if low < e <= high]
    return [(within(ends_a, low, high), within(ends_b, low, high)) for low, high in zip(cuts, cuts[1:])]


def test_alignment_of_ends_matches_brute_force():
    chance = random.Random(8)
    for _ in range(300):
        last = chance.randint(1, 60)
        dense = chance.random()
        shared = {e for e in range(1, last) if chance.random() < dense}
        ends = [sorted({last} | shared | {e for e in range(1, last) if chance.random() < 0.1}) for _ in range(2)]
        cuts = alignment.align(*map(np.array, ends))
        assert list(zip(*cuts)) == [(left[-1] + 1, right[-1] + 1) for left, right in groups_by_bytes(*ends)]
        links = alignment.linked_tokens(*map(np.array, (*ends, *cuts)))
        starts = [[0, *e] for e in ends]
        overlap = lambda i, j: max(starts[0][i], starts[1][j]) < min(ends[0][i], ends[1][j])
        assert sorted(zip(*(side.tolist() for side in links))) == [(i, j) for i in range(len(ends[0])) for j in range(len(ends[1])) if overlap(i, j)]


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_aligned_tokens_match_the_libraries(spark):
    byte_level, pieces = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    texts = [
        "The quick brown fox.", " two  spaces and a tail ", "   ", " ", "\n\n a\n", "Überraschung à l'été naïve", "<|endoftext|> </s> <s>", "日本語のテキスト", "a\x00b\tc", "x" * 3000,
        "an ▁ is no space", "", None, "The quick brown fox.", "The " * 50, "مرحبا 🙂🙂 it's", "I'll we've  \t end  ",
    ]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    a_library, b_library = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_library.encode_special_tokens = True
    a_bytes, b_bytes = alignment.ByteLevelTokens(open(byte_level, encoding="utf-8").read()).bytes, alignment.PieceTokens(open(pieces, "rb").read()).bytes
    expected, held = [], defaultdict(set)
    for row, text in enumerate(texts):
        a, b = (a_library.encode(" " + text, add_special_tokens=False).ids, b_library.encode(text)) if text else ([], [])
        if [b"".join(a_bytes[i] for i in a), b"".join(b_bytes[i] for i in b)] != [f" {text}".encode()] * 2:
            a, b = [], []
        ends = [[sum(len(table[t]) for t in side[: i + 1]) for i in range(len(side))] for table, side in ((a_bytes, a), (b_bytes, b))]
        starts = [[0, *e] for e in ends]
        links = Counter((x, y) for i, x in enumerate(a) for j, y in enumerate(b) if max(starts[0][i], starts[1][j]) < min(ends[0][i], ends[1][j]))
        for pair in links:
            held[pair].add(row)
        groups = groups_by_bytes(*ends)
        written = ";".join(",".join(str(a[i]) for i in left) + "|" + ",".join(str(b[j]) for j in right) for left, right in groups)
        expected.append((row // 2, len(a), len(b), len(groups), written, links))
    highest = defaultdict(int)
    for (a, _), rows in held.items():
        highest[a] = max(highest[a], len(rows))
    counted = lambda links: (
        sum(links.values()), sum(n for p, n in links.items() if len(held[p]) == highest[p[0]]), sum(n * len(held[p]) for p, n in links.items())
    )
    aligned = alignment.align_tokens(docs, byte_level, pieces)
    rows = alignment.weigh_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    assert Counter(map(tuple, rows)) == Counter((*row[:5], *counted(row[5])) for row in expected)
    assert alignment.weigh_links(alignment.align_tokens(docs.where(F.lit(False)), byte_level, pieces)).isEmpty()
