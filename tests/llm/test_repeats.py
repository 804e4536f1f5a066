"""Removal of repeated passages and suffix sorting, against brute force."""

import random

import numpy as np
import pytest

from flowlens.llm import repeats, suffixes


def test_suffixes_that_begin_alike_match_brute_force():
    chance = random.Random(3)
    for letters in ("ab", "abcdefgh"):
        passage = "".join(chance.choice(letters) for _ in range(70))
        text = "".join(chance.choice([passage, passage[:50], passage[20:], chance.choice(letters)]) for _ in range(60)).encode()
        data = np.frombuffer(text, np.uint8)
        starts = np.array(chance.sample(range(len(text) - 30), min(900, len(text) - 30)))
        classes = {}
        for i, start in enumerate(starts):
            classes.setdefault(text[start : start + 30], set()).add(i)
        members, numbers = suffixes.equal_beginnings(data, starts, 30)
        got = {}
        for member, number in zip(members.tolist(), numbers.tolist(), strict=True):
            got.setdefault(number, set()).add(member)
        assert sorted(map(sorted, got.values())) == sorted(sorted(c) for c in classes.values() if len(c) > 1)


def without_repeats(texts):
    """Spans and bytes by definition; `texts` are in order."""
    seen, out = set(), []
    for data in texts:
        gone = set()
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone |= set(range(start, start + 100))
            seen.add(string)
        opened = [i for i in sorted(gone) if i - 1 not in gone]
        out.append(([(i, next(j for j in range(i, len(data) + 1) if j not in gone)) for i in opened], bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


@pytest.mark.parametrize("together", [repeats.RUNS_TOGETHER, 2])
def test_repeated_passages_match_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "RUNS_TOGETHER", together)
    monkeypatch.setattr(repeats, "_SLICE", 1000)
    chance = random.Random(5)
    words = [f"{w}é " for w in ("one", "two", "three", "four", "five", "six")]
    prose = lambda n: "".join(chance.choice(words) for _ in range(n))
    line, passage = prose(22), prose(60)
    texts = [prose(chance.randint(0, 30)) + chance.choice([line, passage, passage[40:200], passage[:150], "", line + line]) + prose(chance.randint(0, 30)) for _ in range(60)]
    texts += [None, "", "short", "-" * 700, "x" + "-" * 250, texts[0], passage, passage[:-1], prose(900), "\x00" * 120]
    rows = [(i - 5, t, "x") for i, t in enumerate(texts)]
    # Repeated rows count as one document.
    docs = spark.createDataFrame([*rows, rows[3], rows[3], (None, None, "y")], "doc_id long, text string, Kept string").repartition(3)
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(rows) + 3
    expected = dict(zip((r[0] for r in rows), without_repeats([(t or "").encode() for t in texts]), strict=True)) | {None: ([], b"")}
    for row in got:
        assert ([tuple(s) for s in row["removed"]], bytes(row["kept"])) == expected[row["doc_id"]], row["doc_id"]


def test_no_texts_and_texts_that_share_an_id(spark):
    passage = "".join(f"{i} " for i in range(100, 150))
    docs = spark.createDataFrame([(1, passage), (1, "new " + passage), (0, "short")], "doc_id long, text string")
    assert repeats.remove_repeats(docs.where("false")).isEmpty()
    assert sorted(len(r["kept"]) for r in repeats.remove_repeats(docs).collect()) in ([0, 5, 204], [4, 5, 200])
