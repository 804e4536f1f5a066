"""How many guesses a password withstands: the cheapest way to build it from guessable pieces.

Costs are decimal logarithms of the number of guesses. Pieces are common
words, dates, repeated parts, walks along keyboard rows and plain spans tried
by brute force; dynamic programming finds the cheapest segmentation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from heapq import heappop, heappush
from math import inf, log10

from flowlens.llm.frequent import LONGEST

#: Words that people build passwords from, most frequent first.
COMMON_WORDS = (
    "password qwerty admin welcome letmein monkey dragon master login princess sunshine football shadow michael superman "
    "baseball iloveyou trustno changeme secret summer winter spring autumn hello freedom whatever flower hunter ranger "
    "soccer hockey killer george charlie andrew jordan jennifer thomas robert daniel joshua matthew ashley jessica "
    "pepper ginger cookie cheese banana orange purple silver golden diamond computer internet samsung google example "
    "test user guest root default access private public server database system pass word love star king queen angel "
    "tiger lion eagle wolf bear happy lucky money music guitar london paris berlin madrid january february march april "
    "june july august september october november december monday friday sunday"
).split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "yxcvbnm", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")

#: No words besides the common ones.
NO_WORDS: Mapping[str, int] = {}

_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_LOOKALIKES = str.maketrans("430157$@!", "aeoistsai")
_WALKS = KEYBOARD_ROWS + tuple(row[::-1] for row in KEYBOARD_ROWS)
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d[-/.]?[0-3]\d)?|[0-3]?\d[-/.]?[01]?\d[-/.]?(?:19|20)\d\d")
_REPEAT = re.compile(r"(.+?)\1+", re.S)
_PER_CHARACTER = 1.0
_PER_PIECE = 0.3
_YEARS, _DAYS = log10(120), log10(365 * 120)


def guess_cost(value: str, enough: float = inf, words: Mapping[str, int] = NO_WORDS) -> float:
    """Decimal logarithm of the guesses needed for `value`; 0 for an empty one.

    Costs from `enough` on all count as `enough`. With it, the time for a long
    value hardly depends on its length, since dear beginnings aren't continued. `words` has ranks of further words, in lower case.
    """
    folded = value.lower()
    plain = folded.translate(_LOOKALIKES)
    best, waiting = {0: 0.0}, [0]
    while waiting:
        start = heappop(waiting)
        if start == len(value):
            return best[start]
        so_far = best[start] + _PER_PIECE * (start > 0)
        by_force = int(min(len(value) - start, (enough - so_far) / _PER_CHARACTER))
        plain_spans = [(start + n, _PER_CHARACTER * n) for n in range(1, by_force + 1)]
        for end, cost in plain_spans + _pieces(value, folded, plain, start, words):
            if so_far + cost < min(best.get(end, inf), enough):
                if end not in best:
                    heappush(waiting, end)
                best[end] = so_far + cost
    return enough


def _pieces(value: str, folded: str, plain: str, start: int, words: Mapping[str, int]) -> list[tuple[int, float]]:
    """Ends and costs of the guessable pieces that begin at `start`."""
    found = []
    for end in range(start + 3, min(len(value), start + LONGEST) + 1):
        for text, extra in ((folded[start:end], 0.0), (plain[start:end], log10(4))):
            if rank := _RANK.get(text) or words.get(text):
                found.append((end, log10(rank) + extra + log10(2) * (value[start:end] != folded[start:end]) + log10(2)))
    if date := _DATE.match(value, start):
        found.append((date.end(), _YEARS if len(date[0]) == 4 else _DAYS))
    if repeat := _REPEAT.match(value, start):
        found.append((repeat.end(), _PER_CHARACTER * len(repeat[1]) + log10(len(repeat[0]) / len(repeat[1]))))
    for walk in _WALKS:
        at, end = walk.find(folded[start]), start
        while at >= 0 and end < len(value) and at + end - start < len(walk) and folded[end] == walk[at + end - start]:
            end += 1
        if end - start >= 3:
            found.append((end, log10(40 * (end - start))))
    return found
