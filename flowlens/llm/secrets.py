"""Finding secrets in texts: assignments, access keys, long hexadecimal strings and passwords that are hard to guess.

Fixed patterns find the first three. Values that follow a credential word are
also priced by the guesses they would withstand, so that a real password is
found whatever its alphabet, and a placeholder or a word of prose is not. Where a fixed pattern
stops inside such a value, the whole value is a finding too.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from flowlens.llm.batches import with_columns
from flowlens.llm.frequent import exactly_most_frequent
from flowlens.llm.guess_cost import NO_WORDS, guess_cost

#: Kinds of finding, in the order in which findings that start together are listed.
KINDS = ("assign", "access", "hex", "guess")
#: A value counts as a password from this many guesses (decimal logarithm) on.
HARD_TO_GUESS = 8.0
REPLACEMENT = "<secret>"

_PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
#: The word may end a longer name, such as db_pwd; only "pin" ends too many other words. A value in quotes ends with them.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|(?<![a-z])pin|(?-i:(?<=[a-z])Pin)|login|credentials?|auth|secret|token|(?:api|access|private)[\x20_-]?key)["']?(?:\x20is)?\x20*[:=]\x20*(?:"([^\s"]{6,})"|'([^\s']{6,})'|["']?([^\s"'<>,;]{6,}))""",
    re.I | re.A,
)
#: Every text with a match of the first or the context pattern holds one of these in lower case.
_CREDENTIAL_WORDS = ("pass", "pwd", "pin", "login", "credential", "auth", "secret", "token", "key")
_LONG_HEX = re.compile(r"[0-9a-f]{24}")
#: Words of prose that are cheap to guess, by how often a corpus has them.
FREQUENT_WORDS = 50_000
_WORD = re.compile(r"[^\W\d_]{3,}")
#: Scripts without spaces between words: what they write after a credential word is a sentence.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uff00-\uff0f]+")


def _is_password(value: str, words: Mapping[str, int]) -> bool:
    return guess_cost(_UNSPACED.sub("", value), HARD_TO_GUESS, words) >= HARD_TO_GUESS


def _prose_words(text: str) -> list[str]:
    """The words of a text in lower case, without values that follow a credential word: a password isn't prose, however often it occurs."""
    lowered = text.lower()
    if any(word in lowered for word in _CREDENTIAL_WORDS):
        lowered = _CONTEXT.sub(" ", text).lower()
    return _WORD.findall(lowered)


def frequent_words(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """The most frequent words of all texts with their ranks from 1 on."""
    return {word: rank for rank, word in enumerate(exactly_most_frequent(docs.select(text), lambda: _prose_words, FREQUENT_WORDS), 1)}


def find_secrets(text: str | None, words: Mapping[str, int] = NO_WORDS) -> list[tuple[int, int, int, str]]:
    """(start, end, start of the secret itself, kind) of each finding in order, in code points; none in a null text.

    `words` has the ranks of words that are frequent in prose, in lower case.
    """
    if not text:
        return []
    lowered = text.lower()
    credentials = any(word in lowered for word in _CREDENTIAL_WORDS)
    found = []
    for kind, pattern, group, least in _PATTERNS:
        if credentials if kind == "assign" else "AKIA" in text if kind == "access" else _LONG_HEX.search(text):
            found += [(m.start(), m.end(), m.start(group), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    if credentials:
        known = [(secret, end) for _, end, secret, _ in found]
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            parts = [k for k in known if k[0] < end and start < k[1]]
            # A value that the patterns find only in part is a secret up to its end, whatever it costs.
            if not any(k[0] <= start and end <= k[1] for k in parts) and (parts or _is_password(m[m.lastindex], words)):
                found.append((m.start(), end, start, "guess"))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[3])))


def redact(text: str | None, words: Mapping[str, int] = NO_WORDS) -> str | None:
    """The text with each secret itself replaced; the word that announces it stays."""
    out, last = [], 0
    for start, end in sorted((secret, end) for _, end, secret, _ in find_secrets(text, words)):
        if start >= last:
            out += [text[last:start], REPLACEMENT]
        last = max(last, end)
    return "".join([*out, text[last:]]) if out else text


def scan(docs: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """`docs` with the findings of each whole text as an array of (start, end, secret_start, kind), empty if there are none.

    The texts are read twice, first for the words that are frequent in them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, text))

    def prepare():
        names, words = ("start", "end", "secret_start", "kind"), shared.value
        return lambda texts: [[[dict(zip(names, f, strict=True)) for f in find_secrets(t, words)] for t in texts]]

    return with_columns(docs, f"`{secrets}` array<struct<start:int,end:int,secret_start:int,kind:string>>", prepare, text)


def redact_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every secret in `text` replaced; texts without any, and null ones, stay as they are."""
    order = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, text))

    def prepare():
        words = shared.value
        return lambda texts: [[redact(t, words) for t in texts]]

    return with_columns(docs, f"`{text}` string", prepare, text).select(order)
