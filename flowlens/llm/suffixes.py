"""Sorting suffixes of a text deep-shallow, to find those that begin alike.

Suffixes are first sorted by multikey quicksort, whose characters are eight
bytes long, to a shallow depth. Groups that still agree have long common
prefixes; a blind trie orders each of them. It keeps only the places where
branches part and the bytes that lead on, so a suffix is compared with a single
other one per level instead of byte by byte with all. All groups of a level are
handled at once.
"""

from __future__ import annotations

import numpy as np

_CHARACTER = 8
SHALLOW = 2 * _CHARACTER


def _bytes_at(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(data, length)[at]


def _regrouped(order: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members sorted by group and key, with a new group for each pair of these; members left alone drop out."""
    by = np.lexsort((key, group))
    order, group, key = order[by], group[by], key[by]
    first = np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))
    number = np.cumsum(first) - 1
    together = np.bincount(number)[number] > 1
    return order[together], number[together]


def equal_beginnings(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the suffixes in `starts` that share their first `length` bytes with another one, and the number of each one's class.

    `data` has at least `length` bytes after each start, and `length` is above `SHALLOW`.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, _CHARACTER):
        if len(order):
            characters = _bytes_at(data, starts[order] + depth, _CHARACTER).view(">u8").ravel()
            order, group = _regrouped(order, group, characters.astype(np.uint64))

    found, classes, rest = [], [], length - SHALLOW
    while len(order):
        at = starts[order] + SHALLOW
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        unlike = _bytes_at(data, at, rest) != _bytes_at(data, at[first], rest)[number]
        agreeing = np.where(unlike.any(axis=1), unlike.argmax(axis=1), rest)
        branching = np.minimum.reduceat(agreeing, first)[number]
        whole = branching == rest
        found.append(order[whole])
        classes.append(order[first][number[whole]])
        parted = ~whole
        order, group = (_regrouped(order[parted], number[parted], data[at[parted] + branching[parted]]) if parted.any() else (order[:0], group[:0]))
    return (np.concatenate(found), np.concatenate(classes)) if found else (order, group)
