"""Sorting the suffixes of a block of text to find strings of a given length that occur more than once.

The suffixes of a block are sorted by their first bytes. Those that still tie are told apart by ranks
computed beforehand for a difference cover: sample positions chosen so that any two suffixes, moved on
by the same few bytes, both land on sampled ones. One comparison of ranks then replaces a comparison of
long strings, so the memory needed grows with the block and not with the length of its repeats.
"""

from __future__ import annotations

import numpy as np

from shoplytics.llm.texts import mix

#: Any difference modulo PERIOD is one of two members of COVER.
PERIOD = 16
COVER = np.array([0, 1, 2, 5, 8])
WORD = 8

_in_cover = np.isin(np.arange(PERIOD), COVER)
#: How far to move suffixes that start at i and j modulo PERIOD until both are sampled.
SHIFT = np.array([[next(k for k in range(PERIOD) if _in_cover[(i + k) % PERIOD] and _in_cover[(j + k) % PERIOD])
                   for j in range(PERIOD)] for i in range(PERIOD)])


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number; the end is padded with zeros."""
    padded = np.concatenate([data, np.zeros(WORD, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for i in range(WORD):
        out = out << np.uint64(8) | padded[i:i + len(data)]
    return out


def _rank(key: np.ndarray) -> np.ndarray:
    """The place of every value among the distinct ones; equal values share one."""
    order = np.argsort(key)
    moved = key[order]
    out = np.empty(len(key), np.int64)
    out[order] = np.cumsum(np.concatenate([[False], moved[1:] != moved[:-1]])[:len(key)])
    return out


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """The place of every row in the order of the keys, the first key first; equal rows share one."""
    rank = _rank(keys[0])
    for key in keys[1:]:
        rank = _rank(rank << 32 | _rank(key))
    return rank


def _in_order(group: np.ndarray) -> np.ndarray:
    """The rows by group, those of one group as they were."""
    return np.sort(group << 32 | np.arange(len(group))) & 0xFFFFFFFF


def _alike(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """A number for every row, in the order of `first`; only rows equal in all keys share one.

    Rows that tie in the first key are parted by a hash of the others, which is then checked.
    """
    rank, code = _rank(first), np.zeros(len(first), np.uint64)
    for key in others:
        code = mix(code + key)
    bits = len(first).bit_length()
    group = _rank(rank.astype(np.uint64) << np.uint64(64 - bits) | code >> np.uint64(bits))
    # Any row of each group, to compare the others with.
    chosen = np.empty(len(first), np.int64)
    chosen[group] = np.arange(len(first))
    same = chosen[group]
    if all((key == key[same]).all() for key in others):
        return group
    return _ranks(first, *others)


def cover_ranks(words: np.ndarray, length: int) -> np.ndarray:
    """For every sampled position the rank of the `length` bytes from there, -1 elsewhere.

    `length` is a multiple of PERIOD. Ranks of one period are joined to ranks of two, four and more;
    all positions they need are a number of periods on, so they are sampled too.
    """
    n = len(words)
    sampled = np.flatnonzero(_in_cover[np.arange(n) % PERIOD])
    place = np.full(n + length, -1, np.int64)
    second = np.where(sampled + WORD < n, words[np.minimum(sampled + WORD, n - 1)], np.uint64(0))
    rank, have = _ranks(words[sampled], second), PERIOD
    while have < length:
        step = min(have, length - have)
        place[sampled] = rank
        rank, have = _rank(rank << 32 | place[sampled + step] + 1), have + step
    place[sampled] = rank
    return place[:n]


def repeated_earlier(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings data[s:s + length], for s in `starts`, equal one listed before.

    Every start has `length` bytes of data, at least three periods.
    """
    again = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return again
    words = _words(data)
    middle = (length - PERIOD) // PERIOD * PERIOD
    ranks = cover_ranks(words, middle)
    # The last bytes, which the ranks may not reach, then the first ones.
    tails = [words[starts + at] for at in range(length - WORD, middle - WORD, -WORD)]
    group = _alike(words[starts], words[starts + WORD], *tails)
    by_group = _in_order(group)
    rows = by_group[_tied(group[by_group])]
    # Within a group of ties the first row is the pivot: rows that rank alike equal it, the others form
    # new groups below and above.
    while len(rows):
        tied = group[rows]
        opens = np.concatenate([[True], tied[1:] != tied[:-1]])
        pivot = rows[np.flatnonzero(opens)][np.cumsum(opens) - 1]
        own, other = starts[rows], starts[pivot]
        shift = SHIFT[own % PERIOD, other % PERIOD]
        mine, its = ranks[own + shift], ranks[other + shift]
        again[rows[(mine == its) & ~opens]] = True
        rest = rows[mine != its]
        if not len(rest):
            break
        side = (mine > its)[mine != its]
        # Every new group stays in order.
        split = _in_order(group[rest] * 2 + side)
        rest, side = rest[split], side[split]
        old = group[rest]
        opens = np.concatenate([[True], (old[1:] != old[:-1]) | (side[1:] != side[:-1])])
        group[rest] = np.cumsum(opens)
        rows = rest[_tied(group[rest])]
    return again


def _tied(group: np.ndarray) -> np.ndarray:
    """Which rows of a sorted array share their value with a neighbour."""
    same = group[1:] == group[:-1]
    return np.concatenate([same, [False]]) | np.concatenate([[False], same])
