"""Runs of words that repeat with a period, as in lists copied over and over or a page stuck in a loop.

The suffix automaton of a text's word numbers is built first. Its words are then appended once more: each
prefix's path of suffix links is accessed as in a link-cut tree, whose preferred paths hold the states
that last ended at the same word. A path segment that the access recolours tells how long a suffix
ended before and where; if it reaches back to that end, the text there is a square. Squares of one
period and start that follow each other are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shoplytics.llm.texts import text_slices

LEAST_WORDS = 12
RUN = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Of the suffix automaton's states: longest length and suffix link; and each prefix's state."""
    longest, link, follow = [0], [-1], [{}]
    last, prefixes = 0, []
    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        follow.append({})
        link.append(0)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            to = follow[at][word]
            if longest[to] == longest[at] + 1:
                link[new] = to
            else:
                copy = len(longest)
                longest.append(longest[at] + 1)
                follow.append(follow[to].copy())
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and follow[at].get(word) == to:
                    follow[at][word] = copy
                    at = link[at]
        last = new
        prefixes.append(new)
    return longest, link, prefixes


class Paths:
    """Preferred paths of a tree, each a splay tree by depth; all nodes of one share its colour."""

    def __init__(self, parents: list[int]):
        #: Parent within the splay tree, or of the whole path for the splay tree's root.
        self.up = parents
        self.left, self.right = [0] * len(parents), [0] * len(parents)
        self.colour = [-1] * len(parents)

    def _splay(self, x: int) -> None:
        """Bring x to the root of its splay tree, which keeps the path's colour."""
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) > 0 and (left[p] == x or right[p] == x):
            g = up[p]
            inner = g > 0 and (left[g] == p or right[g] == p)
            turns = (p, x) if inner and (left[g] == p) == (left[p] == x) else (x, x)
            for node in turns if inner else (x,):
                above = up[node]
                top = up[above]
                if left[above] == node:
                    left[above] = child = right[node]
                    right[node] = above
                else:
                    right[above] = child = left[node]
                    left[node] = above
                if child:
                    up[child] = above
                up[above] = node
                up[node] = top
                if top > 0 and left[top] == above:
                    left[top] = node
                elif top > 0 and right[top] == above:
                    right[top] = node
                else:
                    self.colour[node] = self.colour[above]

    def access(self, x: int, colour: int) -> list[tuple[int, int]]:
        """Make the path from x to the top one of its own with `colour`.

        Returns the segments that it takes over, from x upwards: their lowest node and old colour.
        """
        taken, below = [], 0
        while x > 0:
            self._splay(x)
            taken.append((x, self.colour[x]))
            if rest := self.right[x]:
                self.colour[rest] = self.colour[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self.colour[below] = colour
        return taken


def periodic_runs(words: list[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least `least` words and two periods, in order.

    A run repeats with its smallest period and cannot be extended by a neighbouring word.
    """
    longest, link, prefixes = suffix_links(words)
    paths, ends = Paths(link), {}
    for end, state in enumerate(prefixes):
        taken = paths.access(state, end)
        for i, (node, before) in enumerate(taken):
            # Shorter suffixes ended later still, so their periods are found further up.
            shorter = longest[taken[i + 1][0]] if i + 1 < len(taken) else 0
            if before >= 0 and shorter < (period := end - before) <= longest[node]:
                ends[before - longest[node] + 1, period] = end
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items() if end - start + 1 >= least)


def stretches(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Where runs may lie: the longest stretches covered by strings of least / 2 words that occur twice.

    A run of `least` words that holds its period twice is covered by such strings.
    """
    size = least // 2
    if len(words) < least:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - size + 1
    grams = hashes[:n].copy()
    for i in range(1, size):
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
        grams += hashes[i:i + n]
    order = np.argsort(grams)
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return []
    edge = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([order[same], order[same + 1]]))
    edge[twice] += 1
    edge[twice + size] -= 1
    inside = np.concatenate([[0], np.cumsum(edge[:-1]) > 0, [0]])
    opens, ends = np.flatnonzero(np.diff(inside) > 0), np.flatnonzero(np.diff(inside) < 0)
    return [(a, b) for a, b in zip(opens.tolist(), ends.tolist()) if b - a >= least]


def runs_of(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text's words."""
    found = []
    for first, end in stretches(words, least):
        number: dict[bytes, int] = {}
        part = [number.setdefault(w, len(number)) for w in words[first:end]]
        found += [(first + start, length, period) for start, length, period in periodic_runs(part, least)]
    return sorted(found)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words less those that a run contains after its first period."""
    edge = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of every row of `docs`, else all, with `runs` and `collapsed`.

    Words are what ASCII white space separates. `runs` lists (start, length, period) of every run of at
    least `least` words that holds its smallest period twice, in order of start and period; `collapsed` is
    the text with each run's first period only, its words joined by one space. Texts without runs, null
    and empty ones included, have an empty list. All rows stay; columns of these two names are replaced.
    """
    if least < 4:
        raise ValueError("runs of fewer than 4 words are not supported")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("runs", "collapsed")]
    rows = docs.select(*keep, docs["text"].alias("_text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            found, texts = [], []
            for text in batch.column("_text").to_pylist():
                words = (text or "").encode().split()
                runs = runs_of(words, least)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(collapsed(words, runs) if runs else words).decode())
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, kind), pa.array(texts, pa.string())], [*keep, "runs", "collapsed"])

    return rows.mapInArrow(search, StructType([
        *rows.schema.fields[:-1], StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]))
