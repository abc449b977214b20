"""Periodic runs: stretches of words that repeat with a fixed period."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the shortest run; a run also holds its period at least twice.
MIN_WORDS = 12

#: Words of short documents that are searched together.
HELD_WORDS = 50_000


def suffix_tree(s: list[int]) -> tuple[list[int], list[int], dict[int, dict[int, int]]]:
    """Ukkonen's suffix tree of ``s``, whose last item must be unique.

    Returns the start and end in ``s`` of the label above each node, and the children of each
    inner node by first item. Leaves end at len(s).
    """
    n = len(s)
    start, end, links, kids = [0], [0], {}, {0: {}}
    node, edge, length, waiting = 0, 0, 0, 0
    for i, item in enumerate(s):
        waiting, last = waiting + 1, 0
        while waiting:
            if not length:
                edge = i
            below = kids[node]
            child = below.get(s[edge])
            if child is None:
                below[s[edge]] = len(start)
                start.append(i)
                end.append(n)
                if last:
                    links[last] = node
                last = 0
            else:
                size = min(end[child], i) - start[child]
                if length >= size:
                    node, edge, length = child, edge + size, length - size
                    continue
                middle = start[child] + length
                if s[middle] == item:
                    if last:
                        links[last] = node
                    length += 1
                    break
                split = len(start)
                start += [start[child], i]
                end += [middle, n]
                start[child] = middle
                below[s[edge]] = split
                kids[split] = {s[middle]: child, item: split + 1}
                if last:
                    links[last] = split
                last = split
            waiting -= 1
            if node:
                node = links.get(node, 0)
            elif length:
                length, edge = length - 1, i - waiting + 1
    return start, end, kids


class CommonExtensions:
    """Longest common prefixes of any two suffixes of a sequence in constant time.

    An Euler tour of the suffix tree notes the depth of the inner node between each two
    neighbouring leaves; the lowest one between two suffixes is their lowest common ancestor.
    """

    def __init__(self, s: list[int]):
        start, end, kids = suffix_tree(s + [-1])
        n = len(s) + 1
        leaves, depths, stack = [], [], [(0, 0, -1)]
        while stack:
            node, depth, gap = stack.pop()
            if gap >= 0:
                depths.append(gap)
            depth += end[node] - start[node]
            below = kids.get(node)
            if below is None:
                leaves.append(n - depth)
            else:
                order = [below[k] for k in sorted(below, reverse=True)]
                stack += [(child, depth, depth) for child in order[:-1]]
                stack.append((order[-1], depth, -1))
        self.rank = np.empty(n, np.int64)
        self.rank[leaves] = np.arange(n)
        self.lowest = [np.array(depths, np.int32)]
        while (width := 1 << len(self.lowest)) <= len(depths):
            level = self.lowest[-1]
            self.lowest.append(np.minimum(level[:-(width // 2)], level[width // 2:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at each i and j (i != j)."""
        a, b = np.minimum(self.rank[i], self.rank[j]), np.maximum(self.rank[i], self.rank[j])
        level, found = np.frexp(b - a)[1] - 1, np.zeros(len(i), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.lowest[k][a[at]], self.lowest[k][b[at] - (1 << k)])
        return found


def _next_lower(rank: list[int]) -> list[int]:
    """For each position the next one with a lower rank, or -1."""
    found, open_ = [-1] * len(rank), []
    for i, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            found[open_.pop()] = i
        open_.append(i)
    return found


def runs_of(s: list[int]) -> np.ndarray:
    """All runs (start, length, period) of a sequence, each with its smallest period at least twice.

    Every run holds a Lyndon word of its period's length that is the longest at its place, in one
    of the two orders of the alphabet; it ends before the next lower suffix. Each such word is
    extended in both directions for as long as the period holds.
    """
    n = len(s)
    ahead, back = CommonExtensions(s), CommonExtensions(s[::-1])
    rank = ahead.rank[:n]
    roots = [(i, j) for ranks in (rank, -rank) for i, j in enumerate(_next_lower(ranks.tolist())) if j > 0]
    i, j = np.array(roots, np.int64).reshape(-1, 2).T
    right, left = ahead(i, j), back(n - i, n - j)
    found = np.stack([i - left, j + right - i + left, j - i], axis=1)
    return np.unique(found[found[:, 1] >= 2 * found[:, 2]], axis=0)


def _repetitive_stretches(words: np.ndarray, part: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    """Starts and ends of stretches outside which no run of 2 * ``size`` or more words can reach.

    ``words`` are hashes, ``part`` numbers the document of each. All words of a run stand in
    groups of ``size`` words that occur again in the run. So words outside such groups are cut
    away, until each stretch is made of groups that it repeats itself.
    """
    count = len(words) - size + 1
    if count < 1:
        return [], []
    factors = np.random.default_rng(7).integers(1, 1 << 63, size + 1, dtype=np.uint64) | np.uint64(1)
    groups = sum(words[k:k + count] * factors[k] for k in range(size))
    at = np.flatnonzero(part[:count] == part[size - 1:])
    while True:
        keys = groups[at] + part[at].astype(np.uint64) * factors[size]
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        done, at = again.all(), at[again]
        gaps = np.flatnonzero((at[1:] > at[:-1] + size) | (part[at[1:]] != part[at[:-1]]))
        starts, ends = at[np.append(0, gaps + 1)[:len(at)]], at[np.append(gaps, -1)[:len(at)]] + size
        if done:
            return starts.tolist(), ends.tolist()
        part = np.cumsum(np.bincount(starts, minlength=len(words)))


def word_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """For each list of words its runs (start, length, period) of at least ``min_words`` words, by start, then period."""
    sizes = [len(words) for words in texts]
    hashes = np.fromiter((hash(w) for words in texts for w in words), np.int64, sum(sizes)).view(np.uint64)
    found: list[list[np.ndarray]] = [[np.zeros((0, 3), np.int64)] for _ in texts]
    offsets = np.cumsum([0, *sizes])
    starts, ends = _repetitive_stretches(hashes, np.repeat(np.arange(len(texts)), sizes), max(1, min_words // 2))
    for a, b, doc in zip(starts, ends, (np.searchsorted(offsets, starts, side="right") - 1).tolist()):
        if b - a >= min_words:
            a, b = a - int(offsets[doc]), b - int(offsets[doc])
            known: dict[bytes, int] = {}
            runs = runs_of([known.setdefault(w, len(known)) for w in texts[doc][a:b]])
            found[doc].append(runs[runs[:, 1] >= min_words] + [a, 0, 0])
    merged = map(np.concatenate, found)
    return [runs[np.lexsort((runs[:, 2], runs[:, 0]))] for runs in merged]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that stand in a run after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    cuts = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]]))).tolist()
    return [w for a, b in zip([0, *cuts[1::2]], [*cuts[::2], len(words)]) for w in words[a:b]]


def with_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``, in place of columns of these names.

    Words are separated by ASCII white space. A run is a stretch of at least ``min_words`` words
    that repeats with a period at most half as long, and that no neighbouring word continues.
    ``runs`` lists start (word number), length and smallest period, by start, then period;
    ``collapsed`` is the text with one space between words and only the first period of each
    run. A null text has no words. Each row is judged by itself, in memory that grows with the
    repetitive part of its text.
    """
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def judged(texts: pd.Series) -> pd.DataFrame:
        rows, held = [], []
        for i, text in enumerate(texts, 1):
            held.append((text or b"").split())
            if i == len(texts) or sum(map(len, held)) > HELD_WORDS:
                for words, runs in zip(held, word_runs(held, min_words)):
                    rows.append(([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()],
                                 b" ".join(without_repeats(words, runs) if len(runs) else words).decode()))
                held = []
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    found = docs.withColumn("__found", judged(F.col("text").cast("binary")))
    return found.withColumns({c: F.col(f"__found.{c}") for c in ("runs", "collapsed")}).drop("__found")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its number of runs, the longest one, and digests of all runs and of the rest.

    The longest run is the first of equal length, then that of the smallest period. A document
    without runs has nulls there.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = with_runs(docs.select("doc_id", "text")).withColumn("best", best)
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        length.alias("length"), period.alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
