"""Removal of long byte strings that stand anywhere else in the corpus.

A depth-limited radix sort of all string starts, most significant digit first: starts with
equal digits stay together, a start alone in its group is done, and after ``length`` bytes the
groups are exactly the repeated strings. Digits are chosen so that few starts have to move:

1. The first digit of a start is the part of its string with the lowest hash. Neighbouring
   starts share it, so they travel as one segment, and most segments are alone at once.
2. Segments that are equal as a whole repeat all their strings.
3. The rest goes with its text to one task per group, which sorts by the following digits.
   A group too large for a task is first split by longer digits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import joined_rows, read_documents, sorted_groups, stage

#: Bytes of the strings that may stand in the corpus only once.
LENGTH = 400

#: Bytes whose hashes are held at once; a power of two.
BLOCK = 1 << 18

#: Segments that one task sorts as a group.
GROUP_ROWS = 4096

#: Digits of the last sort, in which all groups fit a task.
LAST_DIGITS = 4

_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)


@cache
def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor % (1 << 64), np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class RollingHash:
    """64-bit hashes of any parts of a byte string, from one pass over it."""

    def __init__(self, data: np.ndarray):
        room = 1 << len(data).bit_length()
        self.back = _powers(pow(_FACTOR, -1, 1 << 64), room)[:len(data) + 1]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(_FACTOR, room)[:len(data)], out=self.sums[1:])

    def parts(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _mixed(h: np.ndarray) -> np.ndarray:
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, values.max(), values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def _blocks(texts: Iterable[bytes | None], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (number of the text, offset, bytes) with about BLOCK bytes; parts of a long text overlap."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for base in range(0, len(text or b"") - length + 1, BLOCK):
            part = text[base:base + BLOCK + length - 1]
            if size + len(part) > BLOCK and held:
                yield held
                held, size = [], 0
            held.append((i, base, part))
            size += len(part)
    if held:
        yield held


def segments(parts: list[tuple[int, int, bytes]], length: int = LENGTH) -> dict[str, np.ndarray]:
    """Neighbouring starts of strings of ``length`` bytes with a common first digit.

    Per segment: number of its text, first start, number of starts, place of the digit after the
    first start, digit and a hash of all bytes of the strings. Which digit a string has depends
    on its bytes alone.
    """
    whole, size = b"".join(part for *_, part in parts), length // 3 + 1
    sizes = np.array([len(part) for *_, part in parts])
    before = np.cumsum(sizes) - sizes
    rolling = RollingHash(np.frombuffer(whole, np.uint8))
    digits = rolling.parts(slice(None, -size), slice(size, None))
    places = np.uint64((1 << len(digits).bit_length()) - 1 | 2 * BLOCK - 1)
    lowest = _lowest(digits & ~places | np.arange(len(digits), dtype=np.uint64), length - size + 1)
    new = np.append(True, lowest[1:] != lowest[:-1])
    new[before] = True
    crossing = before[1:] - length + 1
    new[crossing] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(lowest))
    owner = np.searchsorted(before, start, side="right") - 1
    inside = start + length <= (before + sizes)[owner]
    start, end, owner = start[inside], end[inside], owner[inside]
    at = (lowest[start] & places).astype(np.int64)
    bounds, view = zip(start.tolist(), (end + length - 1).tolist()), memoryview(whole)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in bounds), np.uint64, len(start))
    numbers, bases = np.array([(i, base) for i, base, _ in parts]).T
    return {"text": numbers[owner], "start": start - before[owner] + bases[owner], "starts": end - start,
            "place": at - start, "digit": digits[at].view(np.int64), "whole": hashes.view(np.int64)}


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges that cover the same places, for ranges in any order."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.append(True, start[1:] > reach[:-1])[:len(start)]
    return start[first], reach[np.append(first[1:], True)[:len(start)]]


def _told_apart(found: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per segment that differs from the others of its text, with how ``times`` it stands there (2: or more).

    The places of those that a text repeats follow in few rows, with ``times`` 0.
    """
    order = np.lexsort((found["start"], found["whole"], found["digit"], found["text"]))
    rows = {name: values[order] for name, values in found.items()}
    same = np.logical_and.reduce([rows[c][1:] == rows[c][:-1] for c in ("text", "digit", "whole")])
    first, more = np.append(True, ~same), np.append(same, False)
    made = pd.DataFrame({name: values[first] for name, values in rows.items()} | {"times": 1 + more[first]})
    again = more | ~first
    if not again.any():
        return made
    # Texts are laid end to end, with a gap, so that one pass merges the ranges of all.
    room = int((found["start"] + found["starts"]).max()) + 1
    start = rows["start"][again] + rows["text"][again] * room
    start, end = _merged(start, start + rows["starts"][again])
    own = pd.DataFrame({"text": start // room, "start": start % room, "starts": end - start})
    return pd.concat([made, own.assign(place=0, digit=0, whole=0, times=0)])


def _document_segments(length: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, check = batch["row"].to_numpy(), batch["check"].to_numpy()
            for parts in _blocks(batch["text"], length):
                found = _told_apart(segments(parts, length))
                yield found.assign(row=row[found["text"]], check=check[found["text"]]).drop(columns="text")

    return rows


def _cut_out(length: int):
    """The text of each wanted segment, with the range of places that its digit can have."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [(row, check, s["start"], s["place"], text[s["start"]:s["start"] + s["starts"] + length - 1], s["digit"])
                    for row, check, text, wanted in zip(*(batch[c] for c in ("row", "check", "text", "wanted")))
                    for s in wanted]
            made = pd.DataFrame(made, columns=["row", "check", "start", "place", "text", "digit"])
            yield made.assign(low=0, high=length - length // 3 - 1)

    return rows


_PIECES = "row long, check long, start long, place int, text binary, digit long, low int, high int"
_RANGES = "row long, check long, start long, starts long"


def _split(length: int):
    """Halve the places of each segment's digit; each half has a longer digit, which all its strings hold."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for r in batch.itertuples(index=False):
                middle, starts = (r.low + r.high) // 2, len(r.text) - length + 1
                for low, high in ((r.low, middle), (middle + 1, r.high)):
                    a, b = max(0, r.place - high), min(starts, r.place - low + 1)
                    if a < b:
                        digit = xxhash.xxh3_64_intdigest(r.text[r.place - low:r.place - high + length], low * length + high)
                        made.append((r.row, r.check, r.start + a, r.place - a, r.text[a:b + length - 1],
                                     digit - (1 << 63), low, high))
            yield pd.DataFrame(made, columns=batch.columns)

    return rows


def _repeated_starts(pieces: dict[str, np.ndarray], length: int) -> pd.DataFrame:
    """Ranges of starts in whole groups of segments whose strings stand in their group more than once."""
    sizes = np.array([len(t) for t in pieces["text"]])
    counts, before = sizes - length + 1, np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = before[owner] + inside
    group = np.unique(pieces["digit"], return_inverse=True)[1][owner] * length + pieces["place"][owner] - inside
    rolling = RollingHash(np.frombuffer(b"".join(pieces["text"]), np.uint8))
    left = np.arange(len(at))
    edges = np.linspace(0, length, LAST_DIGITS + 1).astype(int).tolist()
    for a, b in zip(edges, edges[1:]):
        digit = rolling.parts(at[left] + a, at[left] + b)
        order = np.lexsort((digit, group))
        digit, group, left = digit[order], group[order], left[order]
        new = np.append(True, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1]))[:len(left)]
        group = np.cumsum(new)
        keep = np.bincount(group, minlength=1)[group] > 1
        group, left = group[keep], left[keep]
    left.sort()
    breaks = np.flatnonzero((np.diff(left) != 1) | (np.diff(owner[left]) != 0))
    first, last = left[np.append(0, breaks + 1)[:len(left)]], left[np.append(breaks, -1)[:len(left)]]
    whose = owner[first]
    return pd.DataFrame({"row": pieces["row"][whose], "check": pieces["check"][whose],
                         "start": pieces["start"][whose] + inside[first], "starts": last - first + 1})


def _sort_groups(length: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for group in sorted_groups(batches, "digit"):
            held.append(group)
            size += len(group["text"])
            if size >= GROUP_ROWS:
                yield _repeated_starts(joined_rows(held), length)
                held, size = [], 0
        if held:
            yield _repeated_starts(joined_rows(held), length)

    return rows


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Ranges (row, check, start, starts) of starts whose string stands elsewhere too.

    ``docs`` has the text (binary) and two hashes, ``row`` and ``check``, that name its row.
    """
    found = stage(docs.mapInPandas(_document_segments(length), "row long, check long, start long, starts long, place int, "
                                   "digit long, whole long, times int"), "text_segments")
    contents = stage(found.filter("times > 0").groupBy("digit", "whole").agg(
        F.sum("times").alias("times"), F.min(F.struct("row", "check", "start", "starts", "place")).alias("at")), "segment_contents")
    copied = contents.filter("times > 1").select("digit", "whole")
    ranges = found.filter("times = 0").union(found.filter("times > 0").join(copied, ["digit", "whole"], "left_semi").select(
        *found.columns)).select("row", "check", "start", "starts")

    shared = contents.groupBy("digit").agg(F.count("*").alias("n")).filter("n > 1").select("digit")
    wanted = contents.join(shared, "digit", "left_semi").groupBy("at.row", "at.check").agg(
        F.collect_list(F.struct("at.start", "at.starts", "at.place", "digit")).alias("wanted"))
    pieces = stage(docs.join(wanted, ["row", "check"]).mapInPandas(_cut_out(length), _PIECES), "segment_texts")
    while pieces.take(1):
        sizes = pieces.groupBy("digit").agg(F.count("*").alias("n")).filter("n > 1")
        grouped = pieces.join(sizes, "digit")
        fitting = grouped.filter(F.col("n") <= GROUP_ROWS).select(*pieces.columns)
        # By a hash: Spark leaves out a repartition by the join's own key, but may still spread the join's groups over tasks.
        ranges = ranges.union(stage(fitting.repartition(F.xxhash64("digit")).sortWithinPartitions("digit").mapInPandas(
            _sort_groups(length), _RANGES), "repeated_starts"))
        large = grouped.filter(F.col("n") > GROUP_ROWS)
        ranges = ranges.union(large.filter("low = high").select("row", "check", "start", F.lit(1).alias("starts")))
        pieces = stage(large.filter("low < high").select(*pieces.columns).mapInPandas(_split(length), _PIECES), "segment_texts")
    return ranges


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte out of ``docs.text`` that belongs to a string of ``length`` bytes found elsewhere too.

    Texts are taken as UTF-8 bytes; strings do not cross documents, and are judged on the input.
    All their copies go, the first one too. All columns stay; ``kept`` (the remaining bytes,
    which may begin or end within a character), ``n_bytes`` (before cutting) and ``removed``
    (start and length of each cut) are added, or replaced where they exist. A null text has no
    bytes. Each row is a document of its own, also if it repeats a doc_id or has none.
    """
    row, check = F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id")
    texts = docs.select(row.alias("row"), check.alias("check"), F.col("text").cast("binary").alias("text"))
    marks = repeated_starts(texts, length).groupBy(F.col("row").alias("__row"), F.col("check").alias("__check")).agg(
        F.collect_list(F.struct("start", "starts")).alias("__ranges"))

    @F.pandas_udf("kept binary, n_bytes long, removed array<struct<start:long,length:long>>")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges):
            text, removed = text or b"", []
            if found is not None and len(found):
                start, starts = np.array([(r["start"], r["starts"]) for r in found]).T
                removed = list(zip(*(a.tolist() for a in _merged(start, start + starts + length - 1))))
            ends = [0, *(b for _, b in removed)]
            kept = b"".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in removed), len(text)]))
            rows.append((kept, len(text), [{"start": a, "length": b - a} for a, b in removed]))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "removed"])

    joined = docs.join(marks, (row == F.col("__row")) & (check == F.col("__check")), "left").withColumn("__cut", cut(F.col("text").cast("binary"), "__ranges"))
    return joined.withColumns({c: F.col(f"__cut.{c}") for c in ("kept", "n_bytes", "removed")}).drop(
        "__row", "__check", "__ranges", "__cut")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: its bytes, those removed as repeats, and a digest of the rest."""
    cut = drop_repeats(read_documents(spark, root).select("doc_id", "text"))
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["length"])
    return cut.select("doc_id", "n_bytes", total.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
