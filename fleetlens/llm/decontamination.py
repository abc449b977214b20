"""Documents that repeat passages of a benchmark, found by the q-gram lemma."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_documents

#: Letters in a q-gram; one fits a 64-bit integer.
Q = 8

#: Letters of a probe, the stretch of a benchmark text that a document has to repeat, and
#: edits allowed in it. Probes start so close together that any passage of PROBE_LETTERS is
#: within these edits of one.
PROBE_LETTERS = 60
PROBE_EDITS = 6
PROBE_STEP = 2 * PROBE_EDITS

#: Benchmark texts with fewer letters have to be repeated without any edit.
LEAST_LETTERS = 24

#: Benchmark text, in bytes, that is searched for in one pass over the documents. Each byte
#: takes about 110 bytes of a task's memory.
PASS_BYTES = 3 << 20

#: Letters of documents that are searched at once, and shared q-grams that are counted at once.
WINDOW_LETTERS = 1 << 19
WINDOW_GRAMS = 1 << 19

#: No q-gram of a match lies further from its first one: a probe and the width of a band.
MATCH_SPAN = PROBE_LETTERS + 2 * (PROBE_EDITS + 1)

NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalnum())
SLOTS = 22


def letters(text: str | None) -> bytes:
    """Lower-case letters and digits of a text as UTF-8, without what stands between them."""
    return (text or "").lower().encode().translate(None, NOT_LETTERS)


def _grams(a: np.ndarray) -> np.ndarray:
    """The q-gram at each position, as an integer."""
    out = np.empty(max(0, len(a) - Q + 1), np.uint64)
    for i in range(min(Q, len(out))):
        part = a[i:i + (len(a) - i) // Q * Q]
        out[i::Q] = part.view("<u8")[:len(out[i::Q])]
    return out


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)


class ProbeIndex:
    """The q-grams of overlapping probes of benchmark texts; equal probes are one."""

    def __init__(self, items: list[tuple[int, bytes]]):
        joined = np.frombuffer(b"".join(text for _, text in items) + bytes(PROBE_LETTERS), np.uint8)
        begins, sizes, owners = [], [], []
        first = 0
        for item, text in items:
            last = max(0, len(text) - PROBE_LETTERS)
            begins.append(first + np.append(np.arange(0, last, PROBE_STEP), last))
            sizes.append(np.full(len(begins[-1]), min(len(text), PROBE_LETTERS)))
            owners.append(np.full(len(begins[-1]), item, np.int64))
            first += len(text)
        begin, size, owner = (np.concatenate([*parts, np.empty(0, np.int64)]) for parts in (begins, sizes, owners))
        places = np.arange(PROBE_LETTERS)
        cut = np.where(places < size[:, None], joined[begin[:, None] + places], np.uint8(0))
        _, one, same = np.unique(cut.view(f"S{PROBE_LETTERS}").ravel(), return_index=True, return_inverse=True)
        self.letters, self.size = cut[one], size[one]
        self.items = owner[np.argsort(same, kind="stable")]
        self.holders = np.bincount(same, minlength=len(one))

        # n letters with e edits still share n - Q + 1 - Q * e q-grams; short probes get fewer edits.
        self.edits = np.minimum(PROBE_EDITS, self.size // 10)
        self.needed = np.maximum(1, self.size - Q + 1 - Q * self.edits)
        grams = np.column_stack([np.ascontiguousarray(self.letters[:, i:i + Q]).view("<u8").ravel()
                                 for i in range(PROBE_LETTERS - Q + 1)])
        probe, at = np.nonzero(np.arange(grams.shape[1]) <= self.size[:, None] - Q)
        flat = grams[probe, at]
        order = np.argsort(flat, kind="stable")
        self.grams, self.probe, self.at = flat[order], probe[order].astype(np.int32), at[order].astype(np.int32)
        self.present = np.zeros(1 << SLOTS, bool)
        self.present[_slot(self.grams)] = True

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probes that ``text`` repeats within their edits: probe, position (about), edits."""
        found = [(np.empty(0, np.int64),) * 3]
        for begin in range(0, len(text) if len(self.size) else 0, WINDOW_LETTERS):
            grams = _grams(text[begin:begin + WINDOW_LETTERS + MATCH_SPAN + Q])
            where = np.flatnonzero(self.present[_slot(grams)])
            low, high = (np.searchsorted(self.grams, grams[where], side) for side in ("left", "right"))
            for probe, start in self._regions(begin + where, low, high, 0, len(self.size)):
                edits = self._align(text, probe, start)
                fits = edits <= self.edits[probe]
                found.append((probe[fits], np.maximum(0, start[fits]), edits[fits]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _regions(self, where: np.ndarray, low: np.ndarray, high: np.ndarray, first: int,
                 last: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probes from ``first`` to before ``last``, and bands, that share enough q-grams.

        The q-gram at ``where`` equals those from ``low`` to before ``high`` of the index. Where
        they are too many to be counted at once, as in repetitive texts, the text is halved, with
        an overlap as wide as any match; a stretch that is short already is halved by probes.
        """
        shared = high > low
        where, low, high = where[shared], low[shared], high[shared]
        times = high - low
        if times.sum() <= WINDOW_GRAMS:
            yield self._banded(where, low, times)
        elif where[-1] - where[0] > 4 * MATCH_SPAN:
            middle = (where[0] + where[-1]) // 2
            for part in (where < middle + MATCH_SPAN, where >= middle):
                yield from self._regions(where[part], low[part], high[part], first, last)
        else:
            middle = (first + last) // 2
            cut = np.array([a + np.searchsorted(self.probe[a:b], middle) for a, b in zip(low, high)])
            yield from self._regions(where, low, cut, first, middle)
            yield from self._regions(where, cut, high, middle, last)

    def _banded(self, where: np.ndarray, low: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count shared q-grams by probe and band of diagonals; return those with enough of them."""
        hits = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        probe, diagonal = self.probe[hits], np.repeat(where, times) - self.at[hits] + PROBE_LETTERS
        # Bands are twice as wide as the edits can shift a match and overlap by half.
        band = diagonal // (PROBE_EDITS + 1)
        keys, counts = np.unique(np.concatenate([band, band - 1]) * len(self.size) + np.tile(probe, 2), return_counts=True)
        band, probe = np.divmod(keys, len(self.size))
        likely = counts >= self.needed[probe]
        return probe[likely], band[likely] * (PROBE_EDITS + 1) - PROBE_LETTERS

    def items_of(self, probe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that hold each of the probes: place in ``probe``, item."""
        times = self.holders[probe]
        first = (np.cumsum(self.holders) - self.holders)[probe]
        place = np.repeat(np.arange(len(probe)), times)
        return place, self.items[first[place] + np.arange(len(place)) - (np.cumsum(times) - times)[place]]

    def _align(self, text: np.ndarray, probe: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Least edits between each probe and a stretch of text that begins in the band at ``start``.

        One cell per diagonal of the band and its margins is kept for all candidates at once.
        """
        out = []
        for i in range(0, len(probe), 4096):
            p, s = probe[i:i + 4096], start[i:i + 4096] - PROBE_EDITS
            width = 4 * PROBE_EDITS + 3
            grid = self.letters[p]
            shift = np.arange(width)
            cost = np.zeros((len(p), width), np.int64)  # a match may begin on any diagonal of the band
            final = np.full(len(p), 10**6)
            for k in range(PROBE_LETTERS):
                at = s[:, None] + shift + k
                inside = (at >= 0) & (at < len(text))
                letter = np.where(inside, text[np.clip(at, 0, len(text) - 1)], 0)
                straight = cost + (letter != grid[:, k:k + 1])
                skipped = np.column_stack([cost[:, 1:], np.full(len(p), 10**6)]) + 1
                cost = np.minimum(straight, skipped)
                cost = np.minimum.accumulate(cost - shift, axis=1) + shift
                final = np.where(self.size[p] == k + 1, cost.min(axis=1), final)
            out.append(final)
        return np.concatenate(out) if out else np.empty(0, np.int64)


class ShortTexts:
    """Benchmark texts under LEAST_LETTERS, by their first q-gram or, if shorter than that, as a whole."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.texts: dict[int | bytes, list[tuple[int, bytes]]] = defaultdict(list)
        for item, text in items:
            self.texts[int(_grams(np.frombuffer(text, np.uint8))[0]) if len(text) >= Q else text].append((item, text))
        self.present = np.zeros(1 << SLOTS, bool)
        self.present[_slot(np.array([k for k in self.texts if isinstance(k, int)], np.uint64))] = True

    def matches(self, docs: list[bytes]) -> set[tuple[int, int]]:
        """Pairs of a document's place in ``docs`` and the item that it repeats exactly."""
        if not self.texts:
            return set()
        found = {(i, item) for i, doc in enumerate(docs) if len(doc) < Q for item, _ in self.texts.get(doc, ())}
        joined = b"\0".join(docs) + b"\0" * Q
        starts = np.cumsum([0] + [len(doc) + 1 for doc in docs])
        for begin in range(0, len(joined), WINDOW_LETTERS):
            grams = _grams(np.frombuffer(joined, np.uint8)[begin:begin + WINDOW_LETTERS + Q - 1])
            where = np.flatnonzero(self.present[_slot(grams)])
            owner = np.searchsorted(starts, begin + where, side="right") - 1
            found |= {(doc, item) for at, gram, doc in zip((begin + where).tolist(), grams[where].tolist(), owner.tolist())
                      for item, text in self.texts.get(gram, ()) if joined.startswith(text, at)}
        return found


class BenchmarkSearch:
    """Search of texts for a part of the benchmark (item_id, letters)."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.probes = ProbeIndex([c for c in items if len(c[1]) >= LEAST_LETTERS])
        self.short = ShortTexts([c for c in items if len(c[1]) < LEAST_LETTERS])

    def leaks(self, texts: pd.Series) -> Iterator[pd.DataFrame]:
        """The place of each text that repeats an item, the item_id and the edits, for bounded slices of ``texts``."""
        first = 0
        for group in _by_size(texts):
            coded = [letters(t) for t in group]
            starts = np.cumsum([0] + [len(c) + 1 for c in coded])
            probe, at, edits = self.probes.matches(np.frombuffer(b"\0".join(coded) + b"\0" * Q, np.uint8))
            doc = np.searchsorted(starts, at + PROBE_EDITS + self.probes.size[probe] // 2, side="right") - 1
            found = pd.DataFrame({"doc": np.minimum(doc, len(coded) - 1), "probe": probe, "edits": edits})
            found = found.groupby(["doc", "probe"], as_index=False)["edits"].min()
            place, item = self.probes.items_of(found["probe"].to_numpy())
            same = np.array(sorted(self.short.matches(coded)), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"place": first + np.concatenate([found["doc"].to_numpy()[place], same[:, 0]]),
                                "item_id": np.concatenate([item, same[:, 1]]),
                                "edits": np.concatenate([found["edits"].to_numpy()[place], np.zeros(len(same), np.int64)])})
            first += len(coded)


def _by_size(texts: pd.Series) -> Iterator[pd.Series]:
    """Slices with a bounded sum of text lengths, or a single longer text."""
    share = texts.str.len().fillna(0).cumsum() // WINDOW_LETTERS
    for _, group in texts.groupby(share.to_numpy()):
        yield group


def _benchmark_parts(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's letters in parts of about PASS_BYTES, each sent to all workers."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // PASS_BYTES) or 1
    for i in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i).collect()
        coded = [(r["item_id"], letters(r["text"])) for r in rows]
        yield benchmark.sparkSession.sparkContext.broadcast([c for c in coded if c[1]])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that repeat a benchmark text: (doc_id, item_id, edits), one row per pair.

    Texts are compared by their letters and digits alone. Each benchmark text is cut into
    overlapping probes of PROBE_LETTERS. A document can hold a probe with at most
    PROBE_EDITS edits only where enough q-grams lie in one band of diagonals; such regions
    are kept and aligned. ``edits`` is the least over the item's probes.

    The benchmark is searched for in passes of about PASS_BYTES of its text, so what a task
    holds is bounded however large the benchmark is. Texts under LEAST_LETTERS are found
    where they are repeated exactly; those shorter than a q-gram, such as "ok", stand in so
    many sentences that they have to be the whole document. Benchmark texts that are null or
    without letters match nothing, nor do null documents. All documents without doc_id are
    reported under a null one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna(subset=["text"])
    found = None
    for part in _benchmark_parts(benchmark):
        def search(batches: Iterator[pd.DataFrame], part=part) -> Iterator[pd.DataFrame]:
            index = BenchmarkSearch(part.value)
            for batch in batches:
                ids = batch["doc_id"].astype("Int64")
                for leaks in index.leaks(batch["text"]):
                    leaks.insert(0, "doc_id", ids.take(leaks.pop("place")).array)
                    yield leaks

        rows = texts.mapInPandas(search, "doc_id long, item_id long, edits long")
        found = rows if found is None else found.union(rows)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that repeat a benchmark text.

    Each row is judged by its own text where it is read, so nothing is shuffled and rows
    without doc_id are judged like any other. Null texts stay.
    """
    def repeats(part: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def leaked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = BenchmarkSearch(part.value)
            for texts in batches:
                found = np.zeros(len(texts), bool)
                for leaks in index.leaks(texts):
                    found[leaks["place"]] = True
                yield pd.Series(found)

        return leaked("text")

    for part in _benchmark_parts(benchmark):
        docs = docs.filter(~repeats(part))
    return docs


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus that repeats a benchmark text, with the text's item_id."""
    return benchmark_leaks(read_documents(spark, root), read_documents(spark, root, "benchmark"))
