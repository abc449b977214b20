"""What each quality filter removes, alone and after others, in every order of applying them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_documents, stage

#: A: few words, B: repetitive words, C: many capitals, D: markup characters, E: copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
MARKUP = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))

SUBSETS = np.arange(1 << len(FILTERS))

#: For each set of failed filters, a word whose bit s is set if the document survives the filters in subset s.
SURVIVAL_WORDS = np.array([int((1 << SUBSETS[(SUBSETS & failed) == 0]).sum()) for failed in SUBSETS], np.uint32)

#: Parts whose counts a task holds at once.
HELD_PARTS = 10_000


def text_failures(text: bytes | None) -> int:
    """Bits 0 to 3: whether a text fails the filters A to D. A null text counts as an empty one."""
    text = text or b""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    points = len(text.translate(None, CONTINUATION))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * points) << 2
            | any(c in text for c in MARKUP) << 3)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, by carry-save addition.

    Three words add up to a sum word and a carry word of twice the weight, for all bit
    positions at once, until at most two words of each weight are left.
    """
    counts, weight, bits = np.zeros(32, np.int64), 1, np.arange(32, dtype=np.uint32)
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            a, b, c = words[:len(words) // 3 * 3].reshape(3, -1)
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[len(a) * 3:]])
        counts += weight * (words[:, None] >> bits & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per part and subset of filters, the surviving documents of a task: all, good and toxic ones."""
    def rows(held: dict[str, np.ndarray]) -> pd.DataFrame:
        counts = np.concatenate([*held.values(), np.zeros((3, 0), np.int64)], axis=1)
        return pd.DataFrame({"part": np.repeat(np.array(list(held), object), len(SUBSETS)),
                             "subset": np.tile(SUBSETS, len(held)), "docs": counts[0], "good": counts[1],
                             "toxic": counts[2]})

    held: dict[str, np.ndarray] = {}
    for batch in batches:
        for part, group in batch.groupby("part"):
            words = SURVIVAL_WORDS[group["failed"].to_numpy()]
            chosen = (words, words[group["good"].to_numpy(bool)], words[group["toxic"].to_numpy(bool)])
            held[part] = held.get(part, 0) + np.array([positional_popcount(w) for w in chosen])
        if len(held) > HELD_PARTS:
            yield rows(held)
            held = {}
    if held:
        yield rows(held)


def _effects(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its survivors of each of the 32 subsets."""
    docs, good, toxic = counts.sort_values("subset")[["docs", "good", "toxic"]].to_numpy().T
    every, size = len(SUBSETS) - 1, len(FILTERS)
    bits = [1 << i for i in range(size)]
    failing = [docs[0] - docs[bit] for bit in bits]
    alone = [docs[every - bit] - docs[every] for bit in bits]
    shapley = [sum(factorial(n := int(s).bit_count()) * factorial(size - 1 - n) * (docs[s] - docs[s | bit])
                   for s in SUBSETS if not s & bit) for bit in bits]
    rows = []
    for order in permutations(range(size)):
        before, name = 0, "".join(FILTERS[i] for i in order)
        for step, i in enumerate(order, 1):
            after = before | bits[i]
            removed = docs[before] - docs[after]
            rows.append((name, step, docs[after], removed, failing[i] - removed, alone[i], good[before] - good[after],
                         toxic[before] - toxic[after], shapley[i]))
            before = after
    made = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])
    made.insert(0, "part", counts["part"].iloc[0])
    return made


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) of every row of ``docs`` (doc_id, text, lang); bit i of ``failed`` stands for filter i.

    Filter E fails a document whose text a smaller doc_id has too. Rows that share a doc_id and
    a text do not fail for each other; a row without doc_id never fails E. ``part`` is the
    language, or an empty string where it is null.
    """
    @F.pandas_udf("failed int, digest binary")
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"failed": [text_failures(t) for t in texts],
                             "digest": [xxhash.xxh3_128_digest(t or b"") for t in texts]})

    rows = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       judged(F.col("text").cast("binary")).alias("r"))
    rows = stage(rows.select("doc_id", "part", "r.failed", "r.digest"), "failed_filters")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copied, 16).otherwise(0)).alias("failed"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part (language), order of the five filters and step, what the filter of that step does.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic (0 or 1). Columns:
    kept and removed documents; redundant ones, which fail the filter but went earlier; those
    that fail this filter alone; good and toxic documents among the removed; and what the filter
    removes summed over all orders. A document counts as good or toxic if any of its labels says
    so. An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed_filters(docs).join(marks, "doc_id", "left").select(
        "part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    counts = rows.mapInPandas(_survivors, "part string, subset int, docs long, good long, toxic long")
    totals = counts.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic")))
    return totals.groupBy("part").applyInPandas(
        _effects, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                  "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """What the five quality filters remove from the corpus, by language and order."""
    return filter_interactions(read_documents(spark, root), read_documents(spark, root, "labels"))
