"""Near-duplicate documents by the Hamming distance of SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import components, link, read_documents, sorted_groups, stage
from fleetlens.llm.membership import split_by_id

SHINGLE_WORDS = 3
MAX_BITS = 3

#: Distinct fingerprints that are compared at once; larger groups are split into pairs of parts.
GROUP_ROWS = 2048


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if it is set in over half of its shingles' XXH64 hashes (seed 42)."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints as signed 64-bit integers; a text without words has 0."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def _block_keys(max_bits: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` share at least one.

    The 64 bits are cut into max_bits + 2 blocks. Differing bits spoil at most max_bits of
    them, so two whole blocks agree; a key is a pair of blocks with its position.
    """
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]
    return F.array(*(F.xxhash64(F.lit(i), x, y) for i, (x, y) in enumerate(combinations(blocks, 2))))


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) between the ids of distinct fingerprints (id, print) that connect all pairs within ``max_bits``.

    A key shared by many fingerprints is dealt out in pairs of bounded parts. Of each
    compared group only a spanning forest of its links leaves the task.
    """
    keyed = prints.select("id", "print", F.explode(_block_keys(max_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"),
                                     F.count("*").alias("n")).filter("n > 1").drop("n")
    part = F.pmod(F.xxhash64("print", F.lit(7)), "parts")
    dealt = keyed.join(sizes, "key").select("id", "print", "key", part.alias("part"),
                                            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    pairs = dealt.select("id", "print", F.xxhash64("key", F.least("part", "other"),
                                                   F.greatest("part", "other")).alias("pair"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, "pair"):
            ids, bits = group["id"], group["print"].view(np.uint64)
            root = np.arange(len(ids))
            for i in range(0, len(ids), 256):
                near = np.bitwise_count(bits[i:i + 256, None] ^ bits[None, i:]) <= max_bits
                a, b = np.nonzero(near)
                link(root, a + i, b + i)
            moved = np.flatnonzero(root != np.arange(len(ids)))
            if len(moved):
                yield pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    return (pairs.repartition("pair").sortWithinPartitions("pair")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Equal fingerprints are
    one node of the search, however many documents share them. Texts that are null or
    without words have fingerprint 0 and are linked like any other. A null doc_id is never
    a component's name; where no named document is in reach, ``component_id`` is null.
    """
    rows = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprints(F.col("text"), words)
                             .alias("fingerprint")), "fingerprints")
    prints = stage(rows.groupBy(F.col("fingerprint").alias("id")).agg(F.min("doc_id").alias("name")), "distinct_fingerprints")
    linked = components(linked_prints(prints.select("id", F.col("id").alias("print")), max_bits)).join(prints, "id")
    linked = stage(linked.select("id", "component", "name"), "linked_fingerprints")
    names = linked.groupBy("component").agg(F.min("name").alias("component_id"))
    named = prints.join(linked.select("id", "component").join(names, "component"), "id", "left").select(
        "id", F.coalesce("component_id", "name").alias("component_id"))
    return rows.join(named, F.col("fingerprint") == F.col("id"), "left").drop("id")


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: of each group of linked documents the one with the smallest id stays.

    Rows without doc_id all stay. Rows that repeat the id of a kept document stay with it.
    """
    spare = stage(near_duplicates(docs, words, max_bits).filter("doc_id != component_id").select(
        F.col("doc_id").alias("__id")).distinct(), "near_duplicates")
    single, doubtful = split_by_id(docs, spare)
    return single.union(doubtful.join(spare, F.col("doc_id") == F.col("__id"), "left_anti"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document of the corpus."""
    found = near_duplicates(read_documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
