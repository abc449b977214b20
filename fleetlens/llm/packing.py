"""Best-fit packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import read_documents, small_batches, stage
from fleetlens.llm.tokens import token_ids

SEQUENCE_TOKENS = 2048
END_ID = 0


def pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
           vocabulary: str | None = None) -> DataFrame:
    """Token pieces of every document: doc_id, piece (from 0), start, length and ids (little-endian 32-bit).

    A document is its text's ids (null text: none) and ``end_id``; only those longer than
    ``capacity`` are cut.
    """
    cut = docs.select("doc_id", token_ids(docs.sparkSession, "text", end_id, vocabulary, capacity).alias("cut"))
    # No document is without pieces. The outer form spares Spark's check for that, which would encode all texts again.
    return cut.select("doc_id", F.posexplode_outer("cut").alias("piece", "ids")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def best_fit_runs(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of each length, longest first, each into the smallest gap that holds it.

    Pieces of one length are interchangeable, and so are sequences with equal gaps, so the
    sweep moves over runs of them: pieces ``rank`` to ``rank + n - 1`` of a length go to
    sequences ``sequence`` to ``sequence + n - 1`` at ``offset``. Where more pieces want a
    gap than there are sequences with it, the lower ranks get it and the others go on to
    the next larger gap. The number of runs depends on the capacity, not on the data.
    """
    gaps: list[int] = []
    runs_with: dict[int, list[tuple[int, int]]] = defaultdict(list)
    made, opened = [], 0

    def keep(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not runs_with[gap]:
                insort(gaps, gap)
            heapq.heappush(runs_with[gap], (first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                # As many new sequences as this length can fill, layer by layer, or one for the rest.
                first, n, gap = opened, max(1, left // (capacity // length)), capacity
                opened += n
            else:
                gap = gaps[at]
                first, n = heapq.heappop(runs_with[gap])
                if not runs_with[gap]:
                    gaps.pop(at)
            taken = min(n, left)
            made.append((length, rank, taken, first, capacity - gap))
            keep(gap, first + taken, n - taken)
            keep(gap - length, first, taken)
            rank, left = rank + taken, left - taken
    return pd.DataFrame(sorted(made), columns=["length", "rank", "n", "sequence", "offset"])


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``items`` (any columns, with ``length`` from 1 to ``capacity``).

    Items are ranked within their length in parallel shares, so one common length does not
    meet in one task. Pieces and gaps are then matched by the runs of ``best_fit_runs``,
    which needs only the number of items of each length. Within a sequence the offsets
    leave no gap. ``items`` is read several times and should be a stored table.
    """
    spark = items.sparkSession
    shared = items.withColumn("__share", F.pmod(F.xxhash64(*items.columns), F.lit(
        int(spark.conf.get("spark.sql.shuffle.partitions")))))
    counts = shared.groupBy("length", "__share").count()
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if not totals:
        return items.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    runs = best_fit_runs(totals, capacity)
    before = Window.partitionBy("length").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("length").alias("__length"), F.col("__share").alias("__of"),
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    order = Window.partitionBy("length", "__share").orderBy(*items.columns)
    ranked = shared.withColumn("__rank", F.row_number().over(order) - 1).join(
        starts, (F.col("length") == F.col("__length")) & (F.col("__share") == F.col("__of")))

    step = int(runs["n"].sum()) + 1
    first = spark.sparkContext.broadcast((runs["length"].to_numpy() * step + runs["rank"].to_numpy(),
                                          runs["rank"].to_numpy(), runs["sequence"].to_numpy(),
                                          runs["offset"].to_numpy()))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, ranks, sequences, offsets = first.value
        at = np.searchsorted(keys, length.to_numpy() * step + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    placed = ranked.withColumn("__place", place("length", F.col("__rank") + F.col("__start")))
    return placed.select(*items.columns, "__place.sequence_id", "__place.offset")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) and return where each piece lies, with a checksum of its ids.

    A null doc_id is kept as it is; rows that repeat a doc_id are packed one by one.
    """
    cut = pieces(docs, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    with small_batches(docs.sparkSession):
        stored = stage(cut, "token_pieces")
    return pack(stored, capacity)


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Place of every token piece of the corpus in training sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, root))
