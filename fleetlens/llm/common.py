"""Steps that several corpus operators share: staging, merging of fixed-size arrays, linking of pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import run_dir


#: Partitions of a table that one task folds into arrays, and arrays that one task merges.
TASK_PARTITIONS = 16
MERGED_AT_ONCE = 64


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Hand so many rows at once to Python while an action runs, to leave memory for what workers remember."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps neither repeat nor lose its work."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def merge_arrays(df: DataFrame, build: Callable[[Iterator[pd.DataFrame]], list[np.ndarray]],
                 merge: Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]],
                 pieces: int = 32) -> list[np.ndarray]:
    """Fold all rows into a few flat arrays of fixed size and return them.

    ``build`` makes the arrays of one task, ``merge`` joins two sets of them element by
    element. A task reads up to TASK_PARTITIONS of the partitions of ``df``, a table that is
    read without a shuffle, so tasks stay small however large it is. Slices of the arrays
    merge in parallel, at most MERGED_AT_ONCE at a time and in as many rounds as that takes;
    only the final arrays reach the driver.
    """
    def partial(batches):
        arrays = build(batches)
        cuts = [np.array_split(a, pieces) for a in arrays]
        for i in range(pieces):
            yield pd.DataFrame({"piece": [i], "task": [TaskContext.get().partitionId()], "data": [[c[i].tobytes() for c in cuts]],
                                "kinds": [[a.dtype.str for a in arrays]]})

    def fold(group: pd.DataFrame) -> pd.DataFrame:
        rows = ([np.frombuffer(b, k) for b, k in zip(data, kinds)]
                for data, kinds in zip(group["data"], group["kinds"]))
        total = next(rows)
        for row in rows:
            total = merge(total, row)
        return pd.DataFrame({"piece": group["piece"].iloc[:1].to_numpy(), "task": group["task"].iloc[:1].to_numpy(),
                             "data": [[a.tobytes() for a in total]], "kinds": [[a.dtype.str for a in total]]})

    schema = "piece int, task int, data array<binary>, kinds array<string>"
    tasks = max(1, df.sparkSession.sparkContext.defaultParallelism, -(-df.rdd.getNumPartitions() // TASK_PARTITIONS))
    merged = df.coalesce(tasks).mapInPandas(partial, schema)
    while tasks > 1:
        tasks = -(-tasks // MERGED_AT_ONCE)
        merged = merged.withColumn("task", F.floor(F.col("task") / MERGED_AT_ONCE).cast("int"))
        merged = merged.groupBy("piece", "task").applyInPandas(fold, schema)
    rows = sorted(merged.collect())
    if not rows:
        return build(iter(()))
    return [np.concatenate([np.frombuffer(r["data"][i], r["kinds"][i]) for r in rows])
            for i in range(len(rows[0]["data"]))]


def sorted_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Yield the columns of each run of equal keys, joined where a run spans batches sorted by ``key``."""
    held: list[dict[str, np.ndarray]] = []
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch.columns}
        keys = columns[key]
        if not len(keys):
            continue
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(keys)]):
            if held and held[0][key][0] != keys[a]:
                yield joined_rows(held)
                held = []
            held.append({name: values[a:b] for name, values in columns.items()})
    if held:
        yield joined_rows(held)


def joined_rows(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """One table of columns from several."""
    return parts[0] if len(parts) == 1 else {n: np.concatenate([p[n] for p in parts]) for n in parts[0]}


def link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair (a[i], b[i]) in ``root``, which names each item's lowest linked item."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for every id in ``edges`` (a, b), with the smallest id of its component.

    Each round points every id's neighbours at the lowest one, first the higher, then the
    lower neighbours, until each component is a star around its smallest id. The work of a
    round is a map-side combined minimum and a join; nothing gathers one id's neighbours.
    """
    def stars(links: DataFrame, higher: bool) -> DataFrame:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        side = both.filter("b > a" if higher else "b < a").join(lowest, "a").select(F.col("b").alias("a"),
                                                                                    F.col("low").alias("b"))
        return (side if higher else side.union(lowest)).filter("a != b").distinct()

    def mark(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links = links.checkpoint()
    before = mark(links)
    while before[0]:
        links = stars(stars(links, True), False).checkpoint()
        after = mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
