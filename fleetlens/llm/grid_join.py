"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import components, link, merge_arrays, read_documents, sorted_groups, stage

LEAST_COSINE = 0.95

#: Principal dimensions that order the grid cells, and those whose ranges tell intervals apart.
GRID_DIMENSIONS = 3
BOX_DIMENSIONS = 12

#: Vectors in one interval of the sequence, and intervals that make one of the next level.
BLOCK_ROWS = 4096
FAN_OUT = 8


def _unit(vectors: list) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int, axes: int) -> np.ndarray:
    """The directions along which all unit vectors spread most, one per column."""
    def moments(batches: Iterator[pd.DataFrame]) -> list[np.ndarray]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for i in range(0, len(batch), 4096):
                x = np.column_stack([_unit(list(batch["embedding"].iloc[i:i + 4096])), np.ones(len(batch[i:i + 4096]))])
                total += x.T @ x
        return [total.ravel()]

    total = merge_arrays(vectors.select("embedding"), moments, lambda a, b: [a[0] + b[0]])[0].reshape(size + 1, -1)
    n = max(1.0, total[-1, -1])
    spread = total[:-1, :-1] / n - np.outer(total[-1, :-1], total[-1, :-1]) / n**2
    return np.linalg.eigh(spread)[1][:, ::-1][:, :axes]


def grid_sequence(vectors: DataFrame, size: int, reach: float) -> DataFrame:
    """Vectors in epsilon grid order, cut into blocks: vec_id, embedding, block and box (leading coordinates)."""
    spark = vectors.sparkSession
    axes = spark.sparkContext.broadcast(principal_axes(vectors, size, min(size, BOX_DIMENSIONS)))

    @F.pandas_udf("array<double>")
    def leading(embeddings: pd.Series) -> pd.Series:
        return pd.Series(list(_unit(list(embeddings)) @ axes.value)) if len(embeddings) else pd.Series([], dtype=object)

    cells = [F.floor(F.get("box", F.lit(i)) / reach) for i in range(min(size, GRID_DIMENSIONS))]
    order = [*cells, F.get("box", F.lit(0)), "vec_id"]
    placed = vectors.withColumn("box", leading("embedding"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    rows = stage(placed.withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "grid")
    # The identifier counts up from the task's number shifted left by 33 bits.
    at = F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = rows.groupBy("task").agg(F.count("*").alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return rows.join(firsts, "task").select(
        "vec_id", "embedding", "box", F.floor((F.col("first") + at) / BLOCK_ROWS).alias("block"))


def near_intervals(sequence: DataFrame, dimensions: int, reach: float) -> DataFrame:
    """Pairs of blocks (a <= b) that may hold vectors within ``reach`` of each other.

    The sequence is halved into ever finer intervals. A pair of intervals is followed only
    if their ranges on the leading dimensions are close enough, so most distant blocks are
    never paired.
    """
    def ranges(df: DataFrame, low: str, high: str) -> list:
        return [*(F.min(F.get(low, F.lit(i))).alias(f"low{i}") for i in range(dimensions)),
                *(F.max(F.get(high, F.lit(i))).alias(f"high{i}") for i in range(dimensions))]

    def packed(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, F.array(*(f"low{i}" for i in range(dimensions))).alias("low"),
                         F.array(*(f"high{i}" for i in range(dimensions))).alias("high"))

    levels = [stage(packed(sequence.groupBy("block").agg(*ranges(sequence, "box", "box")), "block"), "intervals")]
    last = levels[0].agg(F.max("block")).first()[0] or 0
    while last:
        last //= FAN_OUT
        up = levels[-1].withColumn("block", F.floor(F.col("block") / FAN_OUT))
        levels.append(packed(up.groupBy("block").agg(*ranges(up, "low", "high")), "block"))
    pairs = levels[-1].select(F.col("block").alias("a"), F.col("block").alias("b"))
    for level in reversed(levels[:-1]):
        def side(name: str) -> DataFrame:
            return level.select(F.floor(F.col("block") / FAN_OUT).alias(f"up_{name}"), F.col("block").alias(f"in_{name}"),
                                F.col("low").alias(f"low_{name}"), F.col("high").alias(f"high_{name}"))

        gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y),
                          F.zip_with("low_b", "high_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
        apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
        pairs = (pairs.join(side("a"), F.col("a") == F.col("up_a")).join(side("b"), F.col("b") == F.col("up_b"))
                 .filter((F.col("in_a") <= F.col("in_b")) & (apart <= reach * reach * (1 + 1e-9)))
                 .select(F.col("in_a").alias("a"), F.col("in_b").alias("b")))
    return pairs


def near_pairs(x: np.ndarray, y: np.ndarray, lead_x: np.ndarray, lead_y: np.ndarray,
               least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of the unit vectors ``x`` and ``y`` with at least this cosine.

    Only pairs that are near by their leading coordinates are compared in full.
    """
    def halves(lead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -(lead**2).sum(axis=1, keepdims=True) / 2, np.ones((len(lead), 1))

    (norm_x, one_x), (norm_y, one_y) = halves(lead_x), halves(lead_y)
    # The product is minus half the squared distance; single precision is off by far less than the margin.
    near = np.hstack([lead_x, norm_x, one_x]).astype(np.float32) @ np.hstack([lead_y, one_y, norm_y]).astype(np.float32).T
    a, b = np.divmod(np.flatnonzero(near >= least_cosine - 1 - 1e-4), len(y))
    if len(a) * 8 > near.size:
        return np.nonzero(x @ y.T >= least_cosine)
    linked = np.einsum("ij,ij->i", x[a], y[b]) >= least_cosine
    return a[linked], b[linked]


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links of all ``vectors`` (vec_id, embedding) by cosine: vec_id, n_links, component_id, kept.

    Vectors are linked when their cosine in double precision is at least ``least_cosine``.
    On the unit sphere that is a distance, the width of the grid's cells. The sequence in
    grid order is cut into blocks of equal size, and each pair of blocks that may hold links
    is compared as a whole; a task returns counts and a spanning forest, never all pairs.

    ``n_links`` counts other linked vectors, ``component_id`` is the smallest vec_id within
    reach over links. Vectors that are null, zero or hold null or non-finite components link
    with nothing. Shorter vectors are compared as if filled up with zeros.
    """
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>")
                         .alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = ids.filter(F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0))
    size = sound.agg(F.max(F.size("embedding"))).first()[0]
    if size is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    filled = sound.withColumn("embedding", F.concat("embedding", F.array_repeat(
        F.lit(0.0), F.lit(size) - F.size("embedding"))))
    reach = float(np.sqrt(2 - 2 * least_cosine))
    sequence = grid_sequence(filled, size, reach)
    pairs = stage(near_intervals(sequence, min(size, BOX_DIMENSIONS), reach), "block_pairs")
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    members = sequence.join(sides, "block").select(
        F.xxhash64("a", "b").alias("pair"), (F.col("a") != F.col("b")).alias("crossed"),
        (F.col("block") == F.col("a")).alias("first"), "vec_id", "embedding", "box")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, "pair"):
            names, x, lead = group["vec_id"], _unit(list(group["embedding"])), np.stack(list(group["box"]))
            order = np.argsort(names, kind="stable")
            names, x, lead, first = names[order], x[order], lead[order], group["first"].astype(bool)[order]
            left = np.flatnonzero(first)
            right = np.flatnonzero(~first) if group["crossed"][0] else left
            others = x[right]
            root, links = np.arange(len(names)), np.zeros(len(names), np.int64)
            for i in range(0, len(left), 256):
                some = left[i:i + 256]
                a, b = near_pairs(x[some], others, lead[some], lead[right], least_cosine)
                a, b = some[a], right[b]
                other = a != b
                links += np.bincount(a[other], minlength=len(names))
                if group["crossed"][0]:
                    links += np.bincount(b, minlength=len(names))
                link(root, a, b)
            linked = np.flatnonzero(links)
            if len(linked):
                yield pd.DataFrame({"vec_id": names[linked], "n": links[linked], "root": names[root[linked]]})

    found = stage(members.repartition("pair").sortWithinPartitions("pair")
                  .mapInPandas(compare, "vec_id long, n long, root long"), "vector_links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (ids.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_vector_report(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(read_documents(spark, root, "embeddings"))
