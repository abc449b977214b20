"""Bloom filters of fixed size, to tell cheaply what a set cannot hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import merge_arrays

#: Bits of each filter. Beyond about one key in two bits the filters let more keys
#: through that the set lacks; those cost a wider shuffle, never a wrong result.
FILTER_BITS = 1 << 27
PROBES = 4


def probes_of(keys: np.ndarray) -> np.ndarray:
    """The filter bits of each 64-bit hash, one row per probe."""
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return ((keys + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % np.uint64(FILTER_BITS)).astype(np.int64)


def has(bits: np.ndarray, probes: np.ndarray) -> np.ndarray:
    return (bits[probes >> 3] >> (probes & 7).astype(np.uint8) & 1).all(axis=0)


def put(bits: np.ndarray, probes: np.ndarray) -> None:
    np.bitwise_or.at(bits, probes.ravel() >> 3, np.uint8(1) << (probes.ravel() & 7).astype(np.uint8))


def _filter_of(batches: Iterator[pd.DataFrame]) -> list[np.ndarray]:
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for batch in batches:
        put(bits, probes_of(batch["hash"].to_numpy().view(np.uint64)))
    return [bits]


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: those whose doc_id is surely not in ``ids`` (one column), and the others.

    So a join with a table about few documents need not shuffle the texts of all. Rows without
    doc_id are in the first part.
    """
    hashes = ids.select(F.xxhash64(F.col(ids.columns[0]).cast("long")).alias("hash"))
    held = docs.sparkSession.sparkContext.broadcast(merge_arrays(hashes, _filter_of, lambda a, b: [a[0] | b[0]])[0])

    @F.pandas_udf("boolean")
    def known(hashes: pd.Series) -> pd.Series:
        return pd.Series(has(held.value, probes_of(hashes.to_numpy().view(np.uint64))))

    inside = F.col("doc_id").isNotNull() & known(F.xxhash64(F.col("doc_id").cast("long")))
    return docs.filter(~inside), docs.filter(inside)
