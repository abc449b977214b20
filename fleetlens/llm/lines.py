"""Removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import merge_arrays, read_documents, stage
from fleetlens.llm.membership import FILTER_BITS, has, probes_of, put, split_by_id

SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes | None) -> list[bytes]:
    """The key of each line of a text: ASCII white space stripped at both ends, A-Z lower-cased."""
    return [line.strip(SPACE).lower() for line in (text or b"").split(b"\n")]


def _seen_filters(batches: Iterator[pd.DataFrame]) -> list[np.ndarray]:
    """Two Bloom filters of one task's lines: those in a document, and those in a second one."""
    once, twice = (np.zeros(FILTER_BITS // 8, np.uint8) for _ in range(2))
    for batch in batches:
        hashes = [xxhash.xxh3_64_intdigest(key) for text in batch["text"] for key in set(line_keys(text)) if key]
        keys, times = np.unique(np.array(hashes, np.uint64), return_counts=True)
        probes = probes_of(keys)
        put(twice, probes[:, (times > 1) | has(once, probes)])
        put(once, probes)
    return [once, twice]


def _merge_filters(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
    """A line that each side saw once has been seen twice."""
    return [a[0] | b[0], a[1] | b[1] | (a[0] & b[0])]


def drop_common_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Take the lines that at least ``min_docs`` (2 or more) documents share out of ``docs.text``.

    Two Bloom filters over all lines tell which were seen in a second document. Only these
    suspects are shuffled, as 128-bit digests, and counted exactly; then every document
    loses its lines with a confirmed key, or all but the first occurrence (by ``doc_id``,
    then line) with ``keep_first``.

    All columns stay, with ``text`` replaced; ``n_lines`` (before dropping) and ``n_dropped``
    are added, or replaced where they exist. A null text counts as one empty line and stays
    null. Empty lines are never dropped. Each row is a document of its own; rows that repeat
    a ``doc_id`` share their verdict. A row without ``doc_id`` counts, but keeps its lines.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    suspected = docs.sparkSession.sparkContext.broadcast(
        merge_arrays(texts.select("text"), _seen_filters, _merge_filters)[1])

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        twice = suspected.value
        for batch in batches:
            keys = [(doc, key) for doc, text in zip(batch["doc_id"], batch["text"])
                    for key in set(line_keys(text)) if key]
            hashes = np.array([xxhash.xxh3_64_intdigest(key) for _, key in keys], np.uint64)
            hits = np.flatnonzero(has(twice, probes_of(hashes))).tolist()
            yield pd.DataFrame({"doc_id": pd.array([keys[i][0] for i in hits], "Int64"),
                                "line": [xxhash.xxh3_128_digest(keys[i][1]) for i in hits]})

    texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    found = stage(texts.mapInPandas(suspects, "doc_id long, line binary"), "line_suspects")
    common = found.groupBy("line").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"))
    common = stage(common.filter(F.col("docs") >= min_docs).select("line", "first"), "common_lines")
    spare = (F.col("doc_id") == F.col("first")) if keep_first else F.lit(False)
    marks = (found.join(common, "line").groupBy(F.col("doc_id").alias("__id"))
             .agg(F.collect_set(F.when(~spare, F.col("line"))).alias("__drop"),
                  F.collect_set(F.when(spare, F.col("line"))).alias("__spare")))
    marks = stage(marks, "document_lines")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(text: pd.Series, drop: pd.Series, spared: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, gone, once in zip(text, drop, spared):
            lines = (whole or b"").split(b"\n")
            kept = lines
            if gone is not None and len(gone) + len(once):
                gone, once, kept = set(gone), set(once), []
                for line, key in zip(lines, line_keys(whole)):
                    digest = xxhash.xxh3_128_digest(key)
                    if digest not in gone:
                        kept.append(line)
                    if digest in once:
                        gone.add(digest)
            rows.append((None if whole is None else b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    # Only documents that may hold such a line are shuffled, to meet their list.
    whole, touched = split_by_id(docs, marks.select("__id"))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    whole = whole.withColumns({"n_lines": F.coalesce(breaks, F.lit(0)).cast("long") + 1, "n_dropped": F.lit(0).cast("long")})
    # The lists grow with the corpus, so they are merged at every size, never broadcast.
    joined = touched.join(marks.hint("merge"), F.col("doc_id") == F.col("__id"), "left")
    cut_rows = joined.withColumn("__cut", cut(F.col("text").cast("binary"), "__drop", "__spare"))
    return whole.unionByName(cut_rows.withColumns({c: F.col(f"__cut.{c}") for c in ("text", "n_lines", "n_dropped")}).drop(
        "__id", "__drop", "__spare", "__cut"))


def common_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: its lines, those shared by at least ten documents, and a digest of the rest."""
    kept = drop_common_lines(read_documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
