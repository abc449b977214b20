"""Token files: Parquet tables of documents' token ids in document order."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import read_documents, small_batches, stage
from fleetlens.llm.tokens import token_ids
from fleetlens.session import run_dir

END_ID = 2

#: Row groups small enough to read a few documents, pages small enough for the page index to
#: skip most of a row group. Ids and counts are delta-coded where a dictionary would not pay.
FILE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, end_id: int = END_ID, vocabulary: str | None = None) -> None:
    """Write the token ids of every document of ``docs`` (doc_id, text) to ``path`` in ascending doc_id order.

    Files are numbered in order and sorted inside: ``doc_id``, ``before`` (ids in front of
    the document in its file), ``n_tokens`` and ``ids`` (a list of int, with ``end_id`` at
    the end; null text: only that). Rows that repeat a doc_id are ordered by a hash of their
    text; a null doc_id comes first.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(files, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    coded = ordered.select("doc_id", token_ids(spark, "text", end_id, vocabulary).alias("ids"))

    def as_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ids = batch["ids"].to_pylist()
            ends = np.cumsum([0] + [len(i) // 4 for i in ids])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ends[:-1] + before), pa.array(np.diff(ends)),
                                              lists], ["doc_id", "before", "n_tokens", "ids"])
            before += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = coded.mapInArrow(as_lists, f"doc_id {kind}, before long, n_tokens long, ids array<int>")
    with small_batches(spark):
        rows.write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Token files as (doc_id, start, n_tokens, ids), where start counts the ids of all documents before each one.

    ``start`` comes from the small columns alone: a reader that leaves ``ids`` out does not
    touch their pages. What is broadcast for it is one number per file.
    """
    rows = spark.read.parquet(path).withColumn(
        "file", F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int"))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "file").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's place and a checksum of its ids."""
    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(i, "<u4").tobytes()) for i in ids], dtype="int64")

    path = run_dir(spark, "token_files")
    write_token_files(read_documents(spark, root), path)
    read = read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))
    with small_batches(spark):
        return stage(read, "token_places")
