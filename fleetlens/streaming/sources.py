"""Streaming sources with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from fleetlens.sources.samples import SAMPLE_SCHEMA

DOC_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


__all__ = ["SAMPLE_SCHEMA", "DOC_SCHEMA", "file_glob", "read_stream"]


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single table file can feed a stream.

    A file stream source watches a folder or a glob; a plain file path is not
    accepted, while a one-character class around the last character matches
    the same file.
    """
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """A file stream whose micro-batches are bounded, by a number of files if given, else by bytes."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source)
