"""Dataset sinks: partitioned Parquet and CSV variants.

Partitioned writes use dynamic partition overwrite, so a rerun replaces only
the partitions it writes and leaves the others in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.schemas import METRICS_PARTITIONS, METRICS_SCHEMA

# Field separator and quote that never occur in rendered lines, so the CSV
# writer emits the pre-rendered line as it is.
_RAW_SEP = "\u0001"
_RAW_QUOTE = ""


def write_metrics(metrics: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the metrics table partitioned by run (statistic, run_date, region, dates).

    Rows are rebalanced on the partition columns first: adaptive execution
    then writes few, evenly sized files per run partition and splits a large
    region over several tasks instead of one.
    """
    (
        metrics.hint("rebalance", *METRICS_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*METRICS_PARTITIONS)
        .parquet(path)
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics folder with the fixed schema (partition columns typed)."""
    return spark.read.schema(METRICS_SCHEMA).parquet(path)


def quoted_field(value) -> F.Column:
    """A CSV field: null as nothing, otherwise double-quoted with quotes doubled."""
    text = value.cast("string")
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def quoted_line(columns: list[str]) -> F.Column:
    return F.concat_ws(",", *[quoted_field(F.col(f"`{c}`")) for c in columns])


def header_line(columns: list[str]) -> str:
    return ",".join('"' + c.replace('"', '""') + '"' for c in columns)


def write_quoted_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     mode: str = "overwrite") -> None:
    """CSV with a header, every non-null field quoted, nulls written as nothing.

    Spark's ``quoteAll`` would also quote nulls, which makes them unreadable as
    nulls; each line is therefore rendered with built-in string functions and
    written by the CSV writer as a single pre-quoted column whose name is the
    header line.
    """
    partition_by = partition_by or []
    columns = [c for c in df.columns if c not in partition_by]
    header = header_line(columns)
    lines = df.select(quoted_line(columns).alias(header), *partition_by)
    writer = (
        lines.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("header", True)
        .option("sep", _RAW_SEP)
        .option("quote", _RAW_QUOTE)
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema=None, multi_line: bool = False) -> DataFrame:
    """Read a quoted CSV back: ``""`` is an empty string, an empty field is null.

    With ``multi_line`` fields may hold line breaks; each file is then read by one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("multiLine", multi_line)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
