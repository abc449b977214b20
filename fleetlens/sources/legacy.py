"""The archive of the old collector's all-text metrics files.

Each archived file is ``metrics/<statistic>/<yyyy/MM/dd>/<region>-[<start>]-[<end>].parquet``;
the run partitions come from that path. Files written before the credit
metrics existed lack those columns, so a folder read merges schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.functions.text import (
    archive_flag_text, archive_number_text, archive_timestamp_text, text_double, text_flag,
    text_timestamp,
)
from fleetlens.schemas import METRIC_COLUMNS, METRICS_COLUMNS, METRICS_ROW_COLUMNS

ARCHIVE_PATH = (
    r"metrics/([^/]+)/(\d{4}/\d{2}/\d{2})/([^/]+)-\[(\d{4}-\d{2}-\d{2})\]-\[(\d{4}-\d{2}-\d{2})\]\.parquet$"
)
TIME_COLUMNS = ["timestamp", "humanreadabletimestamp", "instancelaunchtime", "humanreadableinstancelaunchtime"]


def _column(df: DataFrame, name: str):
    """A column by case-insensitive name, or a typed null if the files never had it."""
    for existing in df.columns:
        if existing.lower() == name.lower():
            return F.col(f"`{existing}`")
    return F.lit(None).cast("string")


def import_archive(archive: DataFrame) -> DataFrame:
    """Typed metrics rows from archive rows carrying a ``source_file`` path."""
    path = F.col("source_file")
    parts = {
        "statistic": F.regexp_extract(path, ARCHIVE_PATH, 1),
        "run_date": F.try_to_date(F.regexp_extract(path, ARCHIVE_PATH, 2), "yyyy/MM/dd"),
        "region": F.regexp_extract(path, ARCHIVE_PATH, 3),
        "start_date": F.try_to_date(F.regexp_extract(path, ARCHIVE_PATH, 4), "yyyy-MM-dd"),
        "end_date": F.try_to_date(F.regexp_extract(path, ARCHIVE_PATH, 5), "yyyy-MM-dd"),
    }
    columns = {}
    for name in METRICS_ROW_COLUMNS:
        source = _column(archive, name)
        if name in TIME_COLUMNS:
            columns[name] = text_timestamp(source)
        elif name in METRIC_COLUMNS:
            columns[name] = text_double(source)
        elif name == "ebsbacked":
            columns[name] = text_flag(source)
        else:
            columns[name] = source
    columns.update(parts)
    return archive.select(*[columns[c].alias(c) for c in METRICS_COLUMNS])


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read archived files under ``path`` (bare dated folders) with their paths.

    Column sets differ between files, so schemas are merged; the path of each
    row's file (URL-decoded) becomes ``source_file``.
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("mergeSchema", True)
        .parquet(path)
    )
    return files.withColumn("source_file", F.url_decode(F.col("_metadata.file_path")))


def metrics_as_archive_text(metrics: DataFrame) -> DataFrame:
    """Metrics rows with every column as the archive's text (lower-case names).

    Timestamps read ``yyyy-MM-dd HH:mm:ss+00:00``, the EBS flag ``True`` or
    ``false`` and a missing metric ``nan``; :func:`import_archive` casts them back.
    """
    out = []
    for name in METRICS_ROW_COLUMNS:
        col = F.col(name)
        if name in TIME_COLUMNS:
            col = archive_timestamp_text(col)
        elif name in METRIC_COLUMNS:
            col = archive_number_text(col)
        elif name == "ebsbacked":
            col = archive_flag_text(col)
        out.append(col.alias(name))
    return metrics.select(*out)
