"""Access to the input tables of a data folder.

Each raw input is stored as ``<root>/<name>.parquet``. Parquet keeps the
schemas, so reads need no inference and filters and projections reach the
scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

INVENTORY = "inventory_snapshots"
SAMPLES = "metric_samples"
PRICE_LINES = "price_lines"
BENCH_DOCS = "bench_docs"
LIMIT_CHECKS = "limit_checks"
LEGACY_METRICS = "legacy_metrics"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; any other fault is raised."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
