"""Lasting tables under one folder that a new session finds by name, without a database.

Every published part of a table lies in a folder of its own and is never changed. A small log of
JSON entries names the table, the part, its folder and its schema; the latest entry of a part
counts. So a part is replaced at once when its entry is written, after its data, and a run that
fails before leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from fleetlens.sources.tables import read_if_exists

ENTRY_SCHEMA = "table string, part string, folder string, schema string, published_at string"
LOG = "published"


def publish(df: DataFrame, store: str, table: str, part: str = "") -> None:
    """Store ``df`` as ``part`` of ``table``; what was published as that part before no longer counts."""
    spark, folder = df.sparkSession, f"{table}/{uuid.uuid4().hex}"
    df.write.parquet(f"{store}/{folder}")
    entry = (table, part, folder, df.schema.json(), dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds"))
    spark.createDataFrame([entry], ENTRY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/{LOG}")


def stored_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """Every stored table by name, made of the latest version of each of its parts.

    Columns that only some parts have are null in the others.

    The log holds one short row per published part; only those that count reach the driver.
    """
    log = read_if_exists(spark, f"{store}/{LOG}", ENTRY_SCHEMA)
    if log is None:
        return {}
    latest = log.groupBy("table", "part").agg(F.max(F.struct("published_at", "folder", "schema")).alias("e"))
    parts: dict[str, dict[str, list[str]]] = {}
    for row in latest.select("table", "e.folder", "e.schema").orderBy("e.published_at").collect():
        parts.setdefault(row["table"], {}).setdefault(row["schema"], []).append(f"{store}/{row['folder']}")
    return {table: reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*folders) for schema, folders in by_schema.items()])
        for table, by_schema in parts.items()}
