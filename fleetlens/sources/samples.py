"""Monitoring samples: validity rules and the look-back selection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from fleetlens.functions.timefn import lookback_bounds, utc_instant
from fleetlens.schemas import FLEET_NAMESPACE, METRIC_NAMES, METRIC_UNITS

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
SAMPLE_COLUMNS = [f.name for f in SAMPLE_SCHEMA.fields]
SAMPLE_KEY = ["instance_id", "metric_name", "ts"]


def read_samples(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a long-format sample feed (Parquet or JSON lines) with the fixed schema."""
    reader = spark.read.schema(SAMPLE_SCHEMA)
    if fmt == "json":
        return reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported sample format {fmt!r}")


def fleet_metric() -> Column:
    """Namespace ``AWS/EC2`` and one of the seven (metric, unit) pairs, case-sensitive."""
    pairs = reduce(
        lambda a, b: a | b,
        [(F.col("metric_name") == m) & (F.col("unit") == u) for m, u in METRIC_UNITS],
    )
    return (F.col("namespace") == FLEET_NAMESPACE) & F.col("metric_name").isin(METRIC_NAMES) & pairs


def usable_value() -> Column:
    return F.col("value").isNotNull() & ~F.isnan(F.col("value"))


def valid_samples(samples: DataFrame) -> DataFrame:
    """Rows of the fleet metrics with a real value; no time window."""
    return samples.where(fleet_metric() & usable_value())


def in_lookback(now=None, start_hours: float = 120, end_hours: float = 0) -> Column:
    lo, hi = lookback_bounds(now, start_hours, end_hours)
    return (
        (F.col("received_at") <= F.lit(utc_instant(now)))
        & (F.col("ts") >= F.lit(lo))
        & (F.col("ts") < F.lit(hi))
    )


def latest_revision(samples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep the latest-received row per (instance_id, metric_name, ts).

    A single aggregation on the key; copies collapse and a revision received
    later replaces the earlier value. Ties on received_at pick the larger value
    so the result is deterministic.
    """
    keys = keys or SAMPLE_KEY
    latest = samples.groupBy(*keys).agg(
        F.max(F.struct("received_at", "value", "unit")).alias("r")
    )
    return latest.select(*keys, "r.value", "r.unit", "r.received_at")


def lookback_samples(samples: DataFrame, now=None, start_hours: float = 120,
                     end_hours: float = 0) -> DataFrame:
    """Valid samples of the look-back window, one current value per key."""
    window = valid_samples(samples).where(in_lookback(now, start_hours, end_hours))
    return latest_revision(window.select(*SAMPLE_COLUMNS)).select(
        "instance_id", "metric_name", "ts", "value", "unit", "received_at"
    )
