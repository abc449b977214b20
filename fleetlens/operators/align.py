"""Alignment of an instance's metric series into wide rows.

Each datapoint sets one bit for its metric. A wide row's mask is the OR of
its datapoints' bits and an instance's full mask the OR over all its rows;
inner alignment keeps the rows whose mask equals the full mask, i.e. the
periods where every metric the instance reports is present.

After the rollup an instance has at most (metrics x periods in the window)
datapoints, so partitioning by instance is skew-free here, however many raw
samples the instance sent. The datapoints are hash-partitioned by instance
once; the pivot, the per-instance window and a following join or aggregate on
the instance id all reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetlens.schemas import METRIC_COLUMNS, METRIC_NAMES


def _metric_bit(metric_name):
    expr = F.lit(0)
    for k, name in enumerate(METRIC_NAMES):
        expr = F.when(metric_name == name, F.lit(1 << k)).otherwise(expr)
    return expr


def align_metrics(datapoints: DataFrame, how: str = "inner") -> DataFrame:
    """Wide rows (instanceid, timestamp, one column per metric).

    ``how='inner'`` keeps only periods with every metric of the instance;
    ``how='outer'`` keeps every period with any metric, gaps as nulls.
    """
    if how not in ("inner", "outer"):
        raise ValueError("how must be 'inner' or 'outer'")
    by_instance = datapoints.repartition("instance_id")
    wide = by_instance.groupBy("instance_id", "period_start").agg(
        *[
            F.max(F.when(F.col("metric_name") == name, F.col("value"))).alias(col)
            for name, col in zip(METRIC_NAMES, METRIC_COLUMNS)
        ],
        F.bit_or(_metric_bit(F.col("metric_name"))).alias("mask"),
    )
    if how == "inner":
        full = F.bit_or("mask").over(Window.partitionBy("instance_id"))
        wide = wide.withColumn("full_mask", full).where(F.col("mask") == F.col("full_mask"))
    return wide.select(
        F.col("instance_id").alias("instanceid"),
        F.col("period_start").alias("timestamp"),
        *METRIC_COLUMNS,
    )
