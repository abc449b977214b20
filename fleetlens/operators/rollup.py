"""Period rollup: samples to one statistic per instance, metric and period.

Periods are epoch-aligned in UTC. The period statistic is a plain grouped
aggregate, so Spark combines partial results map-side before its shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.functions.timefn import period_start
from fleetlens.schemas import STATISTICS
from fleetlens.sources.samples import in_lookback, valid_samples


def statistic_of(statistic: str, value: Column) -> Column:
    if statistic == "Maximum":
        return F.max(value)
    if statistic == "Minimum":
        return F.min(value)
    if statistic == "Average":
        return F.avg(value)
    if statistic == "Sum":
        return F.sum(value)
    if statistic == "SampleCount":
        return F.count(value)
    raise ValueError(f"statistic must be one of {STATISTICS}, got {statistic!r}")


def check_period(minutes: int) -> int:
    if int(minutes) not in (1, 5, 10, 30, 60):
        raise ValueError(f"period must be 1, 5, 10, 30 or 60 minutes, got {minutes}")
    return int(minutes)


def period_rollup(samples: DataFrame, period_minutes: int = 30,
                  statistic: str = "Maximum") -> DataFrame:
    """Roll already de-duplicated samples (one value per key) into periods."""
    minutes = check_period(period_minutes)
    with_period = samples.withColumn("period_start", period_start(F.col("ts"), minutes))
    return with_period.groupBy("instance_id", "metric_name", "period_start").agg(
        statistic_of(statistic, F.col("value")).cast("double").alias("value")
    )


def lookback_rollups(samples: DataFrame, runs: Sequence[dt.datetime | str | None], start_hours: float = 120,
                     end_hours: float = 0, period_minutes: int = 30, statistic: str = "Maximum") -> DataFrame:
    """Period statistics of several look-backs at once: a column ``run_0``, ``run_1`` ... for each time in ``runs``.

    Each is null where its look-back has no sample of the period. For each look-back the valid
    samples are reduced to the latest revision per timestamp that it knows, then to the statistic.

    The samples are shuffled once, by series and period, for all runs and both steps. A group is
    one period of one metric of one instance, so an instance that sends a large share of all
    samples still spreads over as many groups as it has periods.
    """
    minutes = check_period(period_minutes)
    known = [in_lookback(now, start_hours, end_hours) for now in runs]
    names = [f"run_{i}" for i in range(len(known))]
    key = ["instance_id", "metric_name", "period_start"]
    window = valid_samples(samples).where(reduce(or_, known)).select(
        "instance_id", "metric_name", period_start(F.col("ts"), minutes).alias("period_start"), "ts", "received_at", "value")
    latest = window.repartition(*key).groupBy(*key, "ts").agg(
        *[F.max_by("value", F.when(k, F.col("received_at"))).alias(name) for k, name in zip(known, names)])
    return latest.groupBy(*key).agg(
        *[F.when(F.count(name) > 0, statistic_of(statistic, F.col(name))).cast("double").alias(name) for name in names])


def lookback_rollup(samples: DataFrame, now=None, start_hours: float = 120, end_hours: float = 0,
                    period_minutes: int = 30, statistic: str = "Maximum") -> DataFrame:
    """Valid look-back samples -> latest revision per timestamp -> period statistic."""
    return lookback_rollups(samples, [now], start_hours, end_hours, period_minutes, statistic).withColumnRenamed("run_0", "value")
