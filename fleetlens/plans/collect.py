"""Build the typed wide metrics table.

Plan: current listing (latest capture per account and region, running
instances) -> label columns; valid look-back samples (exchange on instance,
metric, period) -> latest revision per timestamp -> period statistic -> alignment (exchange by instance) -> join to the
listing on the instance id -> run columns -> partitioned Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.functions.timefn import lookback_bounds, utc_instant
from fleetlens.operators.align import align_metrics
from fleetlens.operators.rollup import lookback_rollup
from fleetlens.plans import sqlparts as sq
from fleetlens.schemas import METRIC_COLUMNS
from fleetlens.session import run_dir, use_utc
from fleetlens.sources.inventory import label_columns, running_listing
from fleetlens.sources.samples import lookback_samples
from fleetlens.sources.sinks import read_metrics, write_metrics
from fleetlens.sources.tables import INVENTORY, SAMPLES, read_table


def build_metrics(snapshots: DataFrame, samples: DataFrame, now=None, statistic: str = "Maximum",
                  period_minutes: int = 30, start_hours: float = 120, end_hours: float = 0,
                  how: str = "inner", datapoints: DataFrame | None = None) -> DataFrame:
    """The metrics table (all columns, run partitions included) as a lazy plan.

    ``datapoints`` are the period statistics of this look-back if they are at hand already.
    """
    instant = utc_instant(now)
    lo, hi = lookback_bounds(instant, start_hours, end_hours)
    if datapoints is None:
        datapoints = lookback_rollup(samples, instant, start_hours, end_hours, period_minutes, statistic)
    wide = align_metrics(datapoints, how)
    listing = label_columns(running_listing(snapshots, instant)).select(
        F.col("instance_id").alias("instanceid"),
        F.col("account_id").alias("accountid"),
        "az",
        F.col("instance_type").alias("instancetype"),
        "instancetags",
        "ebsbacked",
        "volumeids",
        F.col("launch_time").alias("instancelaunchtime"),
        "region",
    )
    joined = wide.join(listing, "instanceid")
    return joined.select(
        "timestamp",
        F.col("timestamp").alias("humanreadabletimestamp"),
        "accountid", "az", "instanceid", "instancetype", "instancetags", "ebsbacked", "volumeids",
        "instancelaunchtime",
        F.col("instancelaunchtime").alias("humanreadableinstancelaunchtime"),
        *METRIC_COLUMNS,
        F.lit(statistic).alias("statistic"),
        F.lit(instant.date()).alias("run_date"),
        "region",
        F.lit(lo.date()).alias("start_date"),
        F.lit(hi.date()).alias("end_date"),
    )


def metrics_plan(spark: SparkSession, root: str, **params) -> DataFrame:
    """The metrics table for the given collection parameters as a lazy plan (nothing written)."""
    use_utc(spark)
    return build_metrics(read_table(spark, root, INVENTORY), read_table(spark, root, SAMPLES), **params)


def collect_metrics(spark: SparkSession, root: str, out: str | None = None, **params) -> DataFrame:
    """Build the metrics table, write it as gzip Parquet by run, and read it back."""
    path = out or run_dir(spark, "metrics")
    write_metrics(metrics_plan(spark, root, **params), path)
    return read_metrics(spark, path)


def metrics_table(spark: SparkSession, root: str, metrics: str | None = None, **params) -> DataFrame:
    """The stored metrics table in folder ``metrics`` or, without one, a table built from the raw feed.

    Collection parameters only apply to a table that is built.
    """
    if metrics is None:
        return metrics_plan(spark, root, **params)
    if params:
        raise TypeError(f"a stored metrics table takes no collection parameters: {sorted(params)}")
    use_utc(spark)
    return read_metrics(spark, metrics)


def lookback_samples_job(spark: SparkSession, root: str, now=None, start_hours: float = 120,
                         end_hours: float = 0) -> DataFrame:
    """Valid samples of the look-back window, the latest-received value per instance, metric and time."""
    use_utc(spark)
    return lookback_samples(read_table(spark, root, SAMPLES), now, start_hours, end_hours)


def period_rollup_job(spark: SparkSession, root: str, period_minutes: int = 30,
                      statistic: str = "Maximum", now=None) -> DataFrame:
    """Look-back samples (latest revision per timestamp) rolled into periods."""
    use_utc(spark)
    return lookback_rollup(read_table(spark, root, SAMPLES), now, period_minutes=period_minutes,
                           statistic=statistic)


def aligned_metrics(spark: SparkSession, root: str, how: str = "inner", now=None) -> DataFrame:
    """Wide rows per running instance and period.

    Inner alignment keeps the periods that have every metric the instance reports.
    """
    use_utc(spark)
    instant = utc_instant(now)
    datapoints = lookback_rollup(read_table(spark, root, SAMPLES), instant)
    running = running_listing(read_table(spark, root, INVENTORY), instant).select("instance_id")
    datapoints = datapoints.join(running, "instance_id", "left_semi")
    return align_metrics(datapoints, how)


def aligned_metrics_outer(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Wide rows per running instance and period with any metric present; missing metrics are null."""
    return aligned_metrics(spark, root, how="outer", now=now)


def metrics_zero_filled(spark: SparkSession, root: str, **params) -> DataFrame:
    """The metrics table with missing metric values as 0.0 (opt-in; nulls are the default)."""
    return metrics_plan(spark, root, **params).fillna(0.0, subset=METRIC_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) for the default parameters.
LOOKBACK_SAMPLES_SQL = sq.LOOKBACK
PERIOD_ROLLUP_SQL = sq.ROLLUP
ALIGNED_METRICS_SQL = sq.ALIGNED
COLLECT_METRICS_SQL = sq.METRICS
