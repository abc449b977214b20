"""Running peak CPU per instance from the sample feed.

An update-mode aggregation keeps one state row per instance (bounded by the
fleet size, not by the feed) and emits, per micro-batch, the instances whose
peak or latest time changed, with their exact current values. Each batch
replaces those instances' rows in the current-peaks table: the table is
bucketed by a hash of the instance id, the batch rewrites only the buckets it
touches, and the merged rows are checkpointed before the overwrite. The table
always holds one row per instance, and a replayed batch writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.session import run_dir, shared_dir, use_utc
from fleetlens.sources.samples import fleet_metric, usable_value
from fleetlens.sources.tables import SAMPLES, read_if_exists, table_path
from fleetlens.streaming.sources import SAMPLE_SCHEMA, file_glob, read_stream

PEAK_COLUMNS = ["instance_id", "max_cpu", "last_ts"]
BUCKETS = 64


def running_peaks(stream: DataFrame) -> DataFrame:
    """Update-mode stream of each instance's peak CPU and latest sample time."""
    cpu = stream.where(fleet_metric() & usable_value() & (F.col("metric_name") == "CPUUtilization"))
    return cpu.groupBy("instance_id").agg(F.max("value").alias("max_cpu"), F.max("ts").alias("last_ts"))


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("instance_id"), F.lit(BUCKETS)).cast("int")


def replace_peaks(spark: SparkSession, updates: DataFrame, current: str) -> None:
    """Replace the updated instances' rows in the bucketed current-peaks table."""
    updates = updates.select(*PEAK_COLUMNS).withColumn("bucket", _bucket()).persist()
    try:
        buckets = [r["bucket"] for r in updates.select("bucket").distinct().collect()]
        if not buckets:
            return
        merged, existing = updates, read_if_exists(spark, current)
        if existing is not None:
            kept = existing.where(F.col("bucket").isin(buckets)).join(
                updates.select("instance_id"), "instance_id", "left_anti")
            merged = updates.unionByName(kept.select(*PEAK_COLUMNS, "bucket"))
        merged = merged.checkpoint()
        (
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket").parquet(current)
        )
    finally:
        updates.unpersist()


def run_peak_usage(spark: SparkSession, source: str, current: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Maintain the current-peaks table from everything available in ``source``, then stop."""
    shared_dir(spark)
    stream = read_stream(spark, source, SAMPLE_SCHEMA, max_files_per_trigger)
    query = (
        running_peaks(stream).writeStream.outputMode("update")
        .foreachBatch(lambda df, i: replace_peaks(spark, df, current))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def current_peaks(spark: SparkSession, current: str) -> DataFrame:
    """The current-peaks table: one row per instance."""
    return spark.read.parquet(current).select(*PEAK_COLUMNS)


def peak_usage_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the sample table through the running-peak job; return the current peaks."""
    use_utc(spark)
    base = out or run_dir(spark, "peak-stream")
    run_peak_usage(spark, file_glob(table_path(root, SAMPLES)), f"{base}/current", f"{base}/checkpoint")
    return current_peaks(spark, f"{base}/current")
