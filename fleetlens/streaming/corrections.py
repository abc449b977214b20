"""Period datapoints that stay right: a late or revised sample re-issues its period, however late it comes.

The written table has one row per instance, metric and period, with the samples behind its value:
for each sample time the latest revision, and the latest one that came on time. Each micro-batch
merges its samples with the rows of the partitions that it touches and overwrites those. Merging
the same samples again changes nothing, so a replayed batch, another order of arrival or another
split into batches give the same table. Nothing waits in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.functions.timefn import period_end, period_start
from fleetlens.plans import sqlparts as sq
from fleetlens.session import run_dir, shared_dir, use_utc
from fleetlens.sources.samples import valid_samples
from fleetlens.sources.tables import SAMPLES, read_if_exists, table_path
from fleetlens.streaming.sources import SAMPLE_SCHEMA, file_glob, read_stream

PERIOD_KEY = ["instance_id", "metric_name", "period_start"]
REVISION = ["ts", "received_at", "value"]
#: Parts of a day's periods, by instance; a late sample rewrites one of them.
BUCKETS = 32
TABLE_SCHEMA = ("instance_id string, metric_name string, period_start timestamp, value double, first_value double, "
                "corrected boolean, samples array<struct<ts:timestamp,received_at:timestamp,value:double>>, day date, bucket int")


def period_rows(revisions: DataFrame, period_minutes: int = 30, lateness: str = "2 HOURS") -> DataFrame:
    """One row per period from sample revisions (instance_id, metric_name, ts, received_at, value).

    ``value`` is the greatest current value of the period, ``first_value`` what it was from the
    samples received up to ``lateness`` after its end.
    """
    revision = F.struct("received_at", "value")
    on_time = F.col("received_at") <= period_end(F.col("ts"), period_minutes) + F.expr(f"INTERVAL {lateness}")
    current = revisions.groupBy("instance_id", "metric_name", "ts").agg(
        F.max(revision).alias("last"), F.max(F.when(on_time, revision)).alias("first"))
    entry = lambda r: F.when(F.col(r).isNotNull(), F.struct("ts", f"{r}.received_at", f"{r}.value"))
    kept = F.array_distinct(F.array_compact(F.array(entry("last"), entry("first"))))
    periods = current.withColumn("kept", kept).groupBy(
        "instance_id", "metric_name", period_start(F.col("ts"), period_minutes).alias("period_start")).agg(
        F.max("last.value").alias("value"), F.max("first.value").alias("first_value"), F.flatten(F.collect_list("kept")).alias("samples"))
    return periods.select(*PERIOD_KEY, "value", "first_value", (~F.col("first_value").eqNullSafe(F.col("value"))).alias("corrected"),
                          "samples", F.to_date("period_start").alias("day"), _bucket())


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("instance_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def reissue_periods(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge the samples of one micro-batch into the table of periods."""
    new = valid_samples(batch).select("instance_id", "metric_name", *REVISION).distinct().persist()
    try:
        touched = new.select(F.to_date("ts").alias("day"), _bucket()).distinct().collect()
        if not touched:
            return
        revisions, stored = new, read_if_exists(spark, table, TABLE_SCHEMA)
        if stored is not None:
            near = stored.where(F.col("day").isin({r["day"] for r in touched}) & F.col("bucket").isin({r["bucket"] for r in touched}))
            revisions = new.union(near.select("instance_id", "metric_name", F.explode("samples").alias("s")).select(
                "instance_id", "metric_name", *(f"s.{c}" for c in REVISION)))
        merged = period_rows(revisions).checkpoint()
        (
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "bucket").parquet(table)
        )
    finally:
        new.unpersist()


def run_corrections(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Merge everything available from ``source`` into the table of periods, then stop."""
    shared_dir(spark)
    query = (
        read_stream(spark, source, SAMPLE_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, i: reissue_periods(spark, df, table))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def current_periods(spark: SparkSession, table: str) -> DataFrame:
    """The table of periods without the samples behind it."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table).select(*PERIOD_KEY, "value", "first_value", "corrected")


def corrected_periods_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the sample table into periods that later samples correct; return the current periods."""
    use_utc(spark)
    base = out or run_dir(spark, "corrected-periods")
    run_corrections(spark, file_glob(table_path(root, SAMPLES)), f"{base}/periods", f"{base}/checkpoint")
    return current_periods(spark, f"{base}/periods")


# Reference SQL (DuckDB, tables as views under their names).
CORRECTED_PERIODS_SQL = f"""
WITH v AS (SELECT *, {sq.PERIOD} AS period_start FROM ({sq.VALID_SAMPLES}) s),
t AS (SELECT instance_id, metric_name, period_start, ts, arg_max(value, received_at) AS value,
             arg_max(value, received_at) FILTER (received_at <= period_start + INTERVAL 150 MINUTE) AS first_value
      FROM v GROUP BY 1, 2, 3, 4),
p AS (SELECT instance_id, metric_name, period_start, max(value) AS value, max(first_value) AS first_value FROM t GROUP BY 1, 2, 3)
SELECT *, first_value IS DISTINCT FROM value AS corrected FROM p"""
