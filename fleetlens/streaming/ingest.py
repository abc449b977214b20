"""Continuous ingest of the raw feeds with replay-safe micro-batch writes.

Each micro-batch is written by ``foreachBatch`` either into its own
``batch_id`` partition or by overwriting exactly the partitions it merges,
with dynamic overwrite; a batch replayed after a failure writes the same
rows again, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.session import run_dir, shared_dir, use_utc
from fleetlens.sources import benchmarks as bench
from fleetlens.sources.samples import SAMPLE_COLUMNS
from fleetlens.sources.tables import BENCH_DOCS, SAMPLES, read_if_exists, table_path
from fleetlens.streaming.sources import DOC_SCHEMA, SAMPLE_SCHEMA, file_glob, read_stream

# Rows equal on these columns are copies of one sample (the feed repeats rows whole).
ROW_KEY = ["instance_id", "namespace", "metric_name", "ts", "received_at"]


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite this batch's own partition (replay-safe)."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(path)
    )


def unusable() -> F.Column:
    return F.col("value").isNull() | F.isnan("value") | F.col("unit").isNull()


def write_new_rows(batch: DataFrame, table: str, batch_id: int, key: list[str]) -> None:
    """Add the rows of one micro-batch that ``table`` does not hold yet, each once.

    Copies of a row share its receive time, so only the receive dates of the batch are
    looked up, however old they are. The batch's own earlier output is left out of the
    comparison and overwritten, so a replay gives the same rows.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(key).withColumn("received_date", F.to_date("received_at")).persist()
    try:
        dates = [r["received_date"] for r in fresh.select("received_date").distinct().collect()]
        if not dates:
            return
        rows = fresh
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in fresh.schema)}, batch_id long"
        known = read_if_exists(spark, table, schema)
        if known is not None:
            earlier = known.where(F.col("received_date").isin(dates) & (F.col("batch_id") != int(batch_id)))
            rows = fresh.join(earlier.select(*key), key, "left_anti").checkpoint()
        (
            rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("received_date", "batch_id").parquet(table)
        )
    finally:
        fresh.unpersist()


def split_batch(batch: DataFrame, batch_id: int, clean: str, quarantine: str) -> None:
    write_new_rows(batch.where(unusable()), quarantine, batch_id, ROW_KEY)
    write_new_rows(batch.where(~unusable()), clean, batch_id, ROW_KEY)


def run_samples_ingest(spark: SparkSession, source: str, clean: str, quarantine: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Ingest everything available from ``source`` into the clean and quarantine tables, then stop.

    Every distinct row is kept once, however late it or its copies arrive.
    """
    shared_dir(spark)
    query = (
        read_stream(spark, source, SAMPLE_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, i: split_batch(df, i, clean, quarantine))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def samples_ingest_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the raw samples into a clean table without repeats; return the clean table."""
    use_utc(spark)
    base = out or run_dir(spark, "samples-ingest")
    run_samples_ingest(spark, file_glob(table_path(root, SAMPLES)), f"{base}/clean", f"{base}/quarantine",
                       f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/clean").select(*SAMPLE_COLUMNS)


UPLOAD_COLUMNS = [*bench.DOC_KEYS, "valid_json", "run_date", "region", "instancetype", "interval_bps"]


def parsed_uploads(docs: DataFrame) -> DataFrame:
    """Every upload with its parse result and run columns (invalid ones flagged)."""
    parsed = bench.with_parsed(docs)
    return parsed.select(
        *bench.DOC_KEYS,
        "valid_json",
        bench.run_date_of(F.col("object_key")).alias("run_date"),
        F.col("doc.region").alias("region"),
        F.col("doc.instanceType").alias("instancetype"),
        bench.interval_bps(F.col("doc.intervals")).alias("interval_bps"),
    )


def latest_per_run(uploads: DataFrame) -> DataFrame:
    latest = uploads.groupBy(*bench.RUN_KEYS).agg(
        F.max(F.struct(*[c for c in UPLOAD_COLUMNS if c not in bench.RUN_KEYS])).alias("u")
    )
    fields = [c for c in UPLOAD_COLUMNS if c not in bench.RUN_KEYS]
    return latest.select(*bench.RUN_KEYS, *[F.col(f"u.{c}").alias(c) for c in fields])


def _landed_partitions(spark: SparkSession, landed: str, dates: list) -> DataFrame | None:
    current = read_if_exists(spark, landed)
    if current is None:
        return None
    wanted = F.col("run_date").isin([d for d in dates if d is not None])
    if None in dates:
        wanted = wanted | F.col("run_date").isNull()
    return current.where(wanted).select(*UPLOAD_COLUMNS)


def upsert_uploads(spark: SparkSession, batch: DataFrame, batch_id: int, landed: str, quarantine: str) -> None:
    """Merge one micro-batch of uploads into the landed runs, keyed by (account_id, object_key).

    The landed table is partitioned by run date (an object key always maps to
    one date). The batch's uploads are merged with the landed rows of the
    dates it touches and the latest upload per key is kept; a later upload
    that is not valid JSON supersedes the run and is kept flagged, so readers
    see the run as set aside. The merged rows are checkpointed (lineage cut
    from the table being replaced), then only those date partitions are
    overwritten. Replaying a batch produces the same rows.
    """
    uploads = parsed_uploads(bench.distinct_docs(batch)).persist()
    try:
        write_batch_partition(
            bench.with_parsed(batch).where(~F.col("valid_json")).select(*bench.DOC_KEYS, "body"),
            quarantine, batch_id,
        )
        dates = [r["run_date"] for r in uploads.select("run_date").distinct().collect()]
        current = _landed_partitions(spark, landed, dates)
        candidates = uploads if current is None else uploads.unionByName(current)
        merged = latest_per_run(candidates).checkpoint()
        (
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date").parquet(landed)
        )
    finally:
        uploads.unpersist()


def landed_state(spark: SparkSession, landed: str) -> DataFrame:
    """Current runs: the latest upload per (account_id, object_key), when it parsed."""
    rows = spark.read.parquet(landed).where("valid_json")
    return rows.select(*bench.RUN_KEYS, "uploaded_at", "run_date", "region", "instancetype", "interval_bps")


def run_benchmark_ingest(spark: SparkSession, source: str, landed: str, quarantine: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Upsert everything available from ``source`` into the landed runs, then stop."""
    shared_dir(spark)
    stream = read_stream(spark, source, DOC_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, i: upsert_uploads(spark, df, i, landed, quarantine))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def benchmark_ingest_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the benchmark uploads table into landed runs; return the landed state."""
    use_utc(spark)
    base = out or run_dir(spark, "benchmark-ingest")
    run_benchmark_ingest(spark, file_glob(table_path(root, BENCH_DOCS)), f"{base}/landed",
                         f"{base}/quarantine", f"{base}/checkpoint")
    return landed_state(spark, f"{base}/landed")
