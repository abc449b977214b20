"""Network benchmark jobs: landing, run summaries, intervals and throughput reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.functions.percentiles import approx_percentile
from fleetlens.operators.joins import bounded_broadcast
from fleetlens.plans.prices import offers_bound, on_demand_offers
from fleetlens.plans import sqlparts as sq
from fleetlens.session import run_dir, use_utc
from fleetlens.sources import benchmarks as bench
from fleetlens.sources.tables import BENCH_DOCS, read_table

GIGA = 1e9


def _docs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, BENCH_DOCS)


def land_benchmarks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the latest upload of each run as JSON by date, region and type; quarantine bad JSON.

    Returns the landed runs as read back from the written files.
    """
    path = out or run_dir(spark, "network")
    docs = _docs(spark, root)
    runs, rejected = bench.landed_lines(docs)
    bench.write_runs(runs, f"{path}/runs", docs.select(bench.run_date_of(F.col("object_key")).alias("run_date")))
    bench.write_quarantine(rejected, f"{path}/quarantine")
    return bench.read_runs(spark, f"{path}/runs")


def landed_runs(spark: SparkSession, root: str) -> DataFrame:
    """The landed runs as a lazy plan over the uploads (no files written)."""
    return bench.runs_from_docs(_docs(spark, root))


def network_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct upload with valid JSON, replaced reruns included, summarized."""
    parsed = bench.with_parsed(bench.distinct_docs(_docs(spark, root))).where("valid_json")
    return parsed.select(
        *bench.DOC_KEYS,
        F.col("doc.region").alias("region"),
        F.col("doc.instanceType").alias("instancetype"),
        F.coalesce(F.array_size("doc.intervals"), F.lit(0)).cast("int").alias("intervals"),
        bench.has_field(F.col("body"), "error").alias("has_error"),
        F.timestamp_seconds(F.col("doc.start.timestamp.timesecs").try_cast("long")).alias("start_time"),
    )


def benchmark_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Uploads that cannot serve the network report, with the first reason that applies."""
    return bench.reject_reasons(_docs(spark, root))


def intervals_of(runs: DataFrame) -> DataFrame:
    """One row per interval of each run with its 1-based position and throughput."""
    exploded = runs.select(
        "account_id", "object_key", "region", "instancetype",
        F.posexplode("interval_bps").alias("pos", "bits_per_second"),
    )
    return exploded.select(
        "account_id", "object_key", "region", "instancetype",
        (F.col("pos") + 1).cast("int").alias("counter"), "bits_per_second",
    )


def network_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Intervals of the landed runs with their positions."""
    return intervals_of(landed_runs(spark, root))


def complete_runs(runs: DataFrame, n: int = 60) -> DataFrame:
    """Runs with exactly ``n`` intervals."""
    return runs.where(F.size("interval_bps") == F.lit(int(n)))


def network_complete_runs(spark: SparkSession, root: str, n: int = 60) -> DataFrame:
    """Landed runs that completed exactly ``n`` (default 60) intervals."""
    return complete_runs(landed_runs(spark, root), n)


def throughput_report(runs: DataFrame) -> DataFrame:
    """Min, max, mean and approximate p95 in Gbit/s per (region, type), sorted."""
    values = runs.select("region", "instancetype", F.explode("interval_bps").alias("bps"))
    stats = values.groupBy("region", "instancetype").agg(
        (F.min("bps") / GIGA).alias("min"),
        (F.max("bps") / GIGA).alias("max"),
        (F.avg("bps") / GIGA).alias("avg"),
        (approx_percentile("bps", 0.95) / GIGA).alias("p95"),
    )
    return stats.select("min", "max", "avg", "p95", "region", "instancetype").orderBy(
        F.col("region").asc_nulls_last(), F.col("instancetype").asc_nulls_last()
    )


def network_report(spark: SparkSession, root: str) -> DataFrame:
    """Throughput per region and client type over all landed runs, sorted."""
    return throughput_report(landed_runs(spark, root))


def network_report_complete(spark: SparkSession, root: str, n: int = 60) -> DataFrame:
    """Throughput per region and client type over complete runs only, sorted."""
    return throughput_report(complete_runs(landed_runs(spark, root), n))


def network_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Runs and mean Gbit/s per (region, type, run date); per-run sums are combined."""
    per_run = landed_runs(spark, root).select(
        "region", "instancetype", "run_date",
        F.size("interval_bps").alias("n_intervals"),
        F.aggregate("interval_bps", F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))).alias("bps_sum"),
        F.size(F.filter("interval_bps", lambda x: x.isNotNull())).alias("bps_count"),
    )
    daily = per_run.groupBy("region", "instancetype", "run_date").agg(
        F.count("*").alias("runs"),
        F.sum("n_intervals").alias("n_intervals"),
        F.sum("bps_sum").alias("bps_sum"),
        F.sum("bps_count").alias("bps_count"),
    )
    return daily.where(F.col("n_intervals") > 0).select(
        "region", "instancetype", "run_date", "runs",
        F.when(F.col("bps_count") > 0, F.col("bps_sum") / F.col("bps_count") / GIGA).alias("avg_gbps"),
    )


def network_per_dollar(spark: SparkSession, root: str) -> DataFrame:
    """Mean Gbit/s per hourly on-demand dollar, per region, type and price."""
    report = network_report(spark, root).select("region", "instancetype", F.col("avg").alias("avg_gbps"))
    prices = on_demand_offers(spark, root).select(
        F.col("instance_type").alias("instancetype"), "region", "priceperunit"
    ).distinct()
    joined = report.join(bounded_broadcast(prices, upper_bound=offers_bound(spark, root)),
                         ["instancetype", "region"])
    return joined.select(
        "region", "instancetype", "priceperunit", "avg_gbps",
        F.when(F.col("priceperunit") != 0, F.col("avg_gbps") / F.col("priceperunit")).alias("gbps_per_dollar"),
    )


# Reference SQL (DuckDB, tables as views under their names).
NETWORK_RUNS_SQL = f"""
SELECT account_id, object_key, uploaded_at, json_extract_string(body, '$.region') AS region,
       json_extract_string(body, '$.instanceType') AS instancetype,
       CAST(coalesce(json_array_length(body, '$.intervals'), 0) AS INTEGER) AS intervals,
       json_exists(body, '$.error') AS has_error,
       to_timestamp(CAST(json_extract(body, '$.start.timestamp.timesecs') AS BIGINT)) AS start_time
FROM ({sq.DISTINCT_DOCS}) d WHERE json_valid(body)"""
BENCHMARK_REJECTS_SQL = f"""
SELECT account_id, object_key, uploaded_at, reason FROM (
  SELECT account_id, object_key, uploaded_at,
         CASE WHEN NOT json_valid(body) THEN 'invalid_json'
              WHEN json_exists(body, '$.error') THEN 'error'
              WHEN coalesce(json_extract_string(body, '$.instanceType'), '') = '' THEN 'no_type'
              WHEN coalesce(json_array_length(body, '$.intervals'), 0) = 0 THEN 'no_intervals' END AS reason
  FROM ({sq.DISTINCT_DOCS}) d) x
WHERE reason IS NOT NULL"""
NETWORK_INTERVALS_SQL = f"""
SELECT account_id, object_key, region, instancetype, CAST(i + 1 AS INTEGER) AS counter,
       CAST(json_extract(body, '$.intervals[' || i || '].sum.bits_per_second') AS DOUBLE) AS bits_per_second
FROM (SELECT account_id, object_key, json_extract_string(body, '$.region') AS region,
             json_extract_string(body, '$.instanceType') AS instancetype, body,
             unnest(range(CAST(json_array_length(body, '$.intervals') AS BIGINT))) AS i
      FROM ({sq.LATEST_DOCS}) l) x"""
