"""Feed-quality and fleet-activity jobs over samples and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetlens.functions.tags import tag_string
from fleetlens.functions.timefn import lookback_bounds, utc_instant
from fleetlens.operators.quality import exact_dedup, late_rows, sample_reasons
from fleetlens.operators.rollup import period_rollup
from fleetlens.plans import sqlparts as sq
from fleetlens.session import use_utc
from fleetlens.sources.inventory import flatten_inventory, instance_regions, running_instances
from fleetlens.sources.samples import lookback_samples, valid_samples
from fleetlens.sources.tables import INVENTORY, SAMPLES, read_table


# Size parameter of the KLL quantile sketches (rank error well under 0.5%).
KLL_K = 2000


def _samples(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, SAMPLES)


def _inventory(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, INVENTORY)


def sample_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sample row counted under the first reason it is usable or not."""
    return sample_reasons(_samples(spark, root))


def sample_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The raw sample feed without exact repeats (revisions stay)."""
    return exact_dedup(_samples(spark, root))


def late_samples(spark: SparkSession, root: str, lag_hours: float = 1.0) -> DataFrame:
    """Distinct samples received more than ``lag_hours`` after the time they describe."""
    return late_rows(_samples(spark, root), lag_hours * 3600.0)


def orphan_samples(spark: SparkSession, root: str) -> DataFrame:
    """Instance ids that report samples but appear in no inventory capture.

    Samples are reduced to one row per instance before the anti-join.
    """
    per_instance = _samples(spark, root).groupBy("instance_id").agg(
        F.count("*").alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    listed = _inventory(spark, root).select(F.explode("instances.InstanceId").alias("instance_id")).distinct()
    return per_instance.join(listed, "instance_id", "left_anti")


def series_coverage(spark: SparkSession, root: str, now=None, period_minutes: int = 30,
                    start_hours: float = 120, end_hours: float = 0) -> DataFrame:
    """Datapoints per running instance and metric against the window's period count."""
    instant = utc_instant(now)
    lo, hi = lookback_bounds(instant, start_hours, end_hours)
    expected = int((hi - lo).total_seconds() // (period_minutes * 60))
    datapoints = period_rollup(lookback_samples(_samples(spark, root), instant, start_hours, end_hours),
                               period_minutes)
    running = running_instances(_inventory(spark, root), instant).select("instance_id")
    counts = datapoints.join(running, "instance_id", "left_semi").groupBy("instance_id", "metric_name").agg(
        F.count("*").alias("periods")
    )
    return counts.select(
        "instance_id", "metric_name", "periods",
        F.lit(expected).cast("bigint").alias("expected"),
        (F.col("periods") / F.lit(float(expected))).alias("coverage"),
    )


def inventory_changes(spark: SparkSession, root: str) -> DataFrame:
    """Type changes and retagging between consecutive captures of each instance.

    The window holds one row per capture of an instance, bounded by the
    capture schedule rather than by data volume.
    """
    flat = flatten_inventory(_inventory(spark, root)).select(
        "instance_id", "captured_at", "instance_type", tag_string(F.col("tags")).alias("tag_text")
    )
    order = Window.partitionBy("instance_id").orderBy("captured_at")
    paired = flat.withColumn("prev_type", F.lag("instance_type").over(order)).withColumn(
        "prev_tags", F.lag("tag_text").over(order)
    ).withColumn("nth", F.row_number().over(order))
    later = paired.where(F.col("nth") > 1)
    types = later.where(~F.col("instance_type").eqNullSafe(F.col("prev_type"))).select(
        "instance_id", "captured_at", F.lit("type").alias("field"),
        F.col("prev_type").alias("old_value"), F.col("instance_type").alias("new_value"),
    )
    tags = later.where(~F.col("tag_text").eqNullSafe(F.col("prev_tags"))).select(
        "instance_id", "captured_at", F.lit("tags").alias("field"),
        F.col("prev_tags").alias("old_value"), F.col("tag_text").alias("new_value"),
    )
    return types.unionByName(tags)


def instance_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Each instance's first and last sighting, captures, running captures and last state."""
    flat = flatten_inventory(_inventory(spark, root))
    return flat.groupBy("instance_id").agg(
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.count_distinct("captured_at").alias("captures"),
        F.count_distinct(F.when(F.col("state") == "running", F.col("captured_at"))).alias("running"),
        F.max(F.struct("captured_at", "state"))["state"].alias("last_state"),
    )


def _cpu_lookback(spark: SparkSession, root: str, now=None) -> DataFrame:
    samples = _samples(spark, root).where(F.col("metric_name") == "CPUUtilization")
    return lookback_samples(samples, now)


def daily_peaks(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Peak CPU and sample count per instance and UTC day over the look-back window."""
    cpu = _cpu_lookback(spark, root, now)
    return cpu.groupBy("instance_id", F.to_date("ts").alias("day")).agg(
        F.max("value").alias("max_cpu"), F.count("*").alias("samples")
    )


def hourly_fleet_cpu(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Mean and peak CPU of running instances per region and hour.

    Samples are first reduced per (instance, hour) to sums, counts and maxima,
    so the join with the instance listing sees at most one row per instance
    and hour, however many samples a hot instance sends.
    """
    instant = utc_instant(now)
    cpu = _cpu_lookback(spark, root, instant)
    per_hour = cpu.groupBy("instance_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.sum("value").alias("total"), F.count("value").alias("n"), F.max("value").alias("peak")
    )
    running = running_instances(_inventory(spark, root), instant).select("instance_id", "region")
    joined = per_hour.join(running, "instance_id")
    return joined.groupBy("region", "hour").agg(
        F.count("*").alias("instances"),
        (F.sum("total") / F.sum("n")).alias("avg_cpu"),
        F.max("peak").alias("max_cpu"),
    )


def burstable_credit_exhaustion(spark: SparkSession, root: str, now=None, floor: float = 1.0) -> DataFrame:
    """Instances whose period-minimum CPU credit balance fell below ``floor``."""
    credits = lookback_samples(
        _samples(spark, root).where(F.col("metric_name") == "CPUCreditBalance"), now
    )
    mins = period_rollup(credits, 30, "Minimum").where(F.col("value") < F.lit(float(floor)))
    return mins.groupBy("instance_id").agg(
        F.min("value").alias("min_balance"),
        F.count("*").alias("empty_periods"),
        F.min("period_start").alias("first_empty"),
    )


def type_cpu_percentiles(spark: SparkSession, root: str, now=None, sketch_k: int = KLL_K) -> DataFrame:
    """CPU percentiles per instance type over all valid look-back samples of running instances.

    Each instance's samples are summarized into a mergeable KLL quantile
    sketch first (combined map-side), so the join with the listing sees one
    row per instance however many samples a hot instance sends; the sketches
    are then merged per type. With ``sketch_k`` = 2000 the rank error stays
    far below 1% of the sample count.
    """
    instant = utc_instant(now)
    cpu = _cpu_lookback(spark, root, instant)
    per_instance = cpu.groupBy("instance_id").agg(
        F.count("*").alias("samples"), F.kll_sketch_agg_double("value", sketch_k).alias("sketch")
    )
    types = running_instances(_inventory(spark, root), instant).select("instance_id", "instance_type")
    per_type = per_instance.join(types, "instance_id").groupBy("instance_type").agg(
        F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    return per_type.select(
        "instance_type",
        "samples",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
          for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))],
    )


def reporting_instances_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct CPU-reporting instances per region and day.

    Samples collapse to distinct (instance, day) pairs with map-side partial
    aggregation first, which is far smaller than the raw feed; counting those
    pairs is then exact and cheap, and well inside any approximate bound.
    """
    cpu = valid_samples(_samples(spark, root).where(F.col("metric_name") == "CPUUtilization"))
    pairs = cpu.select("instance_id", F.to_date("ts").alias("day")).distinct()
    regions = instance_regions(_inventory(spark, root))
    located = pairs.join(regions, "instance_id", "left")
    return located.groupBy("region", "day").agg(F.count("*").alias("instances"))


# Reference SQL (DuckDB, tables as views under their names) for the default parameters.
SAMPLE_QUALITY_SQL = f"""
WITH d AS (SELECT instance_id, namespace, metric_name, unit, ts, value, received_at, count(*) AS copies
           FROM metric_samples GROUP BY ALL),
c AS (SELECT *, CASE WHEN namespace IS NULL OR namespace <> 'AWS/EC2' THEN 'other_namespace'
                     WHEN NOT coalesce({sq.FLEET_METRIC}, false) THEN 'unknown_metric'
                     WHEN value IS NULL THEN 'null_value' WHEN isnan(value) THEN 'nan_value'
                     ELSE 'candidate' END AS reason FROM d),
v AS (SELECT *, max(received_at) OVER (PARTITION BY instance_id, metric_name, ts) AS newest
      FROM c WHERE reason = 'candidate'),
counts AS (
  SELECT 'repeated' AS reason, sum(copies - 1) AS rows FROM c
  UNION ALL SELECT reason, count(*) FROM c WHERE reason <> 'candidate' GROUP BY reason
  UNION ALL SELECT CASE WHEN received_at < newest THEN 'superseded' ELSE 'valid' END, count(*) FROM v GROUP BY 1)
SELECT reason, CAST(sum(rows) AS BIGINT) AS rows FROM counts GROUP BY reason HAVING sum(rows) > 0"""
SAMPLE_DEDUP_SQL = "SELECT DISTINCT * FROM metric_samples"
LATE_SAMPLES_SQL = """
SELECT DISTINCT instance_id, namespace, metric_name, ts, received_at,
       (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lateness_s
FROM metric_samples WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 3600"""
ORPHAN_SAMPLES_SQL = """
SELECT instance_id, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts FROM metric_samples
WHERE instance_id NOT IN (SELECT u.InstanceId FROM (SELECT unnest(instances) AS u FROM inventory_snapshots) x
                          WHERE u.InstanceId IS NOT NULL)
GROUP BY 1"""
SERIES_COVERAGE_SQL = f"""
SELECT instance_id, metric_name, count(*) AS periods, CAST(240 AS BIGINT) AS expected, count(*) / 240.0 AS coverage
FROM ({sq.ROLLUP}) dp WHERE instance_id IN (SELECT i.InstanceId FROM ({sq.RUNNING}) r) GROUP BY 1, 2"""
INSTANCE_UPTIME_SQL = f"""
SELECT i.InstanceId AS instance_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(DISTINCT captured_at) AS captures,
       count(DISTINCT CASE WHEN i.State.Name = 'running' THEN captured_at END) AS running,
       arg_max(i.State.Name, captured_at) AS last_state
FROM ({sq.FLAT_ALL}) f GROUP BY 1"""
INVENTORY_CHANGES_SQL = f"""
WITH f AS (SELECT i.InstanceId AS instance_id, captured_at, i.InstanceType AS t, {sq.TAG_TEXT.format(t='i.Tags')} AS g
           FROM ({sq.FLAT_ALL}) x),
p AS (SELECT *, lag(t) OVER w AS pt, lag(g) OVER w AS pg, row_number() OVER w AS n FROM f
      WINDOW w AS (PARTITION BY instance_id ORDER BY captured_at))
SELECT instance_id, captured_at, 'type' AS field, pt AS old_value, t AS new_value FROM p
WHERE n > 1 AND t IS DISTINCT FROM pt
UNION ALL
SELECT instance_id, captured_at, 'tags', pg, g FROM p WHERE n > 1 AND g IS DISTINCT FROM pg"""
DAILY_PEAKS_SQL = f"""
SELECT instance_id, CAST(timezone('UTC', ts) AS DATE) AS day, max(value) AS max_cpu, count(*) AS samples
FROM ({sq.LOOKBACK}) lb WHERE metric_name = 'CPUUtilization' GROUP BY 1, 2"""
BURSTABLE_CREDIT_EXHAUSTION_SQL = f"""
SELECT instance_id, min(value) AS min_balance, count(*) AS empty_periods, min(period_start) AS first_empty FROM (
  SELECT instance_id, {sq.PERIOD} AS period_start, min(value) AS value
  FROM ({sq.LOOKBACK}) lb WHERE metric_name = 'CPUCreditBalance' GROUP BY 1, 2) p
WHERE value < 1 GROUP BY 1"""
REPORTING_INSTANCES_DAILY_SQL = f"""
SELECT r.region, d.day, count(*) AS instances FROM (
  SELECT DISTINCT instance_id, CAST(timezone('UTC', ts) AS DATE) AS day
  FROM ({sq.VALID_SAMPLES}) v WHERE metric_name = 'CPUUtilization') d
LEFT JOIN (SELECT u.InstanceId AS instance_id, min(region) AS region
           FROM (SELECT region, unnest(instances) AS u FROM inventory_snapshots) x GROUP BY 1) r USING (instance_id)
GROUP BY 1, 2"""
