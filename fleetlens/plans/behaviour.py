"""How instances behave over time: idle spells, weekly quiet hours, daily peaks and resizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetlens.functions.percentiles import exact_percentile
from fleetlens.functions.rates import network_rate
from fleetlens.functions.regions import zone_region
from fleetlens.operators.offers import top_prices
from fleetlens.plans import sqlparts as sq
from fleetlens.plans.archive import metrics_union
from fleetlens.plans.collect import lookback_samples_job, metrics_table
from fleetlens.plans.network import network_report
from fleetlens.plans.prices import on_demand_offers
from fleetlens.plans.reports import running_instances
from fleetlens.schemas import METRIC_NAMES
from fleetlens.session import use_utc
from fleetlens.sources.inventory import flatten_inventory
from fleetlens.sources.tables import INVENTORY, read_table

HOURS_OF_WEEK = 168


def cpu_history(spark: SparkSession, root: str) -> DataFrame:
    """Each instance's greatest CPU per period, over archived and new metrics, however many runs cover it."""
    rows = metrics_union(spark, root).where("statistic = 'Maximum' AND cpuutilization IS NOT NULL")
    return rows.groupBy("instanceid", "timestamp").agg(F.max("cpuutilization").alias("cpu"))


def idle_spells_of(history: DataFrame, threshold: float, longest_gap: str, period: str) -> DataFrame:
    """Unbroken runs of idle periods in ``history`` (instanceid, timestamp, cpu)."""
    order = Window.partitionBy("instanceid").orderBy("timestamp")
    gap = F.col("timestamp") > F.lag("timestamp").over(order) + F.expr(f"INTERVAL {longest_gap}")
    steps = history.withColumn("idle", F.col("cpu") < threshold).withColumn("breaks", F.when(~F.col("idle") | gap, 1))
    return steps.withColumn("spell", F.count("breaks").over(order)).where("idle").groupBy("instanceid", "spell").agg(
        F.min("timestamp").alias("started"), (F.max("timestamp") + F.expr(f"INTERVAL {period}")).alias("ended"),
        F.count("*").alias("periods"), F.avg("cpu").alias("mean_cpu")).drop("spell")


def idle_spells(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    """Spells in which an instance's CPU stayed below ``threshold``; a gap of over 2 hours ends one."""
    return idle_spells_of(cpu_history(spark, root), threshold, "2 HOURS", "30 MINUTES")


def quiet_stretches(history: DataFrame, threshold: float) -> DataFrame:
    """Each instance's longest stretch of quiet hours in the week (start_hour from Monday 00:00 UTC, hours).

    The week is a circle. It is laid out twice, so that a stretch over its end is whole once;
    there are at most twice 168 rows an instance.
    """
    hour = F.weekday("timestamp") * 24 + F.hour("timestamp")
    quiet = history.groupBy("instanceid", hour.alias("hour")).agg(F.avg("cpu").alias("cpu")).where(F.col("cpu") < threshold)
    twice = quiet.select("instanceid", F.explode(F.array("hour", F.col("hour") + HOURS_OF_WEEK)).alias("hour"))
    order = Window.partitionBy("instanceid").orderBy("hour")
    stretches = twice.withColumn("stretch", F.col("hour") - F.row_number().over(order)).groupBy("instanceid", "stretch").agg(
        F.least(F.count("*"), F.lit(HOURS_OF_WEEK)).cast("int").alias("hours"), (F.min("hour") % HOURS_OF_WEEK).alias("start"))
    best = stretches.groupBy("instanceid").agg(F.max(F.struct("hours", (-F.col("start")).alias("back"))).alias("s"))
    return best.select(F.col("instanceid").alias("instance_id"), (-F.col("s.back")).cast("int").alias("start_hour"), "s.hours")


def off_hours_schedule(spark: SparkSession, root: str, threshold: float = 10.0, now=None) -> DataFrame:
    """Weekly hours in which each running instance could be off, and what that saves at on-demand prices."""
    fleet = running_instances(spark, root, now).select("instance_id", "instance_type", zone_region(F.col("az")).alias("region"))
    found = quiet_stretches(cpu_history(spark, root), threshold).join(fleet, "instance_id")
    priced = found.join(top_prices(on_demand_offers(spark, root)), ["instance_type", "region"], "left")
    return priced.select("instance_id", "start_hour", "hours", "price", (F.col("hours") * F.col("price")).alias("weekly_saving"))


def as_of(moments: DataFrame, samples: DataFrame, key: str, at: str, minutes: int) -> DataFrame:
    """Rows of ``moments`` with each sample taken at most ``minutes`` before their time ``at``, or then.

    Both sides are cut into slices of that width, and a moment looks into its own and the one
    before, so the join is on equal keys and slices.
    """
    width = minutes * 60_000_000
    slice_of = lambda ts: F.floor(F.unix_micros(ts) / width)
    looking = moments.withColumn("slice", F.explode(F.array(slice_of(F.col(at)), slice_of(F.col(at)) - 1)))
    recent = F.unix_micros("ts") - F.unix_micros(at)
    return looking.join(samples.withColumn("slice", slice_of(F.col("ts"))), [key, "slice"]).where(
        recent.between(-width, 0)).drop("slice")


def peak_moments(spark: SparkSession, root: str, now=None, minutes: int = 30) -> DataFrame:
    """What all metrics of a running instance were at its CPU peak of each day.

    A metric counts as it was last sampled, at most ``minutes`` before the peak.
    """
    fleet = running_instances(spark, root, now).select("instance_id")
    samples = lookback_samples_job(spark, root, now).select("instance_id", "metric_name", "ts", "value").join(
        fleet, "instance_id", "left_semi")
    earliest = F.struct("value", (-F.unix_micros("ts")).alias("back"))
    peaks = samples.where("metric_name = 'CPUUtilization'").groupBy("instance_id", F.to_date("ts").alias("day")).agg(
        F.max(earliest).alias("top")).select("instance_id", "day", F.timestamp_micros(-F.col("top.back")).alias("peak_ts"))
    values = [F.max_by(F.when(F.col("metric_name") == m, F.col("value")), F.when(F.col("metric_name") == m, F.col("ts")))
              .alias(m.lower()) for m in METRIC_NAMES]
    return as_of(peaks, samples, "instance_id", "peak_ts", minutes).groupBy("instance_id", "day", "peak_ts").agg(*values)


def type_changes(snapshots: DataFrame) -> DataFrame:
    """Resizes (instance_id, resized_at, last_old, old_type, new_type) with the times between which each type was seen."""
    order = Window.partitionBy("instance_id").orderBy("captured_at")
    seen = flatten_inventory(snapshots).select("instance_id", "captured_at", "instance_type")
    changed = seen.withColumns({"last_old": F.lag("captured_at").over(order), "old_type": F.lag("instance_type").over(order)}).where(
        F.col("last_old").isNotNull() & ~F.col("instance_type").eqNullSafe(F.col("old_type")))
    return changed.select("instance_id", F.col("captured_at").alias("resized_at"), "last_old", "old_type",
                          F.col("instance_type").alias("new_type"),
                          F.lag("captured_at").over(order).alias("since"), F.lead("last_old").over(order).alias("until"))


def resize_outcomes(spark: SparkSession, root: str, now=None) -> DataFrame:
    """CPU load in the day before and after each resize, and the change of the hourly on-demand price."""
    use_utc(spark)
    snapshots = read_table(spark, root, INVENTORY)
    changes = type_changes(snapshots)
    day = F.expr("INTERVAL 24 HOURS")
    cpu = lookback_samples_job(spark, root, now, start_hours=168).where("metric_name = 'CPUUtilization'").select(
        F.col("instance_id").alias("sampled"), "ts", "value")
    before = (F.col("ts") >= F.greatest(F.col("last_old") - day, "since")) & (F.col("ts") < F.col("last_old"))
    after = (F.col("ts") >= F.col("resized_at")) & (F.col("ts") < F.least(F.col("resized_at") + day, "until"))
    near = changes.join(cpu, (F.col("instance_id") == F.col("sampled")) & (before | after), "left").withColumns({
        "old": F.when(before, F.col("value")), "new": F.when(after, F.col("value"))})
    load = near.groupBy("instance_id", "resized_at", "old_type", "new_type").agg(
        F.max("old").alias("old_max"), exact_percentile("old", 0.95).alias("old_p95"),
        F.max("new").alias("new_max"), exact_percentile("new", 0.95).alias("new_p95"))
    places = flatten_inventory(snapshots).groupBy("instance_id").agg(zone_region(F.max("az")).alias("region"))
    prices = top_prices(on_demand_offers(spark, root))
    priced = load.join(places, "instance_id")
    for side in ("old", "new"):
        named = prices.withColumnsRenamed({"instance_type": f"{side}_type", "price": f"{side}_price"})
        priced = priced.join(named, [f"{side}_type", "region"], "left")
    return priced.select("instance_id", "resized_at", "old_type", "new_type", "old_max", "old_p95", "new_max", "new_p95",
                         "old_price", "new_price", (F.col("old_price") - F.col("new_price")).alias("hourly_saving"))


def network_headroom(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each instance's network load against the throughput benchmarked for its type and region."""
    giga = 1024 * 1024 / 1e9
    load = metrics_table(spark, root, **params).withColumn("network", network_rate(F.col("networkin"), F.col("networkout"), 60))
    used = load.groupBy("instanceid", "instancetype", zone_region(F.col("az")).alias("region")).agg(
        (F.max("network") * giga).alias("peak_gbps"), (exact_percentile("network", 0.95) * giga).alias("p95_gbps"))
    measured = network_report(spark, root).select("region", "instancetype", F.col("max").alias("burst_gbps"),
                                                  F.col("avg").alias("sustained_gbps"))
    return used.join(measured, ["region", "instancetype"], "left").select(
        "instanceid", "instancetype", "region", "peak_gbps", "p95_gbps", "burst_gbps", "sustained_gbps",
        F.try_divide("peak_gbps", "burst_gbps").alias("peak_share"), F.try_divide("p95_gbps", "sustained_gbps").alias("p95_share"))


# Reference SQL (DuckDB, tables as views under their names) for the default parameters.
CPU_HISTORY_SQL = f"""
SELECT instanceid, "timestamp" AS ts, max(cpuutilization) AS cpu FROM (
  SELECT instanceid, "timestamp", cpuutilization, statistic FROM ({sq.ARCHIVE_METRICS}) a
  UNION ALL SELECT instanceid, "timestamp", cpuutilization, statistic FROM ({sq.METRICS}) m) u
WHERE statistic = 'Maximum' AND cpuutilization IS NOT NULL GROUP BY 1, 2"""
IDLE_SPELLS_SQL = f"""
WITH h AS ({CPU_HISTORY_SQL}),
s AS (SELECT *, lag(ts) OVER w AS before, lag(cpu) OVER w AS cpu_before FROM h WINDOW w AS (PARTITION BY instanceid ORDER BY ts)),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR cpu_before >= 10 OR ts - before > INTERVAL 2 HOUR THEN 1 ELSE 0 END)
             OVER (PARTITION BY instanceid ORDER BY ts) AS spell FROM s)
SELECT instanceid, min(ts) AS started, max(ts) + INTERVAL 30 MINUTE AS ended, count(*) AS periods, avg(cpu) AS mean_cpu
FROM n WHERE cpu < 10 GROUP BY instanceid, spell"""
PEAK_MOMENTS_SQL = f"""
WITH s AS (SELECT * FROM ({sq.LOOKBACK}) l WHERE instance_id IN (SELECT i.InstanceId FROM ({sq.RUNNING}) r)),
p AS (SELECT instance_id, CAST(timezone('UTC', ts) AS DATE) AS day, max(value) AS cpuutilization FROM s
      WHERE metric_name = 'CPUUtilization' GROUP BY 1, 2),
m AS (SELECT p.*, min(ts) AS peak_ts FROM p JOIN s USING (instance_id) WHERE metric_name = 'CPUUtilization'
      AND value = cpuutilization AND CAST(timezone('UTC', ts) AS DATE) = day GROUP BY ALL)
SELECT m.instance_id, m.day, m.peak_ts, m.cpuutilization, {", ".join(
    f"CASE WHEN m.peak_ts - {x}.ts <= INTERVAL 30 MINUTE THEN {x}.value END AS {x.lower()}" for x in METRIC_NAMES[1:])}
FROM m""" + "".join(f"""
ASOF LEFT JOIN (SELECT * FROM s WHERE metric_name = '{x}') {x}
  ON {x}.instance_id = m.instance_id AND m.peak_ts >= {x}.ts""" for x in METRIC_NAMES[1:])
