"""The cost reports and their building blocks over the metrics table.

Each job over metrics reads the stored table in the folder ``metrics`` if that
is given. Otherwise it builds the table from the raw feed with the collection
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.functions.regions import zone_region
from fleetlens.functions.tags import first_tag_value
from fleetlens.operators import usage
from fleetlens.operators.joins import bounded_broadcast
from fleetlens.plans.collect import metrics_table
from fleetlens.plans.prices import offers_bound, on_demand_offers
from fleetlens.plans import sqlparts as sq
from fleetlens.session import use_utc
from fleetlens.sources.inventory import running_instances as running_instances_of
from fleetlens.sources.inventory import running_listing
from fleetlens.sources.tables import INVENTORY, read_table


def usage_rates(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per metrics row: CPU, disk operations per second and network megabits per second."""
    return usage.usage_rates(metrics_table(spark, root, **params))


def peak_usage(spark: SparkSession, root: str, **params) -> DataFrame:
    """Peak CPU, disk operations and network rate per instance variant."""
    return usage.peak_usage(metrics_table(spark, root, **params))


def underused_instances(spark: SparkSession, root: str, threshold: float = 60.0, **params) -> DataFrame:
    """Instances whose top CPU over all variants is strictly below ``threshold``."""
    return usage.underused_instances(peak_usage(spark, root, **params), threshold)


def percentile_usage(spark: SparkSession, root: str, exact: bool = False, **params) -> DataFrame:
    """95th-percentile CPU, disk operations and network rate per instance variant."""
    return usage.percentile_usage(metrics_table(spark, root, **params), exact=exact)


def peak_report(spark: SparkSession, root: str, threshold: float = 60.0, **params) -> DataFrame:
    """Under-used instances (peak CPU below the threshold) with their on-demand offers."""
    return usage.peak_report(metrics_table(spark, root, **params), on_demand_offers(spark, root), threshold,
                             offers_bound(spark, root))


def percentile_report(spark: SparkSession, root: str, **params) -> DataFrame:
    """95th-percentile usage per instance variant (approximate) with offers."""
    return usage.percentile_report(metrics_table(spark, root, **params), on_demand_offers(spark, root),
                                   offers_bound=offers_bound(spark, root))


def percentile_report_exact(spark: SparkSession, root: str, **params) -> DataFrame:
    """As :func:`percentile_report` with nearest-rank exact percentiles."""
    return usage.percentile_report(metrics_table(spark, root, **params), on_demand_offers(spark, root),
                                   exact=True, offers_bound=offers_bound(spark, root))


def running_instances(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Instances running in their account and region's latest capture at or before ``now``."""
    use_utc(spark)
    return running_instances_of(read_table(spark, root, INVENTORY), now)


def fleet_cost_by_type(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Running instances and their hourly on-demand cost per region and type."""
    fleet = (
        running_instances(spark, root, now)
        .withColumn("region", zone_region(F.col("az")))
        .groupBy("region", "instance_type")
        .agg(F.count("*").alias("instances"))
    )
    price = (
        on_demand_offers(spark, root).groupBy("instance_type", "region")
        .agg(F.max("priceperunit").alias("price"))
    )
    costed = fleet.join(bounded_broadcast(price, upper_bound=offers_bound(spark, root)),
                        ["instance_type", "region"], "left")
    return costed.select(
        "region", "instance_type", "instances", "price",
        (F.col("instances") * F.col("price")).alias("hourly_cost"),
    )


def unpriced_instances(spark: SparkSession, root: str, **params) -> DataFrame:
    """Collected instance variants that no offer matches, so the reports drop them."""
    variants = (
        metrics_table(spark, root, **params).select("instanceid", "instancetype", "az").distinct()
        .withColumn("region", zone_region(F.col("az")))
    )
    keys = on_demand_offers(spark, root).select(
        F.col("instance_type").alias("instancetype"), "region"
    ).distinct()
    return variants.join(bounded_broadcast(keys, upper_bound=offers_bound(spark, root)),
                         ["instancetype", "region"], "left_anti").select(
        "instanceid", "instancetype", "az"
    )


def _report_prices(report: DataFrame) -> DataFrame:
    """Highest price per instance among its peak-report rows, by region and type."""
    return (
        report.withColumn("region", zone_region(F.col("az")))
        .groupBy("region", "instancetype", "instanceid")
        .agg(F.max("priceperunit").alias("price"))
    )


def underused_cost(spark: SparkSession, root: str, threshold: float = 60.0, **params) -> DataFrame:
    """Hourly on-demand price at stake in the peak report, per region and type."""
    per_instance = _report_prices(peak_report(spark, root, threshold, **params))
    return per_instance.groupBy("region", "instancetype").agg(
        F.count("*").alias("instances"), F.sum("price").alias("hourly_cost")
    )


def underused_by_team(spark: SparkSession, root: str, threshold: float = 60.0, now=None) -> DataFrame:
    """Under-used instances and their hourly price per ``team`` tag."""
    report = peak_report(spark, root, threshold, now=now)
    per_instance = report.groupBy("instanceid").agg(F.max("priceperunit").alias("price"))
    teams = running_listing(read_table(spark, root, INVENTORY), now).select(
        F.col("instance_id").alias("instanceid"),
        first_tag_value(F.col("tags"), "team", "(none)").alias("team"),
    )
    return per_instance.join(teams, "instanceid").groupBy("team").agg(
        F.count_distinct("instanceid").alias("instances"), F.sum("price").alias("hourly_cost")
    )


# Reference SQL (DuckDB, tables as views under their names) for the default parameters.
RUNNING_INSTANCES_SQL = f"""
SELECT i.InstanceId AS instance_id, account_id, region, captured_at, i.InstanceType AS instance_type,
       i.Placement.AvailabilityZone AS az, i.LaunchTime AS launch_time, i.RootDeviceType AS root_device_type
FROM ({sq.RUNNING}) r"""
USAGE_RATES_SQL = f"""
SELECT instanceid, "timestamp", cpuutilization AS cpu, {sq.IOPS} AS iops, {sq.NETWORK} AS network
FROM ({sq.METRICS}) m"""
PEAK_USAGE_SQL = sq.peak_usage(sq.METRICS)
UNDERUSED_INSTANCES_SQL = sq.underused(PEAK_USAGE_SQL)
PEAK_REPORT_SQL = sq.priced(PEAK_USAGE_SQL, ["maxcpu", "maxiops", "maxnetwork"], UNDERUSED_INSTANCES_SQL)
PERCENTILE_REPORT_EXACT_SQL = sq.priced(sq.exact_percentile_usage(sq.METRICS), ["p95cpu", "p95iops", "p95network"])
FLEET_COST_BY_TYPE_SQL = f"""
SELECT f.region, f.instance_type, f.instances, p.price, f.instances * p.price AS hourly_cost FROM (
  SELECT substr(az, 1, length(az) - 1) AS region, instance_type, count(*) AS instances
  FROM ({RUNNING_INSTANCES_SQL}) r GROUP BY 1, 2) f
LEFT JOIN (SELECT instance_type, region, max(priceperunit) AS price FROM ({sq.OFFERS}) o GROUP BY 1, 2) p
  USING (instance_type, region)"""
UNPRICED_INSTANCES_SQL = f"""
SELECT DISTINCT instanceid, instancetype, az FROM ({sq.METRICS}) m
WHERE NOT EXISTS (SELECT 1 FROM ({sq.OFFERS}) o
                  WHERE o.instance_type = m.instancetype AND o.region = substr(m.az, 1, length(m.az) - 1))"""
