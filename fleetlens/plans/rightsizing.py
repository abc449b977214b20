"""Cheaper instance types for the measured load of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.rightsizing import cheaper_types, latest_loads
from fleetlens.plans import sqlparts as sq
from fleetlens.plans.collect import metrics_table
from fleetlens.plans.costs import offer_sizes


def fleet_rightsizing(spark: SparkSession, root: str, peak_target: float = 90.0, p95_target: float = 60.0,
                      memory_share: float = 0.5, **params) -> DataFrame:
    """The cheapest type that carries each instance's CPU load, where it costs less than the present one.

    The new type keeps at least ``memory_share`` of the memory, whose use the metrics do not show.
    Instances without an offer for their type, or whose offer states no size, have no row.
    ``params`` choose the metrics, as for the other reports.
    """
    loads = latest_loads(metrics_table(spark, root, **params))
    return cheaper_types(loads, offer_sizes(spark, root), peak_target, p95_target, memory_share)


# Reference SQL (DuckDB, tables as views under their names) for the default parameters: a search over all offers.
FLEET_RIGHTSIZING_SQL = rf"""
WITH sizes AS (
  SELECT instance_type, region, max(vcpu) AS vcpu, max(priceperunit) AS price,
         max(TRY_CAST(replace(regexp_extract(memory, '(?i)^\s*([0-9][0-9,]*(\.[0-9]+)?)\s*gib\s*$', 1), ',', '') AS DOUBLE)) AS memory_gib,
         coalesce(bool_or(regexp_matches(lower(physical_processor), 'arm|graviton')), false) AS arm
  FROM ({sq.REPORT_OFFERS}) o WHERE termtype = 'OnDemand' AND priceperunit > 0 GROUP BY 1, 2),
loads AS (
  SELECT instanceid, instancetype, left(az, -1) AS region, max(cpuutilization) AS maxcpu, quantile_disc(cpuutilization, 0.95) AS p95cpu
  FROM ({sq.METRICS}) m WHERE accountid IS NOT NULL AND cpuutilization IS NOT NULL GROUP BY instanceid, instancetype, az)
SELECT instanceid, l.region, instancetype, s.vcpu, s.memory_gib, s.price, maxcpu, p95cpu, n.instance_type AS new_type,
       n.vcpu AS new_vcpu, n.memory_gib AS new_memory_gib, n.price AS new_price, s.price - n.price AS hourly_saving
FROM loads l JOIN sizes s ON s.instance_type = l.instancetype AND s.region = l.region
JOIN sizes n ON n.region = s.region AND n.arm = s.arm AND n.price < s.price AND n.memory_gib >= s.memory_gib / 2
            AND regexp_matches(n.instance_type, '^t[0-9]') = regexp_matches(s.instance_type, '^t[0-9]')
            AND n.vcpu >= s.vcpu * greatest(maxcpu / 90, p95cpu / 60)
QUALIFY row_number() OVER (PARTITION BY instanceid ORDER BY n.price, n.instance_type) = 1"""
