"""Usage aggregates over the metrics table and the cost reports built on them.

Groups are (instanceid, instancetags, instancetype, az): a retagged or
resized instance has one group per variant. Rates are computed per row
before any aggregate. The group aggregates combine map-side (maxima, quantile
sketches, and the value counts behind exact percentiles), so repeated rows
shrink before the shuffle; the per-instance threshold window then runs over
groups, not rows. Over a freshly built metrics table, which is already
partitioned by instance, neither step adds an exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetlens.functions.percentiles import percentile
from fleetlens.functions.rates import iops, network_rate
from fleetlens.functions.regions import zone_region
from fleetlens.operators.joins import bounded_broadcast

GROUP_KEYS = ["instanceid", "instancetags", "instancetype", "az"]
REPORT_KEYS = [
    "az", "instancetype", "vcpu", "memory", "storage", "network_performance",
    "processor_architecture", "priceperunit", "instanceid",
]


def usage_rates(metrics: DataFrame, sample_seconds: int = 60) -> DataFrame:
    return metrics.select(
        "instanceid",
        "timestamp",
        F.col("cpuutilization").alias("cpu"),
        iops(F.col("diskreadops"), F.col("diskwriteops"), sample_seconds).alias("iops"),
        network_rate(F.col("networkin"), F.col("networkout"), sample_seconds).alias("network"),
    )


def _rated(metrics: DataFrame, sample_seconds: int) -> DataFrame:
    rows = metrics.where(F.col("accountid").isNotNull())
    return rows.select(
        *GROUP_KEYS,
        F.col("cpuutilization").alias("cpu"),
        iops(F.col("diskreadops"), F.col("diskwriteops"), sample_seconds).alias("iops"),
        network_rate(F.col("networkin"), F.col("networkout"), sample_seconds).alias("network"),
    )


def peak_usage(metrics: DataFrame, sample_seconds: int = 60) -> DataFrame:
    return _rated(metrics, sample_seconds).groupBy(*GROUP_KEYS).agg(
        F.max("cpu").alias("maxcpu"), F.max("iops").alias("maxiops"), F.max("network").alias("maxnetwork")
    )


def percentile_usage(metrics: DataFrame, q: float = 0.95, exact: bool = False,
                     sample_seconds: int = 60) -> DataFrame:
    return _rated(metrics, sample_seconds).groupBy(*GROUP_KEYS).agg(
        percentile("cpu", q, exact).alias("p95cpu"),
        percentile("iops", q, exact).alias("p95iops"),
        percentile("network", q, exact).alias("p95network"),
    )


def underused_instances(peaks: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Instances whose top CPU over all variants is strictly below ``threshold``."""
    return (
        peaks.groupBy("instanceid").agg(F.max("maxcpu").alias("topcpu"))
        .where(F.col("topcpu") < F.lit(float(threshold)))
    )


def keep_underused(peaks: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Peak groups of under-used instances (one hot variant removes them all).

    The top CPU is a window over the instance's groups, so the peaks are not
    computed twice; null ids and null top CPU drop out as an ``IN`` test would.
    """
    top = F.max("maxcpu").over(Window.partitionBy("instanceid"))
    flagged = peaks.where(F.col("instanceid").isNotNull()).withColumn("topcpu", top)
    return flagged.where(F.col("topcpu") < F.lit(float(threshold))).drop("topcpu")


def price_usage(usage: DataFrame, offers: DataFrame, measures: list[str],
                offers_bound: int | None = None) -> DataFrame:
    """Attach each usage group's offers by instance type and zone region.

    Offers come from the price list, whose size does not grow with the fleet;
    they are broadcast when a row bound (``offers_bound``, e.g. the price
    list's line count) or a count proves them small, else joined by shuffle.
    """
    priced = usage.withColumn("offer_region", zone_region(F.col("az"))).join(
        bounded_broadcast(offers, upper_bound=offers_bound),
        (F.col("instancetype") == F.col("instance_type")) & (F.col("offer_region") == F.col("region")),
    )
    return priced.select(*REPORT_KEYS, *measures, "instancetags")


def peak_report(metrics: DataFrame, offers: DataFrame, threshold: float = 60.0,
                offers_bound: int | None = None) -> DataFrame:
    groups = keep_underused(peak_usage(metrics), threshold)
    return price_usage(groups, offers, ["maxcpu", "maxiops", "maxnetwork"], offers_bound)


def percentile_report(metrics: DataFrame, offers: DataFrame, exact: bool = False,
                      offers_bound: int | None = None) -> DataFrame:
    return price_usage(percentile_usage(metrics, exact=exact), offers, ["p95cpu", "p95iops", "p95network"],
                       offers_bound)
