"""The cheapest instance type that carries a measured load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.functions.percentiles import percentile
from fleetlens.functions.regions import zone_region

#: A type is replaced by one of the same region, processor architecture and way to use it (burstable or steady).
ALIKE = ["region", "arm", "burstable"]


def latest_loads(metrics: DataFrame) -> DataFrame:
    """Peak and 95th-percentile CPU per instance on the type and in the zone that it was last measured in.

    Load on an earlier type is left out, as its percentages are of another size.
    """
    measured = metrics.where("accountid IS NOT NULL AND instanceid IS NOT NULL AND cpuutilization IS NOT NULL")
    variants = measured.groupBy("instanceid", "instancetype", "az").agg(
        F.max("timestamp").alias("last"), F.max("cpuutilization").alias("maxcpu"),
        percentile("cpuutilization", 0.95, exact=True).alias("p95cpu"))
    latest = F.max(F.struct("last", "instancetype", "az", "maxcpu", "p95cpu")).alias("latest")
    return variants.groupBy("instanceid").agg(latest).select("instanceid", "latest.*").drop("last")


def price_frontier(sizes: DataFrame) -> DataFrame:
    """Among offers alike (``ALIKE``), those that no cheaper one matches in both vCPUs and memory.

    ``offers`` holds them cheapest first (equal prices by type name), so the first that is large
    enough is the cheapest of all offers that are. An array never outgrows the types of one region.
    """
    def keep(kept: Column, offer: Column) -> Column:
        matched = F.exists(kept, lambda k: (k["vcpu"] >= offer["vcpu"]) & (k["memory_gib"] >= offer["memory_gib"]))
        return F.when(matched, kept).otherwise(F.array_append(kept, offer))

    priced = sizes.where("vcpu IS NOT NULL AND memory_gib IS NOT NULL AND price IS NOT NULL")
    listed = priced.groupBy(*ALIKE).agg(
        F.array_sort(F.collect_list(F.struct("price", "instance_type", "vcpu", "memory_gib"))).alias("listed"))
    nothing = F.slice("listed", 1, 0)
    return listed.select(*ALIKE, F.aggregate("listed", nothing, keep).alias("offers"))


def cheaper_types(loads: DataFrame, sizes: DataFrame, peak_target: float = 90.0, p95_target: float = 60.0,
                  memory_share: float = 0.5) -> DataFrame:
    """Instances whose load fits a cheaper type like theirs (``ALIKE``), with the cheapest.

    On the new type peak CPU would stay within ``peak_target`` percent and the 95th percentile within
    ``p95_target``. Memory use is not measured, so the new type has at least ``memory_share`` of the
    present memory: half, as in the next smaller size of a family, or all of it with 1.
    """
    # The offers meet the price list's types first, so instances are joined once, by type and region.
    sizes = sizes.withColumn("burstable", F.col("instance_type").rlike("^t[0-9]"))
    options = sizes.join(price_frontier(sizes), ALIKE).select(
        F.col("instance_type").alias("instancetype"), "region", "vcpu", "memory_gib", "price",
        F.filter("offers", lambda o: o["price"] < F.col("price")).alias("cheaper"))
    vcpus = F.col("vcpu") * F.greatest(F.col("maxcpu") / float(peak_target), F.col("p95cpu") / float(p95_target))
    memory = F.col("memory_gib") * float(memory_share)
    fitting = F.filter("cheaper", lambda o: (o["vcpu"] >= vcpus) & (o["memory_gib"] >= memory))
    placed = loads.withColumn("region", zone_region(F.col("az"))).join(options, ["instancetype", "region"])
    return placed.withColumn("new", F.get(fitting, F.lit(0))).where("new IS NOT NULL").select(
        "instanceid", "region", "instancetype", "vcpu", "memory_gib", "price", "maxcpu", "p95cpu",
        F.col("new.instance_type").alias("new_type"), F.col("new.vcpu").alias("new_vcpu"),
        F.col("new.memory_gib").alias("new_memory_gib"), F.col("new.price").alias("new_price"),
        (F.col("price") - F.col("new.price")).alias("hourly_saving"))
