"""On-demand offers keyed by instance type and region code."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlens.functions.regions import location_region

OFFER_COLUMNS = [
    "instance_type", "region", "vcpu", "memory", "storage", "network_performance",
    "processor_architecture", "priceperunit",
]

# The offer filter of the cost reports: exact, case-sensitive equalities.
OFFER_FILTER = {
    "termtype": "OnDemand",
    "servicecode": "AmazonEC2",
    "tenancy": "Shared",
    "operating_system": "Linux",
    "pre_installed_s/w": "NA",
}


#: Hours of each lease in the price list.
LEASE_HOURS = {"1yr": 8_760, "3yr": 26_280}


def location_regions(prices: DataFrame) -> DataFrame:
    return prices.select("location").distinct().withColumn("region", location_region(F.col("location")))


def report_offers(prices: DataFrame, termtype: str = "OnDemand") -> DataFrame:
    """Price-list records of one term type that the cost reports accept, with their region."""
    cond = None
    for column, value in (OFFER_FILTER | {"termtype": termtype}).items():
        term = F.col(f"`{column}`") == F.lit(value)
        cond = term if cond is None else cond & term
    offers = prices.where(cond).withColumn("region", location_region(F.col("location")))
    return offers.where(F.col("region").isNotNull())


def on_demand_offers(prices: DataFrame) -> DataFrame:
    """Distinct shared-tenancy on-demand Linux offers without preinstalled software."""
    return report_offers(prices).select(*OFFER_COLUMNS).distinct()


def top_prices(offers: DataFrame) -> DataFrame:
    """The highest on-demand price per instance type and region."""
    return offers.groupBy("instance_type", "region").agg(F.max("priceperunit").alias("price"))


def commitments(prices: DataFrame) -> DataFrame:
    """Reserved offers (instance_type, region, lease, purchase_option) with their price per hour.

    A commitment's records share its SKU and term code: one for each hour of use, one for the
    payment at the start, which is spread over the lease.
    """
    hours = F.create_map(*[F.lit(x) for item in LEASE_HOURS.items() for x in item])
    price = lambda unit: F.coalesce(F.max(F.when(F.col("unit") == unit, F.col("priceperunit"))), F.lit(0.0))
    offered = report_offers(prices, "Reserved").where(F.col("unit").isin("Hrs", "Quantity") & F.col("priceperunit").isNotNull())
    return offered.groupBy(
        "sku", "offertermcode", "instance_type", "region", F.col("leasecontractlength").alias("lease"),
        F.col("purchaseoption").alias("purchase_option"),
    ).agg((price("Hrs") + price("Quantity") / F.try_element_at(hours, F.col("leasecontractlength"))).alias("committed_price"))


def duplicate_offers(offers: DataFrame) -> DataFrame:
    """(instance_type, region) pairs with more than one distinct price."""
    return (
        offers.groupBy("instance_type", "region")
        .agg(
            F.count_distinct("priceperunit").alias("prices"),
            F.min("priceperunit").alias("min_price"),
            F.max("priceperunit").alias("max_price"),
        )
        .where(F.col("prices") > 1)
    )
