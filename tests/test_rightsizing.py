"""Suggested instance types against a search over all offers, on made-up loads and price lists."""

import os
import random

import duckdb

from fleetlens.operators import rightsizing
from fleetlens.plans.rightsizing import FLEET_RIGHTSIZING_SQL, fleet_rightsizing
from tests.builders import minutes

SIZES = "instance_type string, region string, vcpu int, memory_gib double, arm boolean, price double"
LOADS = "instanceid string, instancetype string, az string, maxcpu double, p95cpu double"


def test_suggestion_equals_a_search_over_all_offers(spark):
    rng = random.Random(7)
    sizes = [(f"{'tm'[n % 2]}{n}.x", region, rng.choice([1, 2, 4, 8, 16, None]), rng.choice([1.0, 2.0, 4.0, 8.0, 32.0, None]),
              rng.random() < 0.3, rng.choice([1, 2, 3, 4, 5, 6, 7, 8]) / 4) for region in ("us-east-1", "eu-west-1") for n in range(60)]
    loads = [(f"i-{n}", f"{'tm'[k % 2]}{k}.x", rng.choice(["us-east-1a", "eu-west-1b", "us-west-2a"]), peak, peak * rng.random())
             for n in range(400) for k in [rng.randrange(65)] for peak in [rng.choice([0.0, 5.0, 22.5, 45.0, 90.0, 100.0])]]
    expected = {}
    for name, kind, zone, peak, p95 in loads:
        for old in (s for s in sizes if s[:2] == (kind, zone[:-1]) and None not in s):
            vcpus = old[2] * max(peak / 90, p95 / 60)
            fits = [(s[5], s[0]) for s in sizes if None not in s and (s[1], s[4], s[0][0]) == (old[1], old[4], old[0][0])
                    and s[5] < old[5] and s[2] >= vcpus and s[3] >= old[3] / 2]
            if fits:
                expected[name] = min(fits)
    found = rightsizing.cheaper_types(spark.createDataFrame(loads, LOADS), spark.createDataFrame(sizes, SIZES))
    assert {r.instanceid: (r.new_price, r.new_type) for r in found.collect()} == expected
    assert len(expected) > 50


def test_frontier_drops_what_a_cheaper_offer_matches(spark):
    sizes = [("small", "r", 1, 2.0, False, 1.0), ("same", "r", 1, 2.0, False, 1.0), ("worse", "r", 1, 1.0, False, 2.0),
             ("memory", "r", 1, 8.0, False, 3.0), ("cores", "r", 4, 2.0, False, 3.0), ("other", "r", 1, 1.0, True, 9.0)]
    found = rightsizing.price_frontier(spark.createDataFrame(sizes, SIZES).selectExpr("*", "false AS burstable")).collect()
    assert {r.arm: [o.instance_type for o in r.offers] for r in found} == {False: ["same", "cores", "memory"], True: ["other"]}


def test_load_is_that_of_the_latest_type(spark):
    rows = [("1", "i", "old", "a", minutes(m), 99.0) for m in (0, 30)] + [("1", "i", "new", "a", minutes(60 + m), float(m)) for m in range(20)]
    rows += [("1", "i", "new", "a", minutes(90), None), (None, "j", "new", "a", minutes(0), 1.0), ("1", "k", "new", "a", minutes(0), None)]
    metrics = spark.createDataFrame(
        rows, "accountid string, instanceid string, instancetype string, az string, timestamp timestamp, cpuutilization double")
    assert [tuple(r) for r in rightsizing.latest_loads(metrics).collect()] == [("i", "new", "a", 19.0, 18.0)]
