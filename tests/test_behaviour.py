"""Weekly quiet hours, as-of lookups, resizes, price periods and misspelt texts on small made-up inputs."""

import datetime as dt
import random

import pytest

from fleetlens.plans import behaviour, tag_checks
from tests.builders import BASE, instance, minutes, sample, samples, snapshot, snapshots
from tests.conftest import utc


def test_quiet_stretch_is_the_longest_on_the_circle(spark):
    rng = random.Random(1)
    monday, rows, expected = utc(2026, 11, 2), [], {}
    for n in range(40):
        quiet = [rng.random() < rng.choice([0.5, 0.9, 1.0]) for _ in range(168)] if n else [True] * 168
        rows += [(f"i-{n}", monday + dt.timedelta(hours=h), 1.0 if q else 50.0) for h, q in enumerate(quiet)]
        runs = [(next(k for k in range(169) if k == 168 or not quiet[(h + k) % 168]), -h) for h in range(168)]
        hours, start = max(runs)
        expected[f"i-{n}"] = (-start, hours)
    found = behaviour.quiet_stretches(spark.createDataFrame(rows, "instanceid string, timestamp timestamp, cpu double"), 10)
    assert {r.instance_id: (r.start_hour, r.hours) for r in found.collect()} == expected


def test_as_of_takes_the_last_half_hour_only(spark):
    moments = spark.createDataFrame([("i", minutes(60)), ("j", minutes(60))], "k string, at timestamp")
    taken = spark.createDataFrame([("i", minutes(m), float(m)) for m in (29, 30, 45, 60, 61)], "k string, ts timestamp, v double")
    found = behaviour.as_of(moments, taken, "k", "at", 30).select("k", "v").collect()
    assert sorted(map(tuple, found)) == [("i", 30.0), ("i", 45.0), ("i", 60.0)]


def test_windows_around_a_resize_end_at_the_next(spark, monkeypatch, scratch_dir):
    types = ["m5.large", "t3.micro", "t3.micro", "m5.large"]
    rows = [snapshot(BASE + dt.timedelta(hours=6 * k), [instance("i-1", t)]) for k, t in enumerate(types)]
    snapshots(spark, rows).write.parquet(f"{scratch_dir}/inventory_snapshots.parquet")
    hours = range(0, 48)
    samples(spark, [sample("i-1", "CPUUtilization", BASE + dt.timedelta(hours=h), float(h)) for h in hours]).write.parquet(
        f"{scratch_dir}/metric_samples.parquet")
    offers = spark.createDataFrame([("m5.large", "us-east-1", 0.5)], "instance_type string, region string, priceperunit double")
    monkeypatch.setattr(behaviour, "on_demand_offers", lambda *_: offers)
    first, second = sorted(behaviour.resize_outcomes(spark, scratch_dir).collect(), key=lambda r: r.resized_at)
    assert (first.old_max, first.new_max, first.old_price, first.new_price, first.hourly_saving) == (None, 11.0, 0.5, None, None)
    assert (second.old_max, second.new_max, second.new_p95) == (11.0, 41.0, 40.0)


def test_pairs_one_edit_apart_are_those_a_full_comparison_finds(spark):
    rng = random.Random(2)
    texts = sorted({"".join(rng.choices("abé😀 ", k=rng.randint(0, 5))) for _ in range(150)})

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    found = tag_checks.one_edit_pairs(spark.createDataFrame([("v", "k", t) for t in texts], "kind string, tag_key string, text string"))
    pairs = {(r.text_a, r.text_b) for r in found.collect()}
    assert pairs == {(a, b) for a in texts for b in texts if a < b and one_edit(a, b)}
