"""Reruns, late arrivals and odd input of the jobs that keep lasting tables."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetlens.functions.text import text_double
from fleetlens.plans import  network
from fleetlens.sources import benchmarks as bench
from fleetlens.sources.prices import file_records
from fleetlens.sources.tables import read_if_exists
from fleetlens.streaming.ingest import run_samples_ingest
from tests.builders import docs, minutes, sample, samples, snapshots
from tests.test_network import body


def test_rows_that_arrive_weeks_late_are_kept_once(spark, scratch_dir):
    late = sample("i-a", "CPUUtilization", minutes(0), 7.0, received=minutes(10))
    new = sample("i-a", "CPUUtilization", minutes(30_000), 8.0, received=minutes(30_010))
    os.makedirs(f"{scratch_dir}/src")
    args = (f"{scratch_dir}/src/*", f"{scratch_dir}/clean", f"{scratch_dir}/quarantine", f"{scratch_dir}/ck")
    for i, rows in enumerate([[new], [late, new], [late]]):
        samples(spark, rows).coalesce(1).write.parquet(f"{scratch_dir}/src/f{i}")
        run_samples_ingest(spark, *args)
    assert sorted(r.value for r in spark.read.parquet(f"{scratch_dir}/clean").collect()) == [7.0, 8.0]


def test_landing_again_replaces_all_runs_of_the_date(spark, scratch_dir):
    key = "network/2026/11/0{}/m5.large.json"
    uploads = [[("a", key.format(2), minutes(0), body([1e9])), ("a", key.format(3), minutes(0), body([2e9]))],
               # Made-up truncated upload, cut off mid-document.
               [("a", key.format(2), minutes(5), '{"start": {"timestamp"')],
               [("a", key.format(3), minutes(5), body([3e9], region="eu-west-1"))]]
    seen = []
    for i, rows in enumerate(uploads):
        docs(spark, rows).write.parquet(f"{scratch_dir}/{i}/bench_docs.parquet")
        landed = network.land_benchmarks(spark, f"{scratch_dir}/{i}", out=f"{scratch_dir}/out").collect()
        seen.append(sorted((r.object_key[-15], r.region, r.interval_bps[0]) for r in landed))
    assert seen == [[("2", "us-east-1", 1e9), ("3", "us-east-1", 2e9)], [("3", "us-east-1", 2e9)],
                    [("3", "eu-west-1", 3e9)]]


def test_json_is_told_from_fitting_the_schema(spark):
    # Made-up bodies: text after the value, single quotes, unexpected types, and a key without a date.
    bodies = {'{"a":1} junk': False, '{"a":1},{"b":2}': False, '1] junk': False, "": False, '{"a"': False,
              "{'a':1}": False, '{"a":"tab\there"}': False, '{"a":NaN}': False, '{"a":"it\'s"}': True, '[1]': True,
              '{"start":{"timestamp":{"timesecs":1.5}},"intervals":[{"sum":{"bits_per_second":"n/a"}},'
              '{"sum":{"bits_per_second":5}}],"region":"r","instanceType":"t"}': True}
    rows = docs(spark, [("a", f"network/readme{i}.json", minutes(0), b) for i, b in enumerate(bodies)])
    assert {r.body: r.valid_json for r in bench.with_parsed(rows).collect()} == bodies
    run = bench.runs_from_docs(rows).where("region IS NOT NULL").collect()
    assert [(r.run_date, r.region, r.interval_bps) for r in run] == [(None, "r", [None, 5.0])]


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12", " -1.5e3 ", ".5", "12d", "1f", "nan", "", None, "1 2"]
    made = spark.createDataFrame([(t,) for t in texts], "t string").select(text_double(F.col("t")))
    assert [r[0] for r in made.collect()] == [12.0, -1500.0, 0.5, None, None, None, None, None, None]


def test_price_records_without_their_last_fields_stay(spark, scratch_dir):
    lines = ['"FormatVersion","v1.0"', '"SKU","a","b","c"', '"x","1","2","3"', '"y","1","2"']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch_dir}/prices")
    names, records = file_records(spark, f"{scratch_dir}/prices")
    assert names == ["SKU", "a", "b", "c"] and sorted(r.SKU for r in records.collect()) == ["x", "y"]


def test_only_a_missing_table_counts_as_new(spark, scratch_dir):
    assert read_if_exists(spark, f"{scratch_dir}/none") is None
    os.makedirs(f"{scratch_dir}/empty")
    with pytest.raises(AnalysisException):
        read_if_exists(spark, f"{scratch_dir}/empty")


@pytest.fixture()
def inventory(spark, scratch_dir):
    def build(rows):
        snapshots(spark, rows).write.parquet(f"{scratch_dir}/inventory_snapshots.parquet")
        return scratch_dir
    return build
