import json

from pyspark.sql import functions as F

from fleetlens.plans.network import complete_runs, intervals_of, throughput_report
from fleetlens.sources import benchmarks as bench
from tests.builders import docs, minutes


def body(bps, itype="m5.large", region="us-east-1", error=None, drop_type=False):
    # Made-up benchmark document in the measuring tool's JSON layout.
    doc = {"start": {"timestamp": {"timesecs": 1793991637}}, "intervals": [{"sum": {"bits_per_second": b}} for b in bps],
           "end": {}, "instanceType": itype, "region": region}
    if error is not None:
        doc["error"] = error
    if drop_type:
        del doc["instanceType"]
    return json.dumps(doc)


def test_report_example(spark):
    d = docs(spark, [("a", "network/2026/11/02/m5.large.json", minutes(0), body([1e9, 2e9, 6e9])),
                     ("a", "network/2026/11/03/m5.large.json", minutes(0), body([]))])
    rows = throughput_report(bench.runs_from_docs(d)).collect()
    assert [(r["min"], r["max"], r["avg"], r["p95"]) for r in rows] == [(1.0, 6.0, 3.0, 6.0)]


def test_rerun_replaces_and_broken_json_is_set_aside(spark):
    d = docs(spark, [
        ("a", "network/2026/11/02/m5.large.json", minutes(0), body([1e9])),
        ("a", "network/2026/11/02/m5.large.json", minutes(5), body([2e9, 3])),
        ("a", "network/2026/11/02/m5.large.json", minutes(5), body([2e9, 3])),
        ("a", "network/2026/11/02/t2.micro.json", minutes(0), body([1e9])),
        # Made-up truncated upload, cut off mid-document.
        ("a", "network/2026/11/02/t2.micro.json", minutes(9), '{"start": {"timestamp"'),
        ("b", "network/2026/11/04/c5.large.json", minutes(0), body([4e9], itype="")),
    ])
    runs = {r.object_key: r for r in bench.runs_from_docs(d).collect()}
    assert set(runs) == {"network/2026/11/02/m5.large.json", "network/2026/11/04/c5.large.json"}
    assert runs["network/2026/11/02/m5.large.json"].interval_bps == [2e9, 3.0]
    assert str(runs["network/2026/11/04/c5.large.json"].run_date) == "2026-11-04"
    assert runs["network/2026/11/04/c5.large.json"].instancetype == ""


def test_intervals_positions_and_complete_runs(spark):
    d = docs(spark, [("a", f"network/2026/11/02/t{n}.json", minutes(0), body([1e9] * n, itype=f"t{n}"))
                     for n in (0, 59, 60, 61)])
    runs = bench.runs_from_docs(d)
    assert [r.instancetype for r in complete_runs(runs, 60).collect()] == ["t60"]
    counters = intervals_of(runs).where(F.col("instancetype") == "t59").agg(F.min("counter"), F.max("counter")).first()
    assert tuple(counters) == (1, 59)
    assert intervals_of(runs).where(F.col("instancetype") == "t0").count() == 0


def test_landing_round_trip_and_rerun_partition(spark, scratch_dir):
    # The third upload is made-up broken JSON.
    first = docs(spark, [("a", "network/2026/11/02/m5.large.json", minutes(0), body([1e9, None])),
                         ("a", "network/2026/11/03/m5.large.json", minutes(0), body([5e9])),
                         ("a", "network/2026/11/03/t2.micro.json", minutes(0), "{cut")])
    lines, rejected = bench.landed_lines(first)
    bench.write_runs(lines, f"{scratch_dir}/runs")
    bench.write_quarantine(rejected, f"{scratch_dir}/quarantine")
    back = sorted(bench.read_runs(spark, f"{scratch_dir}/runs").collect())
    assert sorted(bench.runs_from_docs(first).collect()) == back
    assert spark.read.json(f"{scratch_dir}/quarantine").count() == 1
    rerun = docs(spark, [("a", "network/2026/11/02/m5.large.json", minutes(60), body([7e9]))])
    lines, _ = bench.landed_lines(rerun)
    bench.write_runs(lines, f"{scratch_dir}/runs")
    after = {r.object_key: r.interval_bps for r in bench.read_runs(spark, f"{scratch_dir}/runs").collect()}
    assert after == {"network/2026/11/02/m5.large.json": [7e9], "network/2026/11/03/m5.large.json": [5e9]}


def test_reject_reasons(spark):
    # k1 is made-up text that is not JSON.
    d = docs(spark, [("a", "k1", minutes(0), "not json"), ("a", "k2", minutes(0), body([1e9], error="x")),
                     ("a", "k3", minutes(0), body([1e9], drop_type=True)), ("a", "k4", minutes(0), body([1e9], itype="")),
                     ("a", "k5", minutes(0), body([])), ("a", "k6", minutes(0), body([1e9]))])
    reasons = {r.object_key: r.reason for r in bench.reject_reasons(d).collect()}
    assert reasons == {"k1": "invalid_json", "k2": "error", "k3": "no_type", "k4": "no_type", "k5": "no_intervals"}


def test_runs_from_a_folder_of_uploaded_files(spark, scratch_dir):
    import os

    for day, itype, bps in [("02", "m5.large", [1e9, 2e9]), ("03", "t2.micro", [5e8])]:
        folder = f"{scratch_dir}/bucket/network/2026/11/{day}"
        os.makedirs(folder)
        with open(f"{folder}/{itype}.json", "w") as out:
            out.write(body(bps, itype=itype) + "\n")
    uploads = bench.read_uploaded_files(spark, f"{scratch_dir}/bucket", "000000000001")
    runs = {r.object_key: r for r in bench.runs_from_docs(uploads).collect()}
    assert set(runs) == {"network/2026/11/02/m5.large.json", "network/2026/11/03/t2.micro.json"}
    assert runs["network/2026/11/02/m5.large.json"].interval_bps == [1e9, 2e9]
    assert str(runs["network/2026/11/03/t2.micro.json"].run_date) == "2026-11-03"
