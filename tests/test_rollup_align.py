import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators.align import align_metrics
from fleetlens.operators.rollup import lookback_rollup, lookback_rollups, period_rollup
from fleetlens.sources.samples import lookback_samples
from tests.builders import minutes, sample, samples

NOW = minutes(24 * 60)


def test_lookback_bounds_validity_and_revisions(spark):
    rows = [
        sample("i-a", "CPUUtilization", NOW - dt.timedelta(hours=24), 1.0),      # lower bound kept
        sample("i-a", "CPUUtilization", NOW, 2.0, received=NOW),                 # upper bound dropped
        sample("i-a", "CPUUtilization", minutes(60), 3.0),
        sample("i-a", "CPUUtilization", minutes(60), 3.0),                       # exact copy
        sample("i-a", "CPUUtilization", minutes(65), 5.0, received=minutes(70)),
        sample("i-a", "CPUUtilization", minutes(65), 4.0, received=minutes(200)),  # revision wins
        sample("i-a", "CPUUtilization", minutes(70), 9.0, received=NOW + dt.timedelta(seconds=1)),  # after now
        sample("i-a", "CPUUtilization", minutes(75), float("nan")),
        sample("i-a", "CPUUtilization", minutes(80), None),
        sample("i-a", "CPUUtilization", minutes(85), 7.0, unit="None"),
        sample("i-a", "cpuutilization", minutes(90), 7.0, unit="Percent"),
        sample("i-a", "mem_used_percent", minutes(95), 7.0, unit="Percent", namespace="CWAgent"),
    ]
    out = lookback_samples(samples(spark, rows), NOW, 24, 0).orderBy("ts").collect()
    assert [(r.ts.replace(tzinfo=None), r.value) for r in out] == [
        ((NOW - dt.timedelta(hours=24)).replace(tzinfo=None), 1.0),
        (minutes(60).replace(tzinfo=None), 3.0),
        (minutes(65).replace(tzinfo=None), 4.0),
    ]


def test_rollup_statistics(spark):
    rows = [sample("i-a", "CPUUtilization", minutes(m), v) for m, v in [(0, 1.0), (10, 5.0), (29, 3.0), (30, 8.0)]]
    base = lookback_samples(samples(spark, rows), NOW, 24, 0)
    got = {}
    for stat in ["Maximum", "Minimum", "Average", "Sum", "SampleCount"]:
        got[stat] = [r.value for r in period_rollup(base, 30, stat).orderBy("period_start").collect()]
    assert got == {"Maximum": [5.0, 8.0], "Minimum": [1.0, 8.0], "Average": [3.0, 8.0],
                   "Sum": [9.0, 8.0], "SampleCount": [3.0, 1.0]}
    assert [r.value for r in period_rollup(base, 60).collect()] == [8.0]


def test_lookback_rollup_equals_lookback_then_rollup(spark):
    rows = []
    for i in range(200):
        rows.append(sample(f"i-{i % 3}", ["CPUUtilization", "NetworkIn"][i % 2], minutes(i * 3 % 500), float(i),
                           received=minutes(i * 3 % 500 + (i % 5) * 10)))
    df = samples(spark, rows)
    for stat in ["Maximum", "Average", "SampleCount"]:
        a = lookback_rollup(df, NOW, 24, 0, 30, stat)
        b = period_rollup(lookback_samples(df, NOW, 24, 0), 30, stat)
        assert sorted(a.collect()) == sorted(b.collect())


def _datapoints(spark, rows):
    return spark.createDataFrame(rows, "instance_id string, metric_name string, period_start timestamp, value double")


def test_inner_alignment_keeps_periods_with_every_metric(spark):
    t1, t2, t3 = minutes(0), minutes(30), minutes(60)
    dp = _datapoints(spark, [("i-a", "CPUUtilization", t1, 1.0), ("i-a", "CPUUtilization", t2, 2.0),
                             ("i-a", "NetworkIn", t2, 5.0), ("i-a", "NetworkIn", t3, 6.0),
                             ("i-b", "CPUUtilization", t1, 1.0), ("i-b", "NetworkIn", t2, 1.0)])
    inner = align_metrics(dp, "inner").collect()
    assert len(inner) == 1
    row = inner[0]
    assert (row.instanceid, row.timestamp.replace(tzinfo=None), row.cpuutilization, row.networkin, row.diskreadops) == (
        "i-a", t2.replace(tzinfo=None), 2.0, 5.0, None)
    outer = align_metrics(dp, "outer")
    assert outer.count() == 5
    full = outer.where(F.col("cpuutilization").isNotNull() & F.col("networkin").isNotNull())
    assert sorted(full.collect()) == sorted(inner)


def test_json_and_parquet_feeds_read_alike(spark, scratch_dir):
    from fleetlens.sources.samples import read_samples

    df = samples(spark, [sample("i-a", "CPUUtilization", minutes(5), 1.5, received=minutes(11.25)),
                         sample("i-a", "NetworkIn", minutes(5), None)])
    df.write.json(f"{scratch_dir}/json", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    df.write.parquet(f"{scratch_dir}/parquet")
    assert sorted(read_samples(spark, f"{scratch_dir}/json", "json").collect()) == sorted(df.collect())
    assert sorted(read_samples(spark, f"{scratch_dir}/parquet").collect()) == sorted(df.collect())


def test_rollup_matches_plain_python_on_random_feeds(spark):
    import math
    import random

    rng = random.Random(3)
    metrics = ["CPUUtilization", "NetworkIn", "cpuutilization"]
    rows = []
    for _ in range(600):
        ts = minutes(rng.randint(-120, 24 * 60 + 30) / 2)
        value = rng.choice([None, float("nan")] + [float(rng.randint(0, 50))] * 8)
        unit = rng.choice(["Percent", "Bytes", None]) if rng.random() < 0.1 else None
        row = sample(f"i-{rng.randint(0, 3)}", rng.choice(metrics), ts, value,
                     received=ts + dt.timedelta(minutes=rng.randint(1, 300)), unit=unit)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)  # an exact copy
    df = samples(spark, rows)
    lo, hi = NOW - dt.timedelta(hours=24), NOW
    units = {"CPUUtilization": "Percent", "NetworkIn": "Bytes"}
    latest = {}
    for iid, ns, metric, unit, ts, value, received in rows:
        if ns != "AWS/EC2" or metric not in units or units[metric] != unit or value is None or math.isnan(value):
            continue
        if not (lo <= ts < hi) or received > NOW:
            continue
        key = (iid, metric, ts)
        if key not in latest or (received, value) > latest[key]:
            latest[key] = (received, value)
    for stat, fn in [("Maximum", max), ("Minimum", min), ("Sum", sum), ("SampleCount", len),
                     ("Average", lambda v: sum(v) / len(v))]:
        groups = {}
        for (iid, metric, ts), (_, value) in latest.items():
            start = ts - dt.timedelta(minutes=ts.minute % 30, seconds=ts.second, microseconds=ts.microsecond)
            groups.setdefault((iid, metric, start.replace(tzinfo=None)), []).append(value)
        expected = {k: float(fn(v)) for k, v in groups.items()}
        got = {(r.instance_id, r.metric_name, r.period_start): r.value
               for r in lookback_rollup(df, NOW, 24, 0, 30, stat).collect()}
        assert set(got) == set(expected)
        assert all(math.isclose(got[k], expected[k], rel_tol=1e-12) for k in got)


def test_alignment_matches_plain_python_on_random_datapoints(spark):
    import random

    from fleetlens.schemas import METRIC_COLUMNS, METRIC_NAMES

    rng = random.Random(5)
    points = {}
    for iid in ["i-a", "i-b", "i-c", "i-d"]:
        names = rng.sample(METRIC_NAMES, rng.randint(1, 4))
        for k in range(12):
            for name in names:
                if rng.random() < 0.8:
                    points[(iid, name, minutes(30 * k).replace(tzinfo=None))] = float(rng.randint(0, 9))
    dp = _datapoints(spark, [(i, n, t, v) for (i, n, t), v in points.items()])
    present = {}
    for (iid, name, t) in points:
        present.setdefault(iid, set()).add(name)
    rows = {}
    for (iid, name, t), v in points.items():
        rows.setdefault((iid, t), {})[name.lower()] = v
    outer = {k: tuple(r.get(c) for c in METRIC_COLUMNS) for k, r in rows.items()}
    inner = {k: v for k, v in outer.items()
             if {n for n in METRIC_NAMES if rows[k].get(n.lower()) is not None} == present[k[0]]}
    for how, expected in (("outer", outer), ("inner", inner)):
        got = {(r.instanceid, r.timestamp): tuple(r[c] for c in METRIC_COLUMNS)
               for r in align_metrics(dp, how).collect()}
        assert got == expected


def test_several_look_backs_share_one_shuffle(spark):
    rows = [sample("i-a", "CPUUtilization", minutes(0), 9.0),
            sample("i-a", "CPUUtilization", minutes(0), 2.0, received=minutes(1500)),  # known to the second run only
            sample("i-a", "CPUUtilization", minutes(10), 4.0),
            sample("i-a", "CPUUtilization", minutes(1450), 7.0)]
    runs = [minutes(1440), minutes(2880)]
    together = lookback_rollups(samples(spark, rows), runs)
    assert together._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r[3:]) for r in together.collect()} == {(9.0, 4.0), (None, 7.0)}
    for i, now in enumerate(runs):
        alone = lookback_rollup(samples(spark, rows), now)
        part = together.where(f"run_{i} is not null").select("instance_id", "metric_name", "period_start", f"run_{i}")
        assert sorted(map(tuple, part.collect())) == sorted(map(tuple, alone.collect()))
