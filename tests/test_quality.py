from fleetlens.operators.quality import exact_dedup, late_rows, sample_reasons
from tests.builders import minutes, sample, samples


def test_every_row_gets_one_reason(spark):
    rows = [
        sample("i-a", "CPUUtilization", minutes(0), 1.0),
        sample("i-a", "CPUUtilization", minutes(0), 1.0),
        sample("i-a", "CPUUtilization", minutes(0), 1.0),
        sample("i-a", "CPUUtilization", minutes(0), 2.0, received=minutes(90)),
        sample("i-a", "mem_used_percent", minutes(0), 1.0, namespace="CWAgent"),
        sample("i-a", "cpuutilization", minutes(0), 1.0, unit="Percent"),
        sample("i-a", "NetworkIn", minutes(0), 1.0, unit="Kilobytes"),
        sample("i-a", "NetworkIn", minutes(5), None),
        sample("i-a", "NetworkIn", minutes(10), float("nan")),
        sample("i-a", "NetworkIn", minutes(10), float("nan")),
        sample("i-b", "DiskReadOps", minutes(0), 3.0),
    ]
    df = samples(spark, rows).union(spark.createDataFrame(
        [("i-c", "AWS/EC2", "DiskReadOps", None, minutes(0), 1.0, minutes(1))], df_schema()))
    counts = {r.reason: r.rows for r in sample_reasons(df).collect()}
    assert counts == {"repeated": 3, "other_namespace": 1, "unknown_metric": 3, "null_value": 1,
                      "nan_value": 1, "superseded": 1, "valid": 2}
    assert sum(counts.values()) == df.count()


def df_schema():
    from fleetlens.streaming.sources import SAMPLE_SCHEMA
    return SAMPLE_SCHEMA


def test_dedup_treats_nan_and_null_as_equal_and_keeps_revisions(spark):
    rows = [sample("i-a", "NetworkIn", minutes(10), float("nan"))] * 2 + [sample("i-a", "NetworkIn", minutes(5), None)] * 2
    rows += [sample("i-a", "CPUUtilization", minutes(0), 1.0), sample("i-a", "CPUUtilization", minutes(0), 2.0, received=minutes(99))]
    assert exact_dedup(samples(spark, rows)).count() == 4


def test_late_rows(spark):
    rows = [sample("i-a", "CPUUtilization", minutes(0), 1.0, received=minutes(61)),
            sample("i-a", "CPUUtilization", minutes(0), 1.0, received=minutes(61)),
            sample("i-a", "CPUUtilization", minutes(5), 1.0, received=minutes(65))]
    out = late_rows(samples(spark, rows)).collect()
    assert len(out) == 1 and out[0].lateness_s == 3660.0


def test_reasons_match_plain_python_on_a_random_feed(spark):
    import math
    import random

    rng = random.Random(9)
    units = {"CPUUtilization": "Percent", "NetworkIn": "Bytes"}
    rows = []
    for _ in range(500):
        metric = rng.choice(["CPUUtilization", "NetworkIn", "cpuutilization"])
        row = (f"i-{rng.randint(0, 2)}", rng.choice(["AWS/EC2"] * 9 + ["CWAgent"]), metric,
               rng.choice([units.get(metric, "Count")] * 8 + [None, "Kilobytes"]),
               minutes(rng.randint(0, 20) * 5), rng.choice([None, float("nan")] + [float(rng.randint(0, 3))] * 6),
               minutes(rng.randint(0, 20) * 5 + rng.randint(1, 3)))
        rows.extend([row] * rng.choice([1, 1, 1, 2, 3]))
    df = samples(spark, rows)

    def same_row(a, b):
        return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
                   for x, y in zip(a, b))

    distinct = []
    for r in rows:
        if not any(same_row(r, d) for d in distinct):
            distinct.append(r)
    expected = {"repeated": len(rows) - len(distinct)}
    candidates = []
    for iid, ns, metric, unit, ts, value, received in distinct:
        if ns != "AWS/EC2":
            reason = "other_namespace"
        elif metric not in units or units[metric] != unit:
            reason = "unknown_metric"
        elif value is None:
            reason = "null_value"
        elif math.isnan(value):
            reason = "nan_value"
        else:
            candidates.append((iid, metric, ts, received))
            continue
        expected[reason] = expected.get(reason, 0) + 1
    newest = {}
    for iid, metric, ts, received in candidates:
        newest[(iid, metric, ts)] = max(newest.get((iid, metric, ts), received), received)
    for iid, metric, ts, received in candidates:
        reason = "superseded" if received < newest[(iid, metric, ts)] else "valid"
        expected[reason] = expected.get(reason, 0) + 1
    expected = {k: v for k, v in expected.items() if v > 0}
    assert {r.reason: r.rows for r in sample_reasons(df).collect()} == expected


def test_dedup_holds_no_part_of_the_input_in_memory_before_the_shuffle(spark):
    plan = exact_dedup(samples(spark, [sample("i-a", "NetworkIn", minutes(5), 1.0)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
