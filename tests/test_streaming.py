import datetime as dt
import os

from fleetlens.sources import benchmarks as bench
from fleetlens.streaming.ingest import landed_state, run_benchmark_ingest, run_samples_ingest
from fleetlens.streaming.peaks import current_peaks, run_peak_usage
from fleetlens.streaming.refresh import closed_periods_batch, run_late_side_output, run_refresh
from tests.builders import docs, minutes, sample, samples
from tests.test_network import body


def feed(rows):
    """Samples in receive order, split into arrival files of three rows."""
    ordered = sorted(rows, key=lambda r: r[6])
    return [ordered[i:i + 3] for i in range(0, len(ordered), 3)]


def write_files(spark, folder, batches, start=0):
    for i, batch in enumerate(batches):
        samples(spark, batch).coalesce(1).write.parquet(f"{folder}/f{start + i:04d}")


def made_up_rows():
    rows = []
    for k in range(60):
        ts = minutes(10 * k)
        rows.append(sample("i-a", "CPUUtilization", ts, float(k % 7), received=ts + dt.timedelta(minutes=7)))
        rows.append(sample("i-b", "NetworkIn", ts, float(k), received=ts + dt.timedelta(minutes=9)))
    rows.append(sample("i-a", "CPUUtilization", minutes(20), 0.5, received=minutes(95)))     # revision, counted
    rows.append(sample("i-a", "CPUUtilization", minutes(40), 99.0, received=minutes(400)))   # too late
    rows.append(sample("i-a", "CPUUtilization", minutes(40), 99.0, received=minutes(400)))   # its copy
    rows.append(sample("i-a", "CPUUtilization", minutes(50), float("nan")))
    return rows


def test_refresh_equals_batch_and_survives_restart(spark, scratch_dir):
    rows = made_up_rows()
    batches = feed(rows)
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    os.makedirs(src)
    half = len(batches) // 2
    write_files(spark, src, batches[:half])
    run_refresh(spark, f"{src}/*", out, ck, max_files_per_trigger=2)
    write_files(spark, src, batches[half:], start=half)
    run_refresh(spark, f"{src}/*", out, ck, max_files_per_trigger=2)
    got = spark.read.parquet(out)
    expected = closed_periods_batch(samples(spark, rows))
    assert got.count() == got.dropDuplicates(["instance_id", "metric_name", "period_start"]).count()
    assert sorted(got.collect()) == sorted(expected.collect())
    first = [r.value for r in got.where("instance_id = 'i-a'").orderBy("period_start").collect()][:2]
    assert first == [1.0, 5.0]  # the revision to 0.5 replaces 2.0; the late 99.0 does not count


def test_late_side_output_keeps_each_row_once(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    write_files(spark, src, feed(made_up_rows()))
    run_late_side_output(spark, f"{src}/*", f"{scratch_dir}/late", f"{scratch_dir}/ck", max_files_per_trigger=3)
    late = spark.read.parquet(f"{scratch_dir}/late").collect()
    assert [(r.ts.replace(tzinfo=None), r.value) for r in late] == [(minutes(40).replace(tzinfo=None), 99.0)]


def test_samples_ingest_is_idempotent_across_restarts(spark, scratch_dir):
    rows = made_up_rows() + [("i-c", "AWS/EC2", "DiskReadOps", None, minutes(0), 1.0, minutes(3))]
    batches = feed(rows)
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    write_files(spark, src, batches[:5])
    args = (f"{src}/*", f"{scratch_dir}/clean", f"{scratch_dir}/quarantine", f"{scratch_dir}/ck")
    run_samples_ingest(spark, *args, max_files_per_trigger=2)
    write_files(spark, src, batches[:3], start=100)  # the same rows arrive again, much later
    write_files(spark, src, batches[5:], start=5)
    run_samples_ingest(spark, *args, max_files_per_trigger=2)
    clean = spark.read.parquet(f"{scratch_dir}/clean").drop("batch_id")
    usable = samples(spark, rows).where("value is not null and not isnan(value) and unit is not null").distinct()
    assert clean.count() == usable.count()
    assert sorted(clean.select(*usable.columns).collect()) == sorted(usable.collect())
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine").drop("batch_id")
    assert quarantined.count() == 2


def test_peak_stream_restart(spark, scratch_dir):
    rows = made_up_rows()
    batches = feed(rows)
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    write_files(spark, src, batches[:4])
    args = (f"{src}/*", f"{scratch_dir}/current", f"{scratch_dir}/ck")
    run_peak_usage(spark, *args, max_files_per_trigger=1)
    write_files(spark, src, batches[4:], start=4)
    run_peak_usage(spark, *args, max_files_per_trigger=3)
    rows = current_peaks(spark, f"{scratch_dir}/current").collect()
    peaks = {r.instance_id: (r.max_cpu, r.last_ts.replace(tzinfo=None)) for r in rows}
    assert len(rows) == len(peaks)
    assert peaks == {"i-a": (99.0, minutes(590).replace(tzinfo=None))}


def test_benchmark_ingest_matches_batch_landing(spark, scratch_dir):
    uploads = [("a", "network/2026/11/02/m5.large.json", minutes(0), body([1e9])),
               ("a", "network/2026/11/02/m5.large.json", minutes(5), body([2e9])),
               ("a", "network/2026/11/02/t2.micro.json", minutes(1), body([3e9])),
               ("a", "network/2026/11/02/t2.micro.json", minutes(9), "{broken"),  # made-up broken upload
               ("a", "network/2026/11/03/m5.large.json", minutes(2), body([4e9]))]
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    for i, u in enumerate(sorted(uploads, key=lambda u: u[2])):
        docs(spark, [u]).write.parquet(f"{src}/u{i:03d}")
    args = (f"{src}/*", f"{scratch_dir}/landed", f"{scratch_dir}/quarantine", f"{scratch_dir}/ck")
    run_benchmark_ingest(spark, *args, max_files_per_trigger=2)
    run_benchmark_ingest(spark, *args, max_files_per_trigger=2)
    landed = spark.read.parquet(f"{scratch_dir}/landed")
    assert landed.count() == landed.select("account_id", "object_key").distinct().count()
    state = sorted(landed_state(spark, f"{scratch_dir}/landed").collect())
    assert state == sorted(bench.runs_from_docs(docs(spark, uploads)).collect())
    assert len(state) == 2


def test_sample_behind_the_watermark_leaves_a_closed_period_unchanged(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    os.makedirs(src)
    first = [sample("i-a", "CPUUtilization", minutes(m), v, received=minutes(m + 5))
             for m, v in [(0, 10.0), (10, 20.0), (400, 1.0), (700, 2.0)]]
    write_files(spark, src, [first])
    run_refresh(spark, f"{src}/*", out, ck)
    before = {r.period_start: r.value for r in spark.read.parquet(out).collect()}
    assert before[minutes(0).replace(tzinfo=None)] == 20.0
    # A higher value for the closed first period, arriving (out of order) after it was appended.
    late = [sample("i-a", "CPUUtilization", minutes(15), 95.0, received=minutes(40))]
    write_files(spark, src, [late], start=1)
    run_refresh(spark, f"{src}/*", out, ck)
    after = spark.read.parquet(out).collect()
    assert len(after) == len(before)
    assert {r.period_start: r.value for r in after} == before


def test_refresh_keeps_only_the_samples_of_open_periods(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    rows = [sample("i-a", "CPUUtilization", minutes(m), 1.0, received=minutes(m + 5)) for m in range(0, 600, 10)]
    os.makedirs(src)
    write_files(spark, src, [rows])
    run_refresh(spark, f"{src}/*", out, ck)
    assert spark.read.parquet(out).count() == 13  # the periods that end by minute 590 - 180
    assert not os.path.exists(f"{ck}/state")
    assert spark.read.parquet(f"{ck}/waiting/0").count() == 60 - 13 * 3
