import os

import pyarrow as pa
import pyarrow.parquet as pq

from fleetlens.operators.usage import peak_usage
from fleetlens.schemas import METRICS_ROW_COLUMNS
from fleetlens.sources.legacy import import_archive, metrics_as_archive_text, read_archive_files

BASE_COLUMNS = ["CPUUtilization", "timestamp", "humanReadableTimestamp", "accountId", "az", "instanceId",
                "instanceType", "instanceTags", "ebsBacked", "volumeIds", "instanceLaunchTime",
                "humanReadableInstanceLaunchTime", "NetworkIn", "NetworkOut", "DiskReadOps", "DiskWriteOps"]
PATH = "metrics/Maximum/2026/10/05/us-east-1-[2026-09-30]-[2026-10-05].parquet"


def archive_row(cpu, ts="2026-10-01 00:30:00+00:00", flag="True", credits=None):
    # Made-up archive row, every value as text.
    row = [cpu, ts, ts, "000000000001", "us-east-1a", "i-0001", "m5.large", "a:b | c:d", flag, "vol-1",
           "2026-01-01 00:00:00+00:00", "2026-01-01 00:00:00+00:00", "100.0", "nan", "600.0", "0.0"]
    if credits is not None:
        row += list(credits)
    return row


def archive_df(spark, rows, path=PATH, credits=False):
    cols = BASE_COLUMNS + (["CPUCreditBalance", "CPUSurplusCreditBalance"] if credits else [])
    schema = ", ".join(f"`{c}` string" for c in ["source_file"] + cols)
    return spark.createDataFrame([[path] + r for r in rows], schema)


def test_import_types_partitions_and_text_numbers(spark):
    rows = [archive_row("9.5"), archive_row("85.0", ts="2026-10-01 01:00:00+00:00"),
            archive_row("nan", ts="2026-10-01 01:30:00+00:00", flag="false")]
    typed = import_archive(archive_df(spark, rows))
    first = typed.orderBy("timestamp").first()
    assert (first.statistic, str(first.run_date), first.region, str(first.start_date), str(first.end_date)) == (
        "Maximum", "2026-10-05", "us-east-1", "2026-09-30", "2026-10-05")
    assert first.ebsbacked is True and first.networkout is None and first.cpucreditbalance is None
    assert peak_usage(typed).first().maxcpu == 85.0


def test_text_layout_round_trip(spark):
    rows = [archive_row("9.5"), archive_row("nan", ts="2026-10-01 01:00:00+00:00", flag="false")]
    typed = import_archive(archive_df(spark, rows))
    text = metrics_as_archive_text(typed)
    assert text.orderBy("timestamp").first().timestamp == "2026-10-01 00:30:00+00:00"
    back = import_archive(text.selectExpr(f"'{PATH}' as source_file", "*"))
    assert sorted(back.select(*METRICS_ROW_COLUMNS).collect()) == sorted(typed.select(*METRICS_ROW_COLUMNS).collect())


def test_reading_dated_files_with_differing_columns(spark, scratch_dir):
    def write(rel, rows, credits):
        cols = BASE_COLUMNS + (["CPUCreditBalance", "CPUSurplusCreditBalance"] if credits else [])
        table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)})
        os.makedirs(os.path.dirname(f"{scratch_dir}/{rel}"), exist_ok=True)
        pq.write_table(table, f"{scratch_dir}/{rel}")

    write(PATH, [archive_row("1.0")], credits=False)
    write("metrics/Average/2026/10/06/eu-west-1-[2026-10-01]-[2026-10-06].parquet",
          [archive_row("2.0", credits=("5.0", "nan"))], credits=True)
    files = read_archive_files(spark, f"{scratch_dir}/metrics")
    typed = {r.statistic: r for r in import_archive(files).collect()}
    assert set(typed) == {"Maximum", "Average"}
    assert typed["Maximum"].cpucreditbalance is None
    assert typed["Average"].cpucreditbalance == 5.0 and typed["Average"].region == "eu-west-1"
