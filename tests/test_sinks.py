import datetime as dt
import glob

from pyspark.sql import functions as F

from fleetlens.schemas import METRICS_SCHEMA
from fleetlens.sources.prices import write_prices
from fleetlens.sources.sinks import read_metrics, read_quoted_csv, write_metrics, write_quoted_csv
from tests.builders import minutes


def metric_row(iid, region, cpu, statistic="Maximum"):
    return (minutes(0), minutes(0), "000000000001", region + "a", iid, "m5.large", "", True, "", minutes(0),
            minutes(0), cpu, None, None, None, None, None, None, statistic, dt.date(2026, 11, 9), region,
            dt.date(2026, 11, 4), dt.date(2026, 11, 9))


def test_metrics_rerun_replaces_only_its_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/metrics"
    first = spark.createDataFrame([metric_row("i-a", "us-east-1", 1.0), metric_row("i-b", "eu-west-1", 2.0)],
                                  METRICS_SCHEMA)
    write_metrics(first, path)
    rerun = spark.createDataFrame([metric_row("i-c", "us-east-1", 3.0)], METRICS_SCHEMA)
    write_metrics(rerun, path)
    rows = sorted((r.region, r.instanceid) for r in read_metrics(spark, path).collect())
    assert rows == [("eu-west-1", "i-b"), ("us-east-1", "i-c")]
    files = glob.glob(f"{path}/statistic=Maximum/run_date=2026-11-09/region=*/start_date=*/end_date=*/*.parquet")
    assert files and all(f.endswith(".gz.parquet") for f in files)


def test_price_load_replaces_previous_load(spark, scratch_dir):
    path = f"{scratch_dir}/prices"
    write_prices(spark.range(3).withColumn("sku", F.lit("old")), path)
    write_prices(spark.range(1).withColumn("sku", F.lit("new")), path)
    assert [r.sku for r in spark.read.parquet(path).collect()] == ["new"]


def test_quoted_csv_replace_and_nulls(spark, scratch_dir):
    path = f"{scratch_dir}/limits"
    df = spark.createDataFrame([("a", "", None)], "x string, y string, z string")
    write_quoted_csv(df, path)
    write_quoted_csv(df.withColumn("x", F.lit("b")), path)
    back = read_quoted_csv(spark, path, "x string, y string, z string").collect()
    assert [tuple(r) for r in back] == [("b", "", None)]
    lines = [line for p in glob.glob(f"{path}/part-*") for line in open(p).read().splitlines()]
    assert [line for line in lines if line != '"x","y","z"'] == ['"b","",']
    assert all(open(p).readline().rstrip("\n") == '"x","y","z"' for p in glob.glob(f"{path}/part-*"))
