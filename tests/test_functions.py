import pytest
from pyspark.sql import functions as F

from fleetlens.functions.percentiles import approx_percentile, exact_percentile
from fleetlens.functions.rates import iops, network_rate
from fleetlens.functions.regions import LOCATION_REGIONS, location_region, zone_region
from fleetlens.functions.tags import ebs_backed, first_tag_value, tag_string, volume_ids, volume_string
from fleetlens.functions.text import number_text, text_double, text_flag, text_timestamp
from fleetlens.functions.timefn import lookback_bounds, period_start, run_folder, utc_instant
from tests.conftest import utc

TAGS = "tags array<struct<Key:string,Value:string>>"


def test_tag_string_cleans_and_joins_in_order(spark):
    df = spark.createDataFrame([([("Name", "web,01"), ("aws:env", "pr/od")],)], TAGS)
    assert df.select(tag_string(F.col("tags"))).first()[0] == "Name:web 01 | awsenv:prod"


def test_tag_string_drops_non_ascii_tabs_and_keeps_padding(spark):
    df = spark.createDataFrame([([(" k\t", "Zürich *x_y.z-1")],)], TAGS)
    assert df.select(tag_string(F.col("tags"))).first()[0] == " k:Zrich *x_y.z-1"


def test_tag_string_empty_and_null(spark):
    df = spark.createDataFrame([([],), (None,)], TAGS)
    assert [r[0] for r in df.select(tag_string(F.col("tags"))).collect()] == ["", ""]


def test_volume_ids_skip_nulls_and_join(spark):
    schema = "bdm array<struct<DeviceName:string,Ebs:struct<VolumeId:string>>>"
    df = spark.createDataFrame([([("a", ("vol-1",)), ("b", None), ("c", ("vol-2",))],), (None,), ([],)], schema)
    out = df.select(volume_string(volume_ids(F.col("bdm")))).collect()
    assert [r[0] for r in out] == ["vol-1 | vol-2", "", ""]


def test_ebs_flag(spark):
    df = spark.createDataFrame([("ebs",), ("instance-store",), (None,), ("EBS",)], "r string")
    assert [r[0] for r in df.select(ebs_backed(F.col("r"))).collect()] == [True, False, False, False]


def test_first_tag_value(spark):
    df = spark.createDataFrame([([("env", "x"), ("team", "a"), ("team", "b")],), ([("Team", "z")],), (None,)], TAGS)
    out = [r[0] for r in df.select(first_tag_value(F.col("tags"), "team", "(none)")).collect()]
    assert out == ["a", "(none)", "(none)"]


def test_regions(spark):
    assert len(LOCATION_REGIONS) == 18
    df = spark.createDataFrame([("US East (N. Virginia)", "us-east-1a"), ("EU (Stockholm)", "eu-north-1b"),
                                ("us east (n. virginia)", "")], "loc string, az string")
    out = df.select(location_region(F.col("loc")), zone_region(F.col("az"))).collect()
    assert [tuple(r) for r in out] == [("us-east-1", "us-east-1"), (None, "eu-north-1"), (None, "")]


def test_rates_follow_report_formulas(spark):
    df = spark.createDataFrame([(600.0, 1200.0, 7864320.0, 15728640.0), (600.0, None, None, 1.0)],
                               "r double, w double, i double, o double")
    out = df.select(iops(F.col("r"), F.col("w")), network_rate(F.col("i"), F.col("o"))).collect()
    assert tuple(out[0]) == (30.0, 3.0)
    assert tuple(out[1]) == (None, None)


def test_text_conversions(spark):
    df = spark.createDataFrame([("9.5", "1,000", "True", "2026-10-27 14:30:00+00:00"),
                                ("nan", "x", "false", "2026-10-27 14:30:00.5+00:00"),
                                ("abc", None, "TRUE", "bad")], "n string, c string, b string, t string")
    out = df.select(text_double(F.col("n")), number_text(F.col("c")), text_flag(F.col("b")),
                    text_timestamp(F.col("t"))).collect()
    assert [r[0] for r in out] == [9.5, None, None]
    assert [r[1] for r in out] == [1000.0, None, None]
    assert [r[2] for r in out] == [True, False, True]
    assert out[0][3] == utc(2026, 10, 27, 14, 30).replace(tzinfo=None)
    assert out[1][3].microsecond == 500000
    assert out[2][3] is None


def test_period_start_is_epoch_aligned(spark):
    df = spark.createDataFrame([(utc(2026, 11, 2, 0, 29, 59, 999999),), (utc(2026, 11, 2, 0, 30),)], "ts timestamp")
    out = [r[0] for r in df.select(period_start(F.col("ts"), 30)).collect()]
    assert [o.minute for o in out] == [0, 30]


def test_lookback_bounds_cut_to_seconds():
    lo, hi = lookback_bounds(utc(2026, 11, 9, 0, 0, 0, 123456), 120, 0)
    assert lo == utc(2026, 11, 4) and hi == utc(2026, 11, 9)
    assert run_folder("2026-11-09T00:00:00Z") == "2026/11/09"
    assert utc_instant(None) == utc(2026, 11, 9)


def test_exact_percentile_is_nearest_rank(spark):
    df = spark.range(1, 21).select(F.col("id").cast("double").alias("x"))
    assert df.agg(exact_percentile("x", 0.95)).first()[0] == 19.0
    assert df.agg(approx_percentile("x", 0.95)).first()[0] == 19.0


@pytest.mark.parametrize("n", [1, 7, 400, 1000])
def test_approx_percentile_rank_within_one_percent(spark, n):
    import math
    df = spark.range(n).select(((F.col("id") * 7919) % n).cast("double").alias("x"))
    value = df.agg(approx_percentile("x", 0.95)).first()[0]
    rank = value + 1
    assert abs(rank - math.ceil(0.95 * n)) <= max(1, 0.01 * n)


def test_tag_string_matches_plain_python_on_random_tags(spark):
    import random
    import re

    rng = random.Random(7)
    alphabet = "abcXYZ09 ,|:/\\\"'\t-_*.éü界😀"

    def text():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))

    def expected(tags):
        if not tags:
            return ""
        clean = [re.sub(r"[^a-zA-Z0-9 \-_*.]", "", (t or "").replace(",", " ")) for pair in tags for t in pair]
        return " | ".join(f"{clean[i]}:{clean[i + 1]}" for i in range(0, len(clean), 2))

    cases = [[(text(), text()) for _ in range(rng.randint(0, 5))] for _ in range(300)] + [None, [(None, "v")]]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, " + TAGS)
    got = {r.i: r.s for r in df.select("i", tag_string(F.col("tags")).alias("s")).collect()}
    assert all(got[i] == expected(c) for i, c in enumerate(cases))
