import os

import pytest

from fleetlens.plans import reports, schedule
from fleetlens.sources.store import publish, stored_tables


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def test_one_run_equals_the_peak_report(spark, root):
    assert rows(schedule.scheduled_refresh(spark, root, runs=["2026-11-09"])) == rows(reports.peak_report(spark, root))


def test_order_and_repeats_of_runs_change_nothing(spark, root, scratch_dir):
    days = ["2026-11-05", "2026-11-07", "2026-11-09"]
    once = rows(schedule.scheduled_refresh(spark, root, days, store=f"{scratch_dir}/a"))
    assert rows(schedule.scheduled_refresh(spark, root, [*days[::-1], days[1]], store=f"{scratch_dir}/b")) == once != []


def test_a_part_replaces_only_itself(spark, scratch_dir):
    table = lambda text, **more: spark.createDataFrame([(text, *more.values())], ["x", *more])
    for part, df in [("1", table("old")), ("2", table("kept")), ("1", table("new", y=5))]:
        publish(df, scratch_dir, "t", part)
    stored = stored_tables(spark.newSession(), scratch_dir)
    assert sorted(map(tuple, stored["t"].select("x", "y").collect())) == [("kept", None), ("new", 5)]
    assert stored_tables(spark, f"{scratch_dir}/none") == {}
