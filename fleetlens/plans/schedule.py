"""Scheduled collection into lasting tables, and the reports over what they hold.

The store is a folder that all executors share. Any session that opens it has the tables
``metrics``, ``prices``, ``network`` and ``limits`` and the reports under their names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.functions.timefn import DEFAULT_NOW, utc_instant
from fleetlens.operators import usage
from fleetlens.operators.offers import on_demand_offers
from fleetlens.operators.rollup import lookback_rollups
from fleetlens.plans.collect import metrics_plan
from fleetlens.plans.limits import latest_limits
from fleetlens.plans.network import landed_runs, throughput_report
from fleetlens.plans.prices import prices
from fleetlens.session import run_dir, use_utc
from fleetlens.sources.store import publish, stored_tables
from fleetlens.sources.tables import SAMPLES, read_table

#: Midnights of the last seven days up to the default run time.
DAILY_RUNS = tuple(DEFAULT_NOW - dt.timedelta(days=d) for d in range(6, -1, -1))


#: Runs whose samples are rolled up together; each adds two numbers to every sample time held in memory.
RUNS_AT_ONCE = 8


def run_datapoints(spark: SparkSession, root: str, runs: Sequence[dt.datetime]) -> Iterator[tuple[dt.datetime, DataFrame]]:
    """Each run time with the period datapoints of its look-back; runs near each other share one pass over the samples."""
    use_utc(spark)
    ordered = sorted(set(runs))
    for at in range(0, len(ordered), RUNS_AT_ONCE):
        group, path = ordered[at:at + RUNS_AT_ONCE], run_dir(spark, "datapoints")
        lookback_rollups(read_table(spark, root, SAMPLES), group).write.parquet(path)
        stored = spark.read.parquet(path)
        for i, instant in enumerate(group):
            yield instant, stored.select("instance_id", "metric_name", "period_start", F.col(f"run_{i}").alias("value")).where(
                "value is not null")


def collect_run(spark: SparkSession, root: str, store: str, now: dt.datetime | str | None = None, **params) -> None:
    """Collect the metrics of one run into the store; a rerun replaces what the same run stored before."""
    instant = utc_instant(now)
    publish(metrics_plan(spark, root, now=instant, **params), store, "metrics", part=instant.isoformat())


def refresh_references(spark: SparkSession, root: str, store: str, ids: Sequence[str] | None = None) -> None:
    """Replace the stored prices, benchmark runs and service limits (of the checks ``ids``) by the current ones."""
    use_utc(spark)
    publish(prices(spark, root), store, "prices")
    publish(landed_runs(spark, root), store, "network")
    publish(latest_limits(spark, root, list(ids) if ids is not None else None), store, "limits")


def open_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """Register the stored tables and the reports over them as views of the session; return them by name."""
    use_utc(spark)
    views = stored_tables(spark, store)
    if {"metrics", "prices"} <= set(views):
        offers = on_demand_offers(views["prices"])
        views["peak_report"] = usage.peak_report(views["metrics"], offers)
        views["percentile_report"] = usage.percentile_report(views["metrics"], offers)
    if "network" in views:
        views["network_report"] = throughput_report(views["network"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def scheduled_refresh(spark: SparkSession, root: str, runs: Sequence[dt.datetime | str] = DAILY_RUNS,
                      ids: Sequence[str] | None = None, store: str | None = None) -> DataFrame:
    """Collect once per run time into the store, refresh the other tables, and report from all that is stored.

    Periods that several runs cover are stored once per run. Returns the under-used instances
    over all runs: one that any run saw at or above the threshold is not among them.
    """
    store = store or run_dir(spark, "store")
    for instant, datapoints in run_datapoints(spark, root, [utc_instant(run) for run in runs]):
        collect_run(spark, root, store, instant, datapoints=datapoints)
    refresh_references(spark, root, store, ids)
    return open_store(spark, store)["peak_report"]
