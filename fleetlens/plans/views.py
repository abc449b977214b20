"""Expose the datasets and reports under stable names in the session catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.plans import collect, limits, network, prices, reports
from fleetlens.session import run_dir

VIEW_NAMES = ["metrics", "prices", "network", "limits", "peak_report", "percentile_report", "network_report"]


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the four datasets and three reports as temporary views.

    ``metrics``, ``prices``, ``network`` and ``limits`` are published first
    and the views read the written data; the reports are views over their
    plans, and the two usage reports read the published metrics. Returns one
    row per view name with the number of rows it returns.
    """
    stored = run_dir(spark, "metrics")
    views = {
        "metrics": collect.collect_metrics(spark, root, out=stored),
        "prices": prices.load_prices(spark, root),
        "network": network.land_benchmarks(spark, root),
        "limits": limits.load_limits(spark, root),
        "peak_report": reports.peak_report(spark, root, metrics=stored),
        "percentile_report": reports.percentile_report(spark, root, metrics=stored),
        "network_report": network.network_report(spark, root),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
        for name in VIEW_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)
