"""Command-line entry point: run a job over a folder of input tables.

Examples::

    python -m fleetlens collect --root /data/fleet --out /data/metrics \\
        --statistic Maximum --period 30 --start 120 --end 0
    python -m fleetlens report peak --root /data/fleet --metrics /data/metrics --out /data/reports/peak
    python -m fleetlens prices --file /data/price-list.csv --out /data/prices
    python -m fleetlens archive --files /data/old-metrics --out /data/metrics
    python -m fleetlens refresh --root /data/fleet --store /data/store
    python -m fleetlens report peak --store /data/store
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import archive, collect, limits, network, prices, reports, schedule
from fleetlens.session import build_session

USAGE_REPORTS = {
    "peak": reports.peak_report,
    "p95": reports.percentile_report,
    "p95-exact": reports.percentile_report_exact,
}
REPORTS = USAGE_REPORTS | {
    "network": network.network_report,
    "peak-archive": archive.peak_report_legacy,
    "p95-archive": archive.percentile_report_legacy,
}
# Reports over lasting tables, with the names of their views.
STORED_REPORTS = {"peak": "peak_report", "p95": "percentile_report", "network": "network_report"}


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="fleetlens", description=__doc__.split("\n")[0])
    sub = top.add_subparsers(dest="command", required=True)

    def job(name: str, help_text: str, source: str | None = None, source_help: str = "") -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        inputs = p.add_mutually_exclusive_group(required=True) if source else p
        inputs.add_argument("--root", required=not source, help="folder holding <table>.parquet inputs")
        if source:
            inputs.add_argument(source, help=source_help)
        p.add_argument("--out", help="output folder (default: under spark.checkpoint.dir)")
        p.add_argument("--master", help="Spark master, when not set by spark-submit")
        return p

    c = job("collect", "build the metrics table (partitioned gzip Parquet)")
    c.add_argument("--statistic", default="Maximum", choices=["Maximum", "Minimum", "Average", "Sum", "SampleCount"])
    c.add_argument("--period", type=int, default=30, choices=[1, 5, 10, 30, 60], help="minutes")
    c.add_argument("--start", type=float, default=120, help="hours before now")
    c.add_argument("--end", type=float, default=0, help="hours before now")
    c.add_argument("--now", help="run instant, ISO 8601 (default: the clock)")
    job("prices", "load the price list into the prices table", "--file", "the price list as a CSV file")
    checks = {"nargs": "+", "metavar": "ID", "help": "service-limit checks to publish (default: all known ones)"}
    job("limits", "publish the latest service-limit snapshot").add_argument("--checks", **checks)
    job("archive", "import old text metrics into the metrics table", "--files", "folder of archived metrics files")
    f = job("refresh", "collect a run into lasting tables and refresh prices, network and limits there")
    f.add_argument("--store", required=True, help="folder of the lasting tables")
    f.add_argument("--now", help="run instant, ISO 8601 (default: the clock)")
    f.add_argument("--checks", **checks)
    job("benchmarks", "land network benchmark documents")
    r = job("report", "run a report and write it as Parquet", "--store", "folder of lasting tables to report from")
    r.add_argument("name", choices=sorted(REPORTS))
    source = r.add_mutually_exclusive_group()
    source.add_argument("--metrics", help="stored metrics folder that a usage report reads (default: build from raw data)")
    source.add_argument("--now", help="instant up to which a usage report looks back, ISO 8601 (default: the clock)")
    return top


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    clock = dt.datetime.now(dt.timezone.utc)
    if args.command == "collect":
        return collect.collect_metrics(spark, args.root, out=args.out, now=args.now or clock, statistic=args.statistic,
                                       period_minutes=args.period, start_hours=args.start, end_hours=args.end)
    if args.command == "prices":
        return prices.load_prices(spark, args.root, out=args.out, file=args.file)
    if args.command == "limits":
        return limits.load_limits(spark, args.root, out=args.out, ids=args.checks)
    if args.command == "archive":
        return archive.store_archive(spark, args.root, out=args.out, files=args.files)
    if args.command == "refresh":
        schedule.collect_run(spark, args.root, args.store, args.now or clock)
        schedule.refresh_references(spark, args.root, args.store, args.checks)
        return schedule.open_store(spark, args.store)["peak_report"]
    if args.command == "benchmarks":
        return network.land_benchmarks(spark, args.root, out=args.out)
    source = {}
    if args.store:
        if args.name not in STORED_REPORTS or args.metrics or args.now:
            raise SystemExit(f"--store serves the reports {', '.join(STORED_REPORTS)}, without --metrics and --now")
        return written(schedule.open_store(spark, args.store)[STORED_REPORTS[args.name]], args.out)
    if args.name in USAGE_REPORTS:
        source = {"metrics": args.metrics} if args.metrics else {"now": args.now or clock}
    elif args.metrics or args.now:
        raise SystemExit(f"--metrics and --now apply to the reports {', '.join(USAGE_REPORTS)} only")
    return written(REPORTS[args.name](spark, args.root, **source), args.out)


def written(result: DataFrame, out: str | None) -> DataFrame:
    if out:
        result.write.mode("overwrite").parquet(out)
    return result


def main(argv: Sequence[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(master=args.master)
    result = run(spark, args)
    if args.command == "report" and not args.out:
        result.show(truncate=False)
    return 0
