"""Jobs over the archive of old text metrics files and the metrics exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.operators import usage
from fleetlens.plans.collect import metrics_plan
from fleetlens.plans.prices import offers_bound, on_demand_offers
from fleetlens.plans import sqlparts as sq
from fleetlens.schemas import METRICS_COLUMNS
from fleetlens.session import run_dir, use_utc
from fleetlens.sources.legacy import import_archive, metrics_as_archive_text, read_archive_files
from fleetlens.sources.sinks import read_metrics, read_quoted_csv, write_metrics, write_quoted_csv
from fleetlens.sources.tables import LEGACY_METRICS, read_table


def import_legacy_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows typed into the metrics layout, run partitions from each file path."""
    use_utc(spark)
    return import_archive(read_table(spark, root, LEGACY_METRICS))


def store_archive(spark: SparkSession, root: str | None, out: str | None = None, files: str | None = None) -> DataFrame:
    """Import archived metrics, from a folder of files or the table of ``root``, into a stored metrics table."""
    use_utc(spark)
    path = out or run_dir(spark, "metrics")
    write_metrics(import_archive(read_archive_files(spark, files)) if files else import_legacy_metrics(spark, root), path)
    return read_metrics(spark, path)


def latest_run_metrics(spark: SparkSession, root: str, statistic: str = "Maximum") -> DataFrame:
    """Only the newest run of one statistic per (account, region), so runs do not overlap."""
    rows = import_legacy_metrics(spark, root).where(F.col("statistic") == statistic)
    newest = rows.groupBy("accountid", "region").agg(F.max("run_date").alias("run_date"))
    return rows.join(newest, ["accountid", "region", "run_date"], "left_semi").select(*METRICS_COLUMNS)


def metrics_run_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many archived runs repeat each instance period."""
    return import_legacy_metrics(spark, root).groupBy("accountid", "instanceid", "timestamp").agg(
        F.count("*").alias("runs"),
        F.count_distinct("statistic").alias("statistics"),
        F.count_distinct("cpuutilization").alias("cpu_values"),
    )


def peak_report_legacy(spark: SparkSession, root: str, threshold: float = 60.0) -> DataFrame:
    """The peak report over the whole archive (all runs and statistics)."""
    return usage.peak_report(import_legacy_metrics(spark, root), on_demand_offers(spark, root), threshold,
                             offers_bound(spark, root))


def percentile_report_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Exact 95th-percentile report over the whole archive; overlapping runs count per run."""
    return usage.percentile_report(import_legacy_metrics(spark, root), on_demand_offers(spark, root),
                                   exact=True, offers_bound=offers_bound(spark, root))


def metrics_union(spark: SparkSession, root: str) -> DataFrame:
    """Archive history followed by newly collected metrics, matched by column name."""
    legacy = import_legacy_metrics(spark, root)
    current = metrics_plan(spark, root)
    return legacy.unionByName(current, allowMissingColumns=True).select(*METRICS_COLUMNS)


def metrics_as_strings(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table in the archive's all-text layout."""
    return metrics_as_archive_text(metrics_plan(spark, root))


def _csv_text(metrics: DataFrame) -> DataFrame:
    columns = []
    for field in metrics.schema.fields:
        col = F.col(field.name)
        kind = field.dataType.typeName()
        if kind == "timestamp":
            col = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        elif kind == "date":
            col = F.date_format(col, "yyyy-MM-dd")
        else:
            col = col.cast("string")
        columns.append(col.alias(field.name))
    return metrics.select(*columns)


def metrics_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the metrics table as quoted CSV with a header and return the file read as text."""
    path = out or run_dir(spark, "metrics-csv")
    write_quoted_csv(_csv_text(metrics_plan(spark, root)), path)
    return read_quoted_csv(spark, path).select(*METRICS_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names).
IMPORT_LEGACY_METRICS_SQL = sq.ARCHIVE_METRICS
LATEST_RUN_METRICS_SQL = f"""
SELECT m.* FROM ({sq.ARCHIVE_METRICS}) m
JOIN (SELECT accountid, region, max(run_date) AS run_date FROM ({sq.ARCHIVE_METRICS}) x
      WHERE statistic = 'Maximum' GROUP BY 1, 2) l USING (accountid, region, run_date)
WHERE m.statistic = 'Maximum'"""
METRICS_RUN_OVERLAP_SQL = f"""
SELECT accountid, instanceid, "timestamp", count(*) AS runs, count(DISTINCT statistic) AS statistics,
       count(DISTINCT cpuutilization) AS cpu_values
FROM ({sq.ARCHIVE_METRICS}) m GROUP BY 1, 2, 3"""
_ARCHIVE_PEAKS = sq.peak_usage(sq.ARCHIVE_METRICS)
PEAK_REPORT_LEGACY_SQL = sq.priced(_ARCHIVE_PEAKS, ["maxcpu", "maxiops", "maxnetwork"], sq.underused(_ARCHIVE_PEAKS))
PERCENTILE_REPORT_LEGACY_SQL = sq.priced(sq.exact_percentile_usage(sq.ARCHIVE_METRICS),
                                         ["p95cpu", "p95iops", "p95network"])
