"""Data-quality accounting for the raw monitoring feed.

Every step is a grouped aggregate keyed by the full row or by
(instance, metric, ts), so copies and revisions of a hot instance spread
over many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlens.functions.timefn import seconds_between
from fleetlens.sources.samples import SAMPLE_COLUMNS, SAMPLE_KEY, fleet_metric

REASONS = ["repeated", "other_namespace", "unknown_metric", "null_value", "nan_value", "superseded", "valid"]


def sample_reasons(samples: DataFrame) -> DataFrame:
    """Row counts per quality reason; the counts add up to the table's rows.

    1. Group on all columns (null equals null, NaN equals NaN): copies are
       counted map-side before the shuffle, so even a row repeated a huge
       number of times costs one row per task; every copy beyond the first
       is ``repeated`` and each distinct row gets its reason.
    2. The distinct rows are hash-partitioned once on (instance_id,
       metric_name, ts), the key that copies and revisions share; grouping on
       (key, received_at) and then on the key runs inside those partitions.
       Among valid rows, those with a later-received valid row for the key
       are ``superseded``.
    3. A global sum of the per-key counts, unpivoted to (reason, rows).
    """
    distinct = samples.groupBy(*SAMPLE_COLUMNS).agg(F.count("*").alias("copies")).repartition(*SAMPLE_KEY)
    reason = (
        F.when(F.coalesce(F.col("namespace") != "AWS/EC2", F.lit(True)), F.lit("other_namespace"))
        .when(~F.coalesce(fleet_metric(), F.lit(False)), F.lit("unknown_metric"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.isnan("value"), F.lit("nan_value"))
        .otherwise(F.lit("candidate"))
    )
    classified = distinct.withColumn("reason", reason)

    def count_of(name):
        return F.count_if(F.col("reason") == name).alias(name)

    per_receipt = classified.groupBy(*SAMPLE_KEY, "received_at").agg(
        F.sum(F.col("copies") - 1).alias("repeated"),
        *[count_of(r) for r in REASONS[1:5]],
        F.count_if(F.col("reason") == "candidate").alias("candidates"),
    )
    per_key = per_receipt.groupBy(*SAMPLE_KEY).agg(
        *[F.sum(r).alias(r) for r in REASONS[:5]],
        F.sum("candidates").alias("candidates"),
        F.max(F.when(F.col("candidates") > 0, F.struct("received_at", "candidates"))).alias("latest"),
    )
    per_key = per_key.withColumn("valid", F.coalesce(F.col("latest.candidates"), F.lit(0))).withColumn(
        "superseded", F.col("candidates") - F.col("valid")
    )
    totals = per_key.agg(*[F.sum(r).cast("bigint").alias(r) for r in REASONS])
    pairs = ", ".join(f"'{r}', `{r}`" for r in REASONS)
    counts = totals.selectExpr(f"stack({len(REASONS)}, {pairs}) AS (reason, rows)")
    return counts.where(F.col("rows") > 0)


def exact_dedup(samples: DataFrame) -> DataFrame:
    """One row per distinct row; revisions (another received_at) stay.

    Nearly all rows of a feed differ, so the rows are spread by their key first: dropping
    copies within each part of the input would hold that whole part in memory to drop few.
    """
    return samples.repartition(*SAMPLE_KEY, "received_at").dropDuplicates(SAMPLE_COLUMNS)


def late_rows(samples: DataFrame, lag_seconds: float = 3600.0) -> DataFrame:
    """Distinct rows that arrived more than ``lag_seconds`` after their time."""
    lateness = seconds_between(F.col("received_at"), F.col("ts"))
    late = samples.withColumn("lateness_s", lateness).where(F.col("lateness_s") > F.lit(float(lag_seconds)))
    return late.select("instance_id", "namespace", "metric_name", "ts", "received_at", "lateness_s").dropDuplicates(
        ["instance_id", "namespace", "metric_name", "ts", "received_at"]
    )
