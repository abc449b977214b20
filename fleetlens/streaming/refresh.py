"""Incremental period rollup of the sample feed, and its late-row side output.

A sample counts when it is received at most ``lateness`` after the end of
its period. A period is closed, and appended once, when it ends ``close_after``
before the newest sample time seen. Because ``close_after`` exceeds ``lateness``
plus the period, a counted sample never finds its period closed when the feed
arrives in receive order; one that does is dropped.

Only the samples of periods still open are kept between micro-batches, as a
small table beside the checkpoint. So a long feed that arrives at once is rolled
up like any table, without a state entry per sample. Each micro-batch writes its
closed periods and open samples into folders of its own, which a replay
overwrites; a second stream then appends the closed periods to the output, each once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.functions.timefn import period_end, period_start
from fleetlens.operators.rollup import check_period, statistic_of
from fleetlens.session import run_dir, shared_dir, use_utc
from fleetlens.sources.samples import fleet_metric, usable_value
from fleetlens.sources.tables import SAMPLES, table_path
from fleetlens.streaming.ingest import write_new_rows
from fleetlens.streaming.sources import SAMPLE_SCHEMA, file_glob, read_stream

LATE_KEY = ["instance_id", "metric_name", "ts", "received_at"]
PERIOD_KEY = ["instance_id", "metric_name", "period_start"]
PERIOD_SCHEMA = "instance_id string, metric_name string, period_start timestamp, value double"
OPEN_COLUMNS = [*LATE_KEY, "value"]
OPEN_SCHEMA = "instance_id string, metric_name string, ts timestamp, received_at timestamp, value double"


def _interval(delta: dt.timedelta) -> str:
    return f"{int(delta.total_seconds())} seconds"


def counted_samples(stream: DataFrame, period_minutes: int = 30,
                    lateness: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Valid samples received no later than ``lateness`` after the end of their period."""
    valid = stream.where(fleet_metric() & usable_value())
    bound = period_end(F.col("ts"), period_minutes) + F.expr(f"INTERVAL {_interval(lateness)}")
    return valid.where(F.col("received_at") <= bound)


def too_late_samples(stream: DataFrame, period_minutes: int = 30,
                     lateness: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Valid samples received later than ``lateness`` after the end of their period."""
    valid = stream.where(fleet_metric() & usable_value())
    bound = period_end(F.col("ts"), period_minutes) + F.expr(f"INTERVAL {_interval(lateness)}")
    return valid.where(F.col("received_at") > bound)


def closed_periods(counted: DataFrame, newest: dt.datetime | None, period_minutes: int = 30, statistic: str = "Maximum",
                   close_after: dt.timedelta = dt.timedelta(hours=3)) -> DataFrame:
    """(instance_id, metric_name, period_start, value) of the periods that end ``close_after`` before ``newest``.

    The samples are shuffled once, by series and period; the latest revision per
    (instance, metric, ts) and then the statistic are found in place.
    """
    minutes = check_period(period_minutes)
    closed = counted.where(_closed(newest, minutes, close_after)).select(
        "instance_id", "metric_name", period_start(F.col("ts"), minutes).alias("period_start"), "ts", "received_at", "value")
    latest = closed.repartition(*PERIOD_KEY).groupBy(*PERIOD_KEY, "ts").agg(F.max_by("value", "received_at").alias("value"))
    return latest.groupBy(*PERIOD_KEY).agg(statistic_of(statistic, F.col("value")).cast("double").alias("value"))


def _closed(newest: dt.datetime | None, minutes: int, close_after: dt.timedelta) -> F.Column:
    """Whether the period of a sample is closed once ``newest`` is the newest sample time; none is before the first sample."""
    if newest is None:
        return F.lit(False)
    return period_end(F.col("ts"), minutes) <= F.lit(newest) - F.expr(f"INTERVAL {_interval(close_after)}")


def _newest(samples: DataFrame) -> dt.datetime | None:
    """The greatest sample time, as an instant."""
    micros = samples.agg(F.unix_micros(F.max("ts"))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def closed_periods_batch(samples: DataFrame, period_minutes: int = 30, statistic: str = "Maximum",
                         lateness: dt.timedelta = dt.timedelta(hours=2),
                         close_after: dt.timedelta = dt.timedelta(hours=3)) -> DataFrame:
    """Batch form of the refresh over a bounded set of samples (backfills, checks), with the same rules."""
    counted = counted_samples(samples, check_period(period_minutes), lateness)
    return closed_periods(counted, _newest(counted), period_minutes, statistic, close_after)


def close_periods(batch: DataFrame, batch_id: int, closed: str, waiting: str, period_minutes: int = 30,
                  statistic: str = "Maximum", lateness: dt.timedelta = dt.timedelta(hours=2),
                  close_after: dt.timedelta = dt.timedelta(hours=3)) -> None:
    """Write the periods that one micro-batch closes to ``closed`` and the samples of open ones to ``waiting``."""
    minutes = check_period(period_minutes)
    samples = counted_samples(batch, minutes, lateness).select(*OPEN_COLUMNS)
    if batch_id > 0:
        before = batch.sparkSession.read.schema(OPEN_SCHEMA).parquet(f"{waiting}/{batch_id - 1}")
        samples = samples.where(~_closed(_newest(before), minutes, close_after)).unionByName(before)
    newest = _newest(samples)
    closed_periods(samples, newest, minutes, statistic, close_after).write.mode("overwrite").parquet(f"{closed}/{batch_id}")
    samples.where(~_closed(newest, minutes, close_after)).distinct().write.mode("overwrite").parquet(f"{waiting}/{batch_id}")


def run_refresh(spark: SparkSession, source: str, out: str, checkpoint: str,
                max_files_per_trigger: int | None = None, **params) -> None:
    """Process everything available now into ``out`` (Parquet, append only), then stop."""
    closed, waiting = f"{checkpoint}/closed", f"{checkpoint}/waiting"
    (
        read_stream(spark, source, SAMPLE_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, i: close_periods(df, i, closed, waiting, **params))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    )
    (
        read_stream(spark, f"{closed}/*", PERIOD_SCHEMA)
        .writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{checkpoint}/appended")
        .outputMode("append").trigger(availableNow=True).start().awaitTermination()
    )


def run_late_side_output(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, period_minutes: int = 30,
                         lateness: dt.timedelta = dt.timedelta(hours=2)) -> None:
    """Quarantine valid samples received too late to count, each distinct row once, in any order of arrival."""
    shared_dir(spark)
    stream = read_stream(spark, source, SAMPLE_SCHEMA, max_files_per_trigger)
    late = too_late_samples(stream, period_minutes, lateness).select(
        "instance_id", "metric_name", "ts", "value", "received_at"
    )
    query = (
        late.writeStream.foreachBatch(lambda df, i: write_new_rows(df, out, i, LATE_KEY))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def refresh_metrics_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the sample table through the refresh and return the appended periods."""
    use_utc(spark)
    base = out or run_dir(spark, "refresh")
    run_refresh(spark, file_glob(table_path(root, SAMPLES)), f"{base}/periods", f"{base}/checkpoint")
    return spark.read.schema(PERIOD_SCHEMA).parquet(f"{base}/periods")


def late_sample_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the sample table through the late-row side output; return the quarantined rows."""
    use_utc(spark)
    base = out or run_dir(spark, "late-samples")
    run_late_side_output(spark, file_glob(table_path(root, SAMPLES)), f"{base}/late", f"{base}/checkpoint")
    late = "instance_id string, metric_name string, ts timestamp, value double, received_at timestamp"
    return spark.read.schema(late).parquet(f"{base}/late").select("instance_id", "metric_name", "ts", "value", "received_at")
