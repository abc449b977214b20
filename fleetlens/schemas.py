"""Column layouts of the published datasets."""

from __future__ import annotations

from pyspark.sql import types as T

# Monitoring metrics collected per instance, with the unit each must carry.
METRIC_UNITS = [
    ("CPUUtilization", "Percent"),
    ("NetworkIn", "Bytes"),
    ("NetworkOut", "Bytes"),
    ("DiskReadOps", "Count"),
    ("DiskWriteOps", "Count"),
    ("CPUCreditBalance", "Count"),
    ("CPUSurplusCreditBalance", "Count"),
]
METRIC_NAMES = [name for name, _ in METRIC_UNITS]
METRIC_COLUMNS = [name.lower() for name in METRIC_NAMES]
FLEET_NAMESPACE = "AWS/EC2"

# Statistics a period rollup can apply.
STATISTICS = ("Maximum", "Minimum", "Average", "Sum", "SampleCount")

METRICS_PARTITIONS = ["statistic", "run_date", "region", "start_date", "end_date"]

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("humanreadabletimestamp", T.TimestampType()),
        T.StructField("accountid", T.StringType()),
        T.StructField("az", T.StringType()),
        T.StructField("instanceid", T.StringType()),
        T.StructField("instancetype", T.StringType()),
        T.StructField("instancetags", T.StringType()),
        T.StructField("ebsbacked", T.BooleanType()),
        T.StructField("volumeids", T.StringType()),
        T.StructField("instancelaunchtime", T.TimestampType()),
        T.StructField("humanreadableinstancelaunchtime", T.TimestampType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS]
    + [
        T.StructField("statistic", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)
METRICS_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]
# Columns of one metrics row without the run partition columns.
METRICS_ROW_COLUMNS = [c for c in METRICS_COLUMNS if c not in METRICS_PARTITIONS]
