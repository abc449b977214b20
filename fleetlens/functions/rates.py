"""Per-row usage rates used by the cost reports.

The formulas divide by the sample length (60 seconds by default) before
adding, in this order, so results match the reports' arithmetic exactly. The
network rate is in mebibits per second (bytes / 60 / 1024 / 1024 * 8).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def iops(reads: Column, writes: Column, sample_seconds: int = 60) -> Column:
    """Disk operations per second: ``reads/60 + writes/60``."""
    s = F.lit(float(sample_seconds))
    return reads.cast("double") / s + writes.cast("double") / s


def network_rate(bytes_in: Column, bytes_out: Column, sample_seconds: int = 60) -> Column:
    """Network megabits per second: ``(in/60/1024/1024)*8 + (out/60/1024/1024)*8``."""
    s = F.lit(float(sample_seconds))
    k = F.lit(1024.0)
    eight = F.lit(8.0)
    return (bytes_in.cast("double") / s / k / k) * eight + (bytes_out.cast("double") / s / k / k) * eight
