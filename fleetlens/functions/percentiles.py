"""Percentile aggregates.

``approx`` uses Spark's mergeable quantile sketch (partial aggregation, so a
hot group never has to sit in one task); with accuracy 10000 its rank error
is far below 1% of the group size. ``exact`` is the nearest-rank percentile:
the value at rank ceil(q * n) among the n non-null values.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SKETCH_ACCURACY = 10000


def approx_percentile(column: str, q: float) -> Column:
    return F.percentile_approx(F.col(column), q, SKETCH_ACCURACY)


def exact_percentile(column: str, q: float) -> Column:
    return F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY `{column}`)")


def percentile(column: str, q: float, exact: bool = False) -> Column:
    return exact_percentile(column, q) if exact else approx_percentile(column, q)
