"""Join helpers with an explicit size check before broadcasting.

A side is broadcast only when a row count proves it small; otherwise the join
is left to the planner (sort-merge with adaptive skew splitting, or AQE's own
runtime broadcast when the shuffled side turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Row bound for broadcasting a dimension (a few hundred bytes per row).
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      upper_bound: int | None = None) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df`` unchanged.

    ``upper_bound`` is a known bound on the row count (for example the line
    count of the file the rows are parsed from); when it is small enough no
    count is run. Otherwise the count reads only as many rows as needed to
    decide (``limit`` stops the scan of a large side early).
    """
    if upper_bound is not None and upper_bound <= max_rows:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
