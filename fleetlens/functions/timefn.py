"""Time parameters: run instants, look-back bounds, periods and run labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

DEFAULT_NOW = dt.datetime(2026, 11, 9, tzinfo=dt.timezone.utc)


def utc_instant(value: dt.datetime | str | None) -> dt.datetime:
    """Normalize a run instant to an aware UTC datetime; ``None`` gives the default."""
    if value is None:
        return DEFAULT_NOW
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def lookback_bounds(now, start_hours: float = 120, end_hours: float = 0) -> tuple[dt.datetime, dt.datetime]:
    """``(now - start, now - end)``, both cut to whole seconds."""
    instant = utc_instant(now)
    lo = (instant - dt.timedelta(hours=start_hours)).replace(microsecond=0)
    hi = (instant - dt.timedelta(hours=end_hours)).replace(microsecond=0)
    return lo, hi


def period_start(ts: Column, minutes: int) -> Column:
    """Start of the epoch-aligned period of ``minutes`` that holds ``ts`` (UTC)."""
    width = F.lit(int(minutes) * 60 * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def period_end(ts: Column, minutes: int) -> Column:
    return period_start(ts, minutes) + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference in seconds as a double, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def run_label(region: Column, start_ts: dt.datetime, end_ts: dt.datetime) -> Column:
    """``region-[yyyy-MM-dd]-[yyyy-MM-dd]`` from the UTC dates of the bounds."""
    return F.concat(region, F.lit(f"-[{start_ts:%Y-%m-%d}]-[{end_ts:%Y-%m-%d}]"))


def run_folder(now) -> str:
    """Dated folder ``yyyy/MM/dd`` of a run (UTC date of ``now``)."""
    return f"{utc_instant(now):%Y/%m/%d}"
