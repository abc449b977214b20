"""Conversions between the all-text archive layout and typed columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def text_double(text: Column) -> Column:
    """Text to double; ``'nan'``, null and text that is not a plain decimal number (``'12d'``) give null."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def number_text(text: Column) -> Column:
    """A number written with thousands separators (``'1,000'``); else null."""
    return text_double(F.regexp_replace(text, ",", ""))


def text_timestamp(text: Column) -> Column:
    """``'yyyy-MM-dd HH:mm:ss+00:00'`` (fraction optional) to a timestamp."""
    return text.try_cast("timestamp")


def text_flag(text: Column) -> Column:
    """``'True'``/``'false'`` (any case) to a boolean; other text is null."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def archive_timestamp_text(ts: Column) -> Column:
    """Timestamp as the archive wrote it: ``'yyyy-MM-dd HH:mm:ss+00:00'`` (UTC session)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))


def archive_flag_text(flag: Column) -> Column:
    """Boolean as the archive wrote it: ``'True'`` or ``'false'``."""
    return F.when(flag, F.lit("True")).when(~flag, F.lit("false"))


def archive_number_text(value: Column) -> Column:
    """Double as text; a missing value reads ``'nan'``."""
    return F.coalesce(value.cast("string"), F.lit("nan"))
