"""Instance labels as the metrics table carries them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters kept in tag keys and values after commas become spaces:
# ASCII letters, digits, space, '-', '_', '*' and '.'.
TAG_DROP_PATTERN = r"[^a-zA-Z0-9 \-_*.]"


def clean_tag_text(text: Column) -> Column:
    """Comma to space, then drop every character outside the kept set."""
    return F.regexp_replace(F.translate(text, ",", " "), TAG_DROP_PATTERN, "")


def tag_string(tags: Column) -> Column:
    """Flatten ``array<struct<Key, Value>>`` to ``k:v | k:v`` in array order.

    Null or empty arrays give ``''``; a null key or value counts as empty.
    """
    pairs = F.transform(
        tags,
        lambda t: F.concat(clean_tag_text(F.coalesce(t["Key"], F.lit(""))), F.lit(":"),
                           clean_tag_text(F.coalesce(t["Value"], F.lit("")))),
    )
    return F.coalesce(F.array_join(pairs, " | "), F.lit(""))


def volume_ids(block_devices: Column) -> Column:
    """EBS volume ids of the block-device mappings in order, nulls skipped."""
    ids = F.transform(block_devices, lambda b: b["Ebs"]["VolumeId"])
    return F.coalesce(F.filter(ids, lambda v: v.isNotNull()), F.array().cast("array<string>"))


def volume_string(ids: Column) -> Column:
    """Volume ids joined with ``' | '``; ``''`` when there are none."""
    return F.coalesce(F.array_join(ids, " | "), F.lit(""))


def ebs_backed(root_device_type: Column) -> Column:
    """True exactly when the root device type is ``ebs``."""
    return F.coalesce(root_device_type == F.lit("ebs"), F.lit(False))


def first_tag_value(tags: Column, key: str, default: str) -> Column:
    """Value of the first tag whose key equals ``key`` exactly, else ``default``."""
    matches = F.filter(F.coalesce(tags, F.array().cast(tags_type())), lambda t: t["Key"] == F.lit(key))
    return F.when(F.size(matches) > 0, matches[0]["Value"]).otherwise(F.lit(default))


def tags_type() -> str:
    return "array<struct<Key:string,Value:string>>"
