"""Instance inventory: flattening captures and picking the current listing.

A capture row holds one reservation with an array of instances. Rows that
agree on (account_id, captured_at, region, reservation_id) are copies, so they
are de-duplicated on those keys before the array is exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlens.functions.tags import ebs_backed, tag_string, volume_ids, volume_string
from fleetlens.functions.timefn import utc_instant

CAPTURE_KEYS = ["account_id", "captured_at", "region", "reservation_id"]


def flatten_inventory(snapshots: DataFrame) -> DataFrame:
    """One row per (captured_at, account_id, region, instance_id)."""
    captures = snapshots.select(*CAPTURE_KEYS, "instances").dropDuplicates(CAPTURE_KEYS)
    exploded = captures.select(*CAPTURE_KEYS, F.explode("instances").alias("i"))
    i = F.col("i")
    return exploded.select(
        "captured_at",
        "account_id",
        "region",
        "reservation_id",
        i["InstanceId"].alias("instance_id"),
        i["InstanceType"].alias("instance_type"),
        i["State"]["Name"].alias("state"),
        i["Placement"]["AvailabilityZone"].alias("az"),
        i["LaunchTime"].alias("launch_time"),
        i["RootDeviceType"].alias("root_device_type"),
        i["Platform"].alias("platform"),
        i["Tags"].alias("tags"),
        volume_ids(i["BlockDeviceMappings"]).alias("volume_ids"),
    )


def current_listing(snapshots: DataFrame, now=None) -> DataFrame:
    """Flattened rows of each (account_id, region)'s latest capture at or before ``now``."""
    cutoff = F.lit(utc_instant(now))
    eligible = snapshots.where(F.col("captured_at") <= cutoff)
    latest = eligible.groupBy("account_id", "region").agg(F.max("captured_at").alias("captured_at"))
    current = eligible.join(latest, ["account_id", "region", "captured_at"], "left_semi")
    return flatten_inventory(current)


def running_listing(snapshots: DataFrame, now=None) -> DataFrame:
    """Instances whose state is exactly ``running`` in their current listing."""
    return current_listing(snapshots, now).where(F.col("state") == "running")


def running_instances(snapshots: DataFrame, now=None) -> DataFrame:
    return running_listing(snapshots, now).select(
        "instance_id", "account_id", "region", "captured_at", "instance_type", "az",
        "launch_time", "root_device_type",
    )


def label_columns(listing: DataFrame) -> DataFrame:
    """Add the flat tag string, joined volume ids and EBS flag to listing rows."""
    return (
        listing.withColumn("instancetags", tag_string(F.col("tags")))
        .withColumn("volumeids", volume_string(F.col("volume_ids")))
        .withColumn("ebsbacked", ebs_backed(F.col("root_device_type")))
    )


def instance_labels(snapshots: DataFrame, now=None) -> DataFrame:
    labelled = label_columns(running_listing(snapshots, now))
    return labelled.select(
        F.col("instance_id").alias("instanceid"), "instancetags", "volumeids", "ebsbacked"
    )


def instance_regions(snapshots: DataFrame) -> DataFrame:
    """Region of every instance id ever listed (an instance never moves region)."""
    flat = snapshots.select("region", F.explode("instances.InstanceId").alias("instance_id"))
    return flat.groupBy("instance_id").agg(F.min("region").alias("region"))


def snapshots_from_export(export: DataFrame, account_id: str, region: str, captured_at) -> DataFrame:
    """Snapshot rows (one per reservation) from a describe-instances style export.

    ``export`` holds ``Reservations: array<struct<ReservationId, OwnerId,
    Instances: array<...>>>`` per document, as the inventory API returns it
    (read with ``spark.read.schema(...).json``). Each reservation becomes one
    snapshot row stamped with the account, region and capture time, the layout
    :func:`flatten_inventory` reads.
    """
    reservations = export.select(F.explode("Reservations").alias("r"))
    return reservations.select(
        F.lit(utc_instant(captured_at)).alias("captured_at"),
        F.lit(account_id).alias("account_id"),
        F.lit(region).alias("region"),
        F.col("r.ReservationId").alias("reservation_id"),
        F.coalesce(F.col("r.OwnerId"), F.lit(account_id)).alias("owner_id"),
        F.col("r.Instances").alias("instances"),
    )
