"""Small hand-built inputs in the layouts of the raw tables.

All instance ids, accounts, tags and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fleetlens.streaming.sources import DOC_SCHEMA, SAMPLE_SCHEMA

INSTANCE_TYPE = (
    "struct<InstanceId:string,InstanceType:string,State:struct<Code:int,Name:string>,"
    "Placement:struct<AvailabilityZone:string,Tenancy:string>,LaunchTime:timestamp,RootDeviceType:string,"
    "Tags:array<struct<Key:string,Value:string>>,"
    "BlockDeviceMappings:array<struct<DeviceName:string,Ebs:struct<VolumeId:string,Status:string,"
    "AttachTime:timestamp,DeleteOnTermination:boolean>>>,PrivateIpAddress:string,Platform:string>"
)
SNAPSHOT_SCHEMA = (
    f"captured_at timestamp, account_id string, region string, reservation_id string, owner_id string, "
    f"instances array<{INSTANCE_TYPE}>"
)
BASE = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
LAUNCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def instance(iid, itype="m5.large", state="running", az="us-east-1a", tags=None, volumes=("vol-1",), root="ebs"):
    mappings = [(f"/dev/x{i}", (v, "attached", LAUNCH, True)) for i, v in enumerate(volumes)] if volumes is not None else None
    return (iid, itype, (16, state), (az, "default"), LAUNCH, root, tags, mappings, "10.0.0.1", None)


def snapshot(captured_at, instances, account="000000000001", region="us-east-1", reservation="r-1"):
    return (captured_at, account, region, reservation, account, instances)


def snapshots(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def sample(iid, metric, ts, value, received=None, unit=None, namespace="AWS/EC2"):
    units = {"CPUUtilization": "Percent", "NetworkIn": "Bytes", "NetworkOut": "Bytes", "DiskReadOps": "Count",
             "DiskWriteOps": "Count", "CPUCreditBalance": "Count", "CPUSurplusCreditBalance": "Count"}
    received = received if received is not None else ts + dt.timedelta(minutes=6)
    return (iid, namespace, metric, unit if unit is not None else units.get(metric, "Count"), ts, value, received)


def samples(spark, rows):
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def docs(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)


def minutes(n: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=n)
