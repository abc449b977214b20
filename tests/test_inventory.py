from fleetlens.sources.inventory import (
    flatten_inventory, instance_labels, instance_regions, running_instances,
)
from tests.builders import minutes, instance, snapshot, snapshots


def test_flatten_counts_copies_once_and_keeps_fields(spark):
    rows = [
        snapshot(minutes(0), [instance("i-a", tags=[("k", "v")]), instance("i-b", volumes=None)]),
        snapshot(minutes(0), [instance("i-a", tags=[("k", "v")]), instance("i-b", volumes=None)]),
        snapshot(minutes(360), [instance("i-a", state="stopped")]),
    ]
    flat = flatten_inventory(snapshots(spark, rows)).orderBy("captured_at", "instance_id").collect()
    assert [(r.instance_id, r.state) for r in flat] == [("i-a", "running"), ("i-b", "running"), ("i-a", "stopped")]
    assert flat[0].tags[0].Key == "k" and flat[0].volume_ids == ["vol-1"]
    assert flat[1].volume_ids == []


def test_running_uses_latest_capture_at_or_before_now(spark):
    rows = [
        snapshot(minutes(0), [instance("i-a"), instance("i-b")]),
        snapshot(minutes(360), [instance("i-a", state="stopped"), instance("i-c", state="pending")]),
        snapshot(minutes(720), [instance("i-a")]),
        snapshot(minutes(0), [instance("i-x")], region="eu-west-1"),
    ]
    snaps = snapshots(spark, rows)
    at_400 = running_instances(snaps, minutes(400)).collect()
    assert sorted(r.instance_id for r in at_400) == ["i-x"]
    at_800 = running_instances(snaps, minutes(800)).collect()
    assert sorted(r.instance_id for r in at_800) == ["i-a", "i-x"]
    assert running_instances(snaps, minutes(-1)).count() == 0


def test_instance_labels_match_metrics_layout(spark):
    rows = [snapshot(minutes(0), [instance("i-a", tags=[("Name", "web,01"), ("aws:env", "pr/od")],
                                           volumes=("vol-1", "vol-2"), root="instance-store")])]
    label = instance_labels(snapshots(spark, rows), minutes(10)).first()
    assert (label.instancetags, label.volumeids, label.ebsbacked) == ("Name:web 01 | awsenv:prod", "vol-1 | vol-2", False)


def test_instance_regions_cover_every_capture(spark):
    rows = [snapshot(minutes(0), [instance("i-a", state="terminated")], region="eu-west-1")]
    assert instance_regions(snapshots(spark, rows)).first().region == "eu-west-1"


def test_export_documents_become_snapshot_rows(spark, scratch_dir):
    import json

    from fleetlens.sources.inventory import snapshots_from_export
    from tests.builders import INSTANCE_TYPE

    # Made-up inventory export in the API's nested layout.
    doc = {"Reservations": [
        {"ReservationId": "r-1", "OwnerId": "000000000001", "Instances": [
            {"InstanceId": "i-a", "InstanceType": "m5.large", "State": {"Code": 16, "Name": "running"},
             "Placement": {"AvailabilityZone": "us-east-1a"}, "RootDeviceType": "ebs",
             "Tags": [{"Key": "team", "Value": "x"}], "BlockDeviceMappings": []},
            {"InstanceId": "i-b", "InstanceType": "t3.micro", "State": {"Code": 80, "Name": "stopped"},
             "Placement": {"AvailabilityZone": "us-east-1b"}}]},
        {"ReservationId": "r-2", "Instances": [
            {"InstanceId": "i-c", "InstanceType": "c5.large", "State": {"Code": 16, "Name": "running"},
             "Placement": {"AvailabilityZone": "us-east-1c"}}]}]}
    with open(f"{scratch_dir}/export.json", "w") as out:
        out.write(json.dumps(doc) + "\n")
    schema = f"Reservations array<struct<ReservationId:string,OwnerId:string,Instances:array<{INSTANCE_TYPE}>>>"
    export = spark.read.schema(schema).json(f"{scratch_dir}/export.json")
    snaps = snapshots_from_export(export, "000000000001", "us-east-1", "2026-11-02T00:00:00Z")
    assert snaps.count() == 2
    running = sorted(r.instance_id for r in running_instances(snaps, "2026-11-03T00:00:00Z").collect())
    assert running == ["i-a", "i-c"]
