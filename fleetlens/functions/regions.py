"""Region codes from zones and from price-list location names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F

# Price-list location name -> region code. Names outside this table (for
# example EU (Stockholm)) have no region and drop out of the cost reports.
LOCATION_REGIONS = {
    "US East (Ohio)": "us-east-2",
    "US East (N. Virginia)": "us-east-1",
    "US West (N. California)": "us-west-1",
    "US West (Oregon)": "us-west-2",
    "Asia Pacific (Mumbai)": "ap-south-1",
    "Asia Pacific (Seoul)": "ap-northeast-2",
    "Asia Pacific (Osaka-Local)": "ap-northeast-3",
    "Asia Pacific (Singapore)": "ap-southeast-1",
    "Asia Pacific (Sydney)": "ap-southeast-2",
    "Asia Pacific (Tokyo)": "ap-northeast-1",
    "Canada (Central)": "ca-central-1",
    "China (Beijing)": "cn-north-1",
    "China (Ningxia)": "cn-northwest-1",
    "EU (Frankfurt)": "eu-central-1",
    "EU (Ireland)": "eu-west-1",
    "EU (London)": "eu-west-2",
    "EU (Paris)": "eu-west-3",
    "South America (Sao Paulo)": "sa-east-1",
}


def location_region(location: Column, mapping: dict[str, str] | None = None) -> Column:
    """Exact, case-sensitive lookup of a location name; null when unknown."""
    table = LOCATION_REGIONS if mapping is None else mapping
    literal_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])
    return F.try_element_at(literal_map, location)


def zone_region(az: Column) -> Column:
    """Availability zone to region: drop the last character."""
    return az.substr(F.lit(1), F.length(az) - F.lit(1))
