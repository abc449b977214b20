"""Shared fragments of the reference SQL that states what the jobs return.

The reference SQL is written for DuckDB over the raw tables, each registered
as a view under its own name. It restates each job's result independently of
the Spark plan, so tests can compare the two. Defaults are fixed: now is
2026-11-09 00:00 UTC, the look-back is 120 hours, periods are 30 minutes and
the statistic is Maximum.
"""

from __future__ import annotations

from fleetlens.functions.regions import LOCATION_REGIONS
from fleetlens.schemas import METRIC_NAMES, METRIC_UNITS
from fleetlens.sources.limits import SERVICE_LIMIT_CHECKS

NOW = "TIMESTAMPTZ '2026-11-09 00:00:00+00'"
LOOKBACK_START = "TIMESTAMPTZ '2026-11-04 00:00:00+00'"

FLEET_METRIC = "namespace = 'AWS/EC2' AND (" + " OR ".join(
    f"(metric_name = '{m}' AND unit = '{u}')" for m, u in METRIC_UNITS) + ")"
VALID_SAMPLES = f"SELECT * FROM metric_samples WHERE {FLEET_METRIC} AND value IS NOT NULL AND NOT isnan(value)"
LOOKBACK = f"""
SELECT instance_id, metric_name, ts, value, unit, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY instance_id, metric_name, ts
                               ORDER BY received_at DESC, value DESC, unit DESC) AS rn
  FROM ({VALID_SAMPLES}) v
  WHERE received_at <= {NOW} AND ts >= {LOOKBACK_START} AND ts < {NOW}) r
WHERE rn = 1"""
PERIOD = "to_timestamp(floor(epoch(ts) / 1800) * 1800)"
ROLLUP = f"""
SELECT instance_id, metric_name, {PERIOD} AS period_start, max(value) AS value
FROM ({LOOKBACK}) lb GROUP BY 1, 2, 3"""

FLAT_ALL = """
SELECT captured_at, account_id, region, reservation_id, unnest(instances) AS i
FROM (SELECT DISTINCT ON (account_id, captured_at, region, reservation_id) * FROM inventory_snapshots) s"""
LATEST_CAPTURE = f"""
SELECT account_id, region, max(captured_at) AS captured_at FROM inventory_snapshots
WHERE captured_at <= {NOW} GROUP BY 1, 2"""
RUNNING = f"""
SELECT f.* FROM ({FLAT_ALL}) f JOIN ({LATEST_CAPTURE}) l USING (account_id, region, captured_at)
WHERE f.i.State.Name = 'running'"""
_CLEAN = "regexp_replace(replace(coalesce({x}, ''), ',', ' '), '[^a-zA-Z0-9 _*.-]', '', 'g')"
TAG_TEXT = ("coalesce(array_to_string(list_transform({t}, lambda t: " + _CLEAN.format(x="t.Key") + " || ':' || "
            + _CLEAN.format(x="t.Value") + "), ' | '), '')")
VOLUME_LIST = "list_filter(list_transform({b}, lambda b: b.Ebs.VolumeId), lambda v: v IS NOT NULL)"
VOLUME_TEXT = "coalesce(array_to_string(" + VOLUME_LIST + ", ' | '), '')"

METRIC_COLUMNS = ", ".join(m.lower() for m in METRIC_NAMES)
_PIVOT = ", ".join(f"max(CASE WHEN metric_name = '{m}' THEN value END) AS {m.lower()}" for m in METRIC_NAMES)
_MASK = "bit_or(CASE metric_name " + " ".join(f"WHEN '{m}' THEN {1 << k}" for k, m in enumerate(METRIC_NAMES)) + " ELSE 0 END)"
WIDE = f"""
SELECT instance_id, period_start, {_PIVOT}, {_MASK} AS mask
FROM ({ROLLUP}) dp WHERE instance_id IN (SELECT i.InstanceId FROM ({RUNNING}) r)
GROUP BY 1, 2"""
ALIGNED = f"""
SELECT instance_id AS instanceid, period_start AS "timestamp", {METRIC_COLUMNS} FROM (
  SELECT *, bit_or(mask) OVER (PARTITION BY instance_id) AS full_mask FROM ({WIDE}) w) x
WHERE mask = full_mask"""
METRICS = f"""
SELECT a."timestamp", a."timestamp" AS humanreadabletimestamp, r.account_id AS accountid,
       r.i.Placement.AvailabilityZone AS az, a.instanceid, r.i.InstanceType AS instancetype,
       {TAG_TEXT.format(t='r.i.Tags')} AS instancetags, coalesce(r.i.RootDeviceType = 'ebs', false) AS ebsbacked,
       {VOLUME_TEXT.format(b='r.i.BlockDeviceMappings')} AS volumeids,
       r.i.LaunchTime AS instancelaunchtime, r.i.LaunchTime AS humanreadableinstancelaunchtime, {METRIC_COLUMNS},
       'Maximum' AS statistic, DATE '2026-11-09' AS run_date, r.region, DATE '2026-11-04' AS start_date,
       DATE '2026-11-09' AS end_date
FROM ({ALIGNED}) a JOIN ({RUNNING}) r ON a.instanceid = r.i.InstanceId"""

IOPS = "diskreadops / 60.0 + diskwriteops / 60.0"
NETWORK = "(networkin / 60.0 / 1024.0 / 1024.0) * 8.0 + (networkout / 60.0 / 1024.0 / 1024.0) * 8.0"


def peak_usage(metrics_sql: str) -> str:
    return f"""
SELECT instanceid, instancetags, instancetype, az, max(cpuutilization) AS maxcpu, max({IOPS}) AS maxiops,
       max({NETWORK}) AS maxnetwork
FROM ({metrics_sql}) m WHERE accountid IS NOT NULL GROUP BY 1, 2, 3, 4"""


def exact_percentile_usage(metrics_sql: str) -> str:
    return f"""
SELECT instanceid, instancetags, instancetype, az, quantile_disc(cpuutilization, 0.95) AS p95cpu,
       quantile_disc({IOPS}, 0.95) AS p95iops, quantile_disc({NETWORK}, 0.95) AS p95network
FROM ({metrics_sql}) m WHERE accountid IS NOT NULL GROUP BY 1, 2, 3, 4"""


def underused(peaks_sql: str) -> str:
    return f"SELECT instanceid, max(maxcpu) AS topcpu FROM ({peaks_sql}) p GROUP BY 1 HAVING max(maxcpu) < 60"


_FIELDS = "list_transform(regexp_extract_all(line, '\"((?:[^\"]|\"\")*)\"', 1), lambda x: replace(x, '\"\"', '\"'))"
REGION_OF = "CASE {x} " + " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in LOCATION_REGIONS.items()) + " END"


def _field(name: str) -> str:
    return f"f[list_position(h, '{name}')]"


PRICES = f"""
SELECT {_field('Instance Type')} AS instance_type, {_field('Location')} AS location,
       TRY_CAST({_field('vCPU')} AS INTEGER) AS vcpu, {_field('Memory')} AS memory, {_field('Storage')} AS storage,
       {_field('Network Performance')} AS network_performance,
       {_field('Processor Architecture')} AS processor_architecture,
       TRY_CAST({_field('PricePerUnit')} AS DOUBLE) AS priceperunit, {_field('TermType')} AS termtype,
       {_field('serviceCode')} AS servicecode, {_field('Tenancy')} AS tenancy,
       {_field('Operating System')} AS operating_system, {_field('Pre Installed S/W')} AS "pre_installed_s/w",
       {_field('SKU')} AS sku, {_field('OfferTermCode')} AS offertermcode, {_field('Unit')} AS unit,
       {_field('LeaseContractLength')} AS lease, {_field('PurchaseOption')} AS purchase_option,
       {_field('Physical Processor')} AS physical_processor
FROM (SELECT {_FIELDS} AS f FROM price_lines WHERE line_no > 6) r,
     (SELECT {_FIELDS} AS h FROM price_lines WHERE line_no = 6) hd"""
REPORT_OFFERS = f"""
SELECT *, {REGION_OF.format(x='location')} AS region FROM ({PRICES}) p
WHERE servicecode = 'AmazonEC2' AND tenancy = 'Shared' AND operating_system = 'Linux'
  AND "pre_installed_s/w" = 'NA' AND {REGION_OF.format(x='location')} IS NOT NULL"""
OFFERS = f"""
SELECT DISTINCT instance_type, {REGION_OF.format(x='location')} AS region, vcpu, memory, storage, network_performance,
       processor_architecture, priceperunit
FROM ({PRICES}) p
WHERE termtype = 'OnDemand' AND servicecode = 'AmazonEC2' AND tenancy = 'Shared' AND operating_system = 'Linux'
  AND "pre_installed_s/w" = 'NA' AND {REGION_OF.format(x='location')} IS NOT NULL"""

TOP_PRICES = f"SELECT instance_type, region, max(priceperunit) AS price FROM ({OFFERS}) o GROUP BY 1, 2"


def priced(usage_sql: str, measures: list[str], underused_sql: str | None = None) -> str:
    keep = f"AND u.instanceid IN (SELECT instanceid FROM ({underused_sql}) x)" if underused_sql else ""
    return f"""
SELECT u.az, u.instancetype, o.vcpu, o.memory, o.storage, o.network_performance, o.processor_architecture,
       o.priceperunit, u.instanceid, {', '.join('u.' + m for m in measures)}, u.instancetags
FROM ({usage_sql}) u JOIN ({OFFERS}) o
  ON u.instancetype = o.instance_type AND substr(u.az, 1, length(u.az) - 1) = o.region
WHERE true {keep}"""


_ARCHIVE_PATH = r"metrics/([^/]+)/(\d{4}/\d{2}/\d{2})/([^/]+)-\[(\d{4}-\d{2}-\d{2})\]-\[(\d{4}-\d{2}-\d{2})\]\.parquet$"


def text_number(column: str) -> str:
    return f"CASE WHEN isnan(TRY_CAST({column} AS DOUBLE)) THEN NULL ELSE TRY_CAST({column} AS DOUBLE) END"


def _path_part(i: int) -> str:
    return f"regexp_extract(source_file, '{_ARCHIVE_PATH}', {i})"


ARCHIVE_METRICS = f"""
SELECT TRY_CAST("timestamp" AS TIMESTAMPTZ) AS "timestamp",
       TRY_CAST(humanReadableTimestamp AS TIMESTAMPTZ) AS humanreadabletimestamp,
       accountId AS accountid, az, instanceId AS instanceid, instanceType AS instancetype, instanceTags AS instancetags,
       CASE lower(ebsBacked) WHEN 'true' THEN true WHEN 'false' THEN false END AS ebsbacked, volumeIds AS volumeids,
       TRY_CAST(instanceLaunchTime AS TIMESTAMPTZ) AS instancelaunchtime,
       TRY_CAST(humanReadableInstanceLaunchTime AS TIMESTAMPTZ) AS humanreadableinstancelaunchtime,
       {', '.join(text_number(m) + ' AS ' + m.lower() for m in METRIC_NAMES)},
       {_path_part(1)} AS statistic,
       CAST(try_strptime({_path_part(2)}, '%Y/%m/%d') AS DATE) AS run_date,
       {_path_part(3)} AS region,
       CAST(try_strptime({_path_part(4)}, '%Y-%m-%d') AS DATE) AS start_date,
       CAST(try_strptime({_path_part(5)}, '%Y-%m-%d') AS DATE) AS end_date
FROM legacy_metrics"""

_IDS = ", ".join(f"'{x}'" for x in SERVICE_LIMIT_CHECKS)
REQUESTED_CHECKS = f"SELECT DISTINCT ON (account_id, check_id, fetched_at) * FROM limit_checks WHERE check_id IN ({_IDS})"
LATEST_CHECKS = f"""
SELECT c.* FROM ({REQUESTED_CHECKS}) c
JOIN (SELECT account_id, max(fetched_at) AS fetched_at FROM limit_checks GROUP BY 1) l USING (account_id, fetched_at)"""


def flagged(checks_sql: str) -> str:
    return f"""
SELECT account_id, check_id, fetched_at, r.resourceId AS resource_id,
       CASE WHEN r.metadata[1] = '-' THEN 'global' ELSE r.metadata[1] END AS region, r.metadata[2] AS serviceName,
       r.metadata[3] AS checkName, r.metadata[4] AS "limit", r.metadata[5] AS usage, r.metadata[6] AS status
FROM (SELECT account_id, check_id, fetched_at, unnest(result.flaggedResources) AS r FROM ({checks_sql}) c) f"""


LATEST_LIMITS = f"""
SELECT account_id, CAST(timezone('UTC', fetched_at) AS DATE) AS created_date, region, serviceName, checkName, "limit",
       usage, status FROM ({flagged(LATEST_CHECKS)}) f"""


def limit_number(column: str) -> str:
    return text_number(f"replace({column}, ',', '')")


DISTINCT_DOCS = "SELECT DISTINCT ON (account_id, object_key, uploaded_at) * FROM bench_docs"
LATEST_DOCS = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, object_key
                                            ORDER BY uploaded_at DESC, body DESC) AS rn
               FROM ({DISTINCT_DOCS}) d) x
WHERE rn = 1 AND json_valid(body)"""
