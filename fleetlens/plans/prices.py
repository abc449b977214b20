"""Price-list jobs: load, stage, region map, offers and offer checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.operators.offers import duplicate_offers as duplicate_offers_of
from fleetlens.operators.offers import location_regions as location_regions_of
from fleetlens.operators.offers import on_demand_offers as on_demand_offers_of
from fleetlens.plans import sqlparts as sq
from fleetlens.session import run_dir
from fleetlens.sources.prices import (
    PRICE_COLUMNS, header_names, normalize_name, parse_records, prices_from_file, prices_table,
    read_staging, write_prices, write_staging,
)
from fleetlens.sources.tables import PRICE_LINES, read_table


def prices(spark: SparkSession, root: str) -> DataFrame:
    """The parsed prices table (all columns) as a lazy plan."""
    return prices_table(read_table(spark, root, PRICE_LINES))


def load_prices(spark: SparkSession, root: str | None, out: str | None = None, file: str | None = None) -> DataFrame:
    """Parse the price list, publish it as Parquet (overwriting), return the listed columns.

    The list is the table of ``root`` or, if given, the CSV file ``file``.
    """
    path = out or run_dir(spark, "prices")
    write_prices(prices_from_file(spark, file) if file else prices(spark, root), path)
    return spark.read.parquet(path).select(*PRICE_COLUMNS)


def stage_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-delimit the price list with '|' and return every record with its line number.

    The staging file is read back by header and has to hold the same records, each as often
    as the price list; otherwise this raises an error. Missing fields count as empty ones,
    since the file writes both alike.
    """
    path = out or run_dir(spark, "staged-prices")
    lines = read_table(spark, root, PRICE_LINES)
    names = header_names(lines)
    records = parse_records(lines, names)
    write_staging(records, names, path)
    typed = staged_prices_typed(spark, path)
    if typed.columns != names:
        raise ValueError(f"staged header {typed.columns} differs from the price list header {names}")
    read_back = read_staging(spark, path, infer_types=False)
    fields = F.to_json(F.array(*[F.coalesce(F.col(f"`{n}`"), F.lit("")) for n in names])).alias("record")
    copies = records.select(fields, F.lit(1).alias("n")).unionByName(read_back.select(fields, F.lit(-1).alias("n")))
    changed = copies.groupBy("record").agg(F.sum("n").alias("n")).where("n != 0").take(1)
    if changed:
        raise ValueError(f"price list and staged copy differ in the record {changed[0]['record']}")
    return records.select("line_no", *[F.col(f"`{n}`").alias(normalize_name(n)) for n in names]).select(
        "line_no", "sku", "location", "instance_type", "pricedescription", "priceperunit")


def staged_prices_typed(spark: SparkSession, path: str) -> DataFrame:
    """The staging file read by header with inferred types (as a crawler would)."""
    return read_staging(spark, path, infer_types=True)


def location_regions(spark: SparkSession, root: str) -> DataFrame:
    """Each price-list location with its region code (null when unknown)."""
    return location_regions_of(prices(spark, root))


def on_demand_offers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shared-tenancy on-demand Linux offers without preinstalled software, by type and region."""
    return on_demand_offers_of(prices(spark, root))


def offers_bound(spark: SparkSession, root: str) -> int:
    """Upper bound on the offer count: the price list's line count (a metadata-cheap count)."""
    return read_table(spark, root, PRICE_LINES).count()


def duplicate_offers(spark: SparkSession, root: str) -> DataFrame:
    """Instance types and regions that carry more than one on-demand price."""
    return duplicate_offers_of(on_demand_offers(spark, root))


# Reference SQL (DuckDB, tables as views under their names).
LOCATION_REGIONS_SQL = f"""
SELECT location, {sq.REGION_OF.format(x='location')} AS region
FROM (SELECT DISTINCT location FROM ({sq.PRICES}) p) l"""
ON_DEMAND_OFFERS_SQL = sq.OFFERS
DUPLICATE_OFFERS_SQL = f"""
SELECT instance_type, region, count(DISTINCT priceperunit) AS prices, min(priceperunit) AS min_price,
       max(priceperunit) AS max_price
FROM ({sq.OFFERS}) o GROUP BY 1, 2 HAVING count(DISTINCT priceperunit) > 1"""
