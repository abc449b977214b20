"""The price-list file: parsing, normalized prices table, pipe-delimited staging.

The file arrives as one row per line (``line_no``, ``line``). Lines 1-5 are a
preamble, line 6 is the header and every later line is one record of
double-quoted, comma-separated fields. Records are parsed in parallel with
``from_csv``; only the single header line is read on the driver, to name the
columns.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, functions as F

PREAMBLE_LINES = 5
HEADER_LINE = PREAMBLE_LINES + 1
# First field of the price list's header line.
HEADER_FIRST_FIELD = "SKU"
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000"}

# Columns of the published prices table that the reports and checks read.
PRICE_COLUMNS = [
    "sku", "offertermcode", "ratecode", "termtype", "unit", "priceperunit", "servicecode",
    "location", "instance_type", "vcpu", "memory", "storage", "network_performance",
    "processor_architecture", "tenancy", "operating_system", "capacitystatus",
]


def normalize_name(name: str) -> str:
    """Header name to column name: lower case, spaces as '_', '/' kept."""
    return name.lower().replace(" ", "_")


def parse_csv_line(line: str) -> list[str]:
    return next(csv.reader([line], delimiter=",", quotechar='"'))


def header_names(price_lines: DataFrame, header_line: int = HEADER_LINE) -> list[str]:
    """The header's field names, as written in the file."""
    rows = price_lines.where(F.col("line_no") == header_line).select("line").take(1)
    if not rows:
        raise ValueError(f"price list has no header at line {header_line}")
    return parse_csv_line(rows[0]["line"])


def parse_records(price_lines: DataFrame, names: list[str],
                  header_line: int = HEADER_LINE) -> DataFrame:
    """Records after the header as (line_no, one text column per header field)."""
    ddl = ", ".join(f"c{i} STRING" for i in range(len(names)))
    parsed = price_lines.where(F.col("line_no") > header_line).select(
        "line_no", F.from_csv(F.col("line"), ddl, CSV_OPTIONS).alias("r")
    )
    return parsed.select("line_no", *[F.col(f"r.c{i}").alias(n) for i, n in enumerate(names)])


def prices_table(price_lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Normalized prices: every field as text, ``vcpu`` int, ``priceperunit`` double."""
    names = names or header_names(price_lines)
    return typed_prices(parse_records(price_lines, names), names)


def typed_prices(records: DataFrame, names: list[str]) -> DataFrame:
    """Records with the header's names -> normalized names, ``vcpu`` and price typed."""
    columns = []
    for name in names:
        target = normalize_name(name)
        col = F.col(f"`{name}`")
        if target == "vcpu":
            col = col.try_cast("int")
        elif target == "priceperunit":
            col = col.try_cast("double")
        columns.append(col.alias(target))
    return records.select(*columns)


def file_records(spark: SparkSession, path: str,
                 header_first_field: str = HEADER_FIRST_FIELD) -> tuple[list[str], DataFrame]:
    """Header names and records of a price-list CSV file read as text.

    The header is the first line that starts with ``header_first_field``; every line after it is
    a record, whatever its fields hold. Records must not span lines. Row ids grow along the
    file, so the lines before the header have lower ones.
    """
    text = spark.read.text(path).withColumn("line_no", F.monotonically_increasing_id())
    first = text.where(F.col("value").startswith(f'"{header_first_field}"')).take(1)
    if not first:
        raise ValueError(f"no header line starting with {header_first_field!r} in {path}")
    names = parse_csv_line(first[0]["value"])
    records = parse_records(text.withColumnRenamed("value", "line"), names, first[0]["line_no"])
    return names, records.drop("line_no")


def prices_from_file(spark: SparkSession, path: str) -> DataFrame:
    """The normalized prices table straight from a price-list CSV file."""
    names, records = file_records(spark, path)
    return typed_prices(records, names)


def write_prices(prices: DataFrame, path: str) -> None:
    """Publish the prices table, replacing the previous load."""
    prices.write.mode("overwrite").parquet(path)


def write_staging(records: DataFrame, names: list[str], path: str) -> None:
    """Pipe-delimited staging file with a header and minimal quoting.

    Only fields holding '|', a quote or a line break are quoted; inner quotes
    are doubled. Empty fields are written bare, as minimal quoting does.
    """
    (
        records.select(*[F.col(f"`{n}`") for n in names])
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", "|")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_staging(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """Read the staging file by its header (types inferred unless asked for text)."""
    return (
        spark.read.option("header", True)
        .option("sep", "|")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", infer_types)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
