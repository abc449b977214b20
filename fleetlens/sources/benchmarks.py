"""Network benchmark documents: parsing, landing runs and reading them back.

Bodies are parsed with ``from_json`` against a narrow schema (only the fields
the jobs read), so the parser skips the per-stream detail. A body that does
not parse fills the corrupt-record column and is set aside.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from fleetlens.functions.text import text_double
from fleetlens.session import shared_dir

DOC_KEYS = ["account_id", "object_key", "uploaded_at"]
RUN_KEYS = ["account_id", "object_key"]
CORRUPT = "_corrupt_record"
# Landed files keep upload times to the microsecond.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

BODY_SCHEMA = T.StructType(
    [
        T.StructField("start", T.StructType([
            T.StructField("timestamp", T.StructType([T.StructField("timesecs", T.StringType())])),
        ])),
        T.StructField("intervals", T.ArrayType(T.StructType([
            T.StructField("sum", T.StructType([T.StructField("bits_per_second", T.StringType())])),
        ]))),
        T.StructField("error", T.StringType()),
        T.StructField("instanceType", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

def distinct_docs(docs: DataFrame) -> DataFrame:
    """Uploads without exact repeats (rows equal on the upload keys are copies)."""
    return docs.dropDuplicates(DOC_KEYS)


def latest_uploads(docs: DataFrame) -> DataFrame:
    """The latest upload per (account_id, object_key): a rerun replaces earlier ones.

    Exact copies collapse in the same aggregate (map-side first), so no
    separate de-duplication pass is needed.
    """
    latest = docs.groupBy(*RUN_KEYS).agg(F.max(F.struct("uploaded_at", "body")).alias("u"))
    return latest.select(*RUN_KEYS, "u.uploaded_at", "u.body")


def parse_body(body: Column) -> Column:
    return F.from_json(body, BODY_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def with_parsed(docs: DataFrame) -> DataFrame:
    """Add the parsed ``doc`` and whether the body is JSON at all; a field of an unexpected type is null."""
    return docs.withColumn("doc", parse_body(F.col("body"))).withColumn("valid_json", is_json(F.col("body")))


def is_json(body: Column) -> Column:
    """Whether a text is exactly one JSON value in the strict sense.

    Spark's JSON functions ignore what follows a value, and some accept single quotes and raw
    control characters. Set into an array and into an object, the text has to end where they
    do, and the strict parser reads the object without complaint.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    options = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    member = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), f"`no such field` string, {CORRUPT} string", options)
    return F.coalesce(alone & member[CORRUPT].isNull(), F.lit(False))


def has_field(body: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(body), F.lit(name)), F.lit(False))


def reject_reasons(docs: DataFrame) -> DataFrame:
    """Distinct uploads that cannot serve the network report, with the first reason.

    Order: ``invalid_json``, ``error`` (the body has an error field),
    ``no_type`` (instanceType missing or empty), ``no_intervals``.
    """
    parsed = with_parsed(distinct_docs(docs))
    doc_type = F.col("doc.instanceType")
    reason = (
        F.when(~F.col("valid_json"), F.lit("invalid_json"))
        .when(has_field(F.col("body"), "error"), F.lit("error"))
        .when(doc_type.isNull() | (doc_type == ""), F.lit("no_type"))
        .when(F.coalesce(F.array_size("doc.intervals"), F.lit(0)) == 0, F.lit("no_intervals"))
    )
    return parsed.select(*DOC_KEYS, reason.alias("reason")).where(F.col("reason").isNotNull())


def run_date_of(object_key: Column) -> Column:
    """Date of ``network/YYYY/MM/DD/<type>.json``."""
    return F.try_to_date(F.regexp_extract(object_key, r"^network/(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd")


def interval_bps(intervals: Column) -> Column:
    """Per-interval ``sum.bits_per_second`` in order; no intervals give ``[]``."""
    values = F.transform(intervals, lambda i: text_double(i["sum"]["bits_per_second"]))
    return F.coalesce(values, F.array().cast("array<double>"))


def runs_from_docs(docs: DataFrame) -> DataFrame:
    """Landed runs: latest upload per key, valid JSON only, with the run columns."""
    parsed = with_parsed(latest_uploads(docs)).where("valid_json")
    return parsed.select(
        *DOC_KEYS,
        run_date_of(F.col("object_key")).alias("run_date"),
        F.col("doc.region").alias("region"),
        F.col("doc.instanceType").alias("instancetype"),
        interval_bps(F.col("doc.intervals")).alias("interval_bps"),
    )


def json_string(value: Column) -> Column:
    """A string as a JSON string literal (quotes and escapes added); null stays null."""
    return F.regexp_replace(F.to_json(F.array(value)), r"^\[|\]$", "")


def kept_document(body: Column) -> Column:
    """One-line JSON keeping the document's start, intervals, end, type and region."""
    def raw(path: str) -> Column:
        return F.coalesce(F.get_json_object(body, f"$.{path}"), F.lit("null"))

    def text(path: str) -> Column:
        value = F.get_json_object(body, f"$.{path}")
        return F.coalesce(json_string(value), F.lit("null"))

    return F.concat(
        F.lit('{"start":'), raw("start"),
        F.lit(',"intervals":'), raw("intervals"),
        F.lit(',"end":'), raw("end"),
        F.lit(',"instanceType":'), text("instanceType"),
        F.lit(',"region":'), text("region"),
        F.lit("}"),
    )


def landed_lines(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(runs to land, quarantined uploads) from raw upload rows."""
    parsed = with_parsed(latest_uploads(docs))
    keys = F.to_json(F.struct(*DOC_KEYS), {"timestampFormat": TIMESTAMP_FORMAT})
    line = F.concat(keys.substr(F.lit(1), F.length(keys) - 1), F.lit(',"document":'),
                    kept_document(F.col("body")), F.lit("}"))
    runs = parsed.where("valid_json").select(
        line.alias("value"),
        run_date_of(F.col("object_key")).alias("run_date"),
        F.col("doc.region").alias("run_region"),
        F.col("doc.instanceType").alias("client_type"),
    )
    rejected = parsed.where(~F.col("valid_json")).select(
        *DOC_KEYS, "body", F.to_date("uploaded_at").alias("upload_date")
    )
    return runs, rejected


def write_runs(lines: DataFrame, path: str, dates: DataFrame | None = None) -> None:
    """One-line JSON per run, by date, region and client type.

    All that was landed before for the run dates in ``dates`` (run_date; by default those
    of the runs) is replaced: a partition without a run any more is overwritten with a blank line, which readers skip.
    """
    shared_dir(lines.sparkSession)
    keys = ["run_date", "run_region", "client_type"]
    try:
        landed = lines.sparkSession.read.schema(
            "value string, run_date date, run_region string, client_type string").text(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        old, new, day = landed.select(*keys).distinct(), lines.select(*keys).distinct(), (dates or lines.select("run_date")).distinct()
        same = [old[k].eqNullSafe(new[k]) for k in keys]
        stale = old.join(day, old["run_date"].eqNullSafe(day["run_date"]), "left_semi").join(new, same, "left_anti")
        lines = lines.unionByName(stale.withColumn("value", F.lit("")).checkpoint())
    (
        lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "run_region", "client_type")
        .text(path)
    )


def write_quarantine(rejected: DataFrame, path: str) -> None:
    (
        rejected.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upload_date")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def read_uploaded_files(spark: SparkSession, path: str, account_id: str) -> DataFrame:
    """Upload rows from a folder of benchmark files (``network/YYYY/MM/DD/<type>.json``).

    Each file holds one document on one line. The object key is the file's
    path from ``network/`` on, the upload time its modification time; the
    rows have the layout :func:`runs_from_docs` and :func:`landed_lines` read.
    """
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(path)
    file_path = F.url_decode(F.col("_metadata.file_path"))
    return files.where(F.length(F.trim("value")) > 0).select(
        F.lit(account_id).alias("account_id"),
        F.regexp_extract(file_path, r"(network/\d{4}/\d{2}/\d{2}/[^/]+)$", 1).alias("object_key"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.col("value").alias("body"),
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Landed runs back from their JSON lines (type and region as the document has them)."""
    schema = T.StructType(
        [
            T.StructField("account_id", T.StringType()),
            T.StructField("object_key", T.StringType()),
            T.StructField("uploaded_at", T.TimestampType()),
            T.StructField("document", T.StructType([
                T.StructField("intervals", BODY_SCHEMA["intervals"].dataType),
                T.StructField("instanceType", T.StringType()),
                T.StructField("region", T.StringType()),
            ])),
            T.StructField("run_date", T.DateType()),
            T.StructField("run_region", T.StringType()),
            T.StructField("client_type", T.StringType()),
        ]
    )
    landed = spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    return landed.select(
        *DOC_KEYS,
        "run_date",
        F.col("document.region").alias("region"),
        F.col("document.instanceType").alias("instancetype"),
        interval_bps(F.col("document.intervals")).alias("interval_bps"),
    )
