"""Tag keys and values that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.plans import sqlparts as sq
from fleetlens.session import use_utc
from fleetlens.sources.inventory import flatten_inventory
from fleetlens.sources.tables import INVENTORY, read_table


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (text_a < text_b) of the same ``kind`` and ``tag_key`` that one inserted, removed or replaced character turns into each other.

    Two texts one edit apart are equal after one character is taken out of both at the same
    place, or out of the longer one. So each text is filed under itself and under what each
    removal leaves, and only texts filed together are compared.
    """
    def removals(mark: str) -> F.Column:
        """What is left after each removal, with ``mark`` in the gap."""
        left = F.transform(F.sequence(F.lit(1), F.length("text")), lambda i: F.concat(
            F.substring("text", F.lit(1), i - 1), F.lit(mark), F.substring("text", i + 1, F.length("text"))))
        return F.array_distinct(F.when(F.length("text") > 0, left))

    group = ["kind", "tag_key"]
    replaced = texts.select(*group, "text", F.explode(removals("\u0000")).alias("left"))
    removed = texts.select(*group, "text", F.explode(removals("")).alias("left"))
    other = lambda df: df.withColumnRenamed("text", "other")
    pairs = replaced.join(other(replaced), [*group, "left"]).where("text < other").union(
        removed.join(texts.select(*group, F.col("text").alias("left"), F.col("text").alias("other")), [*group, "left"]))
    return pairs.select(*group, F.least("text", "other").alias("text_a"), F.greatest("text", "other").alias("text_b")).distinct()


def misspelt_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag keys, and values of one key, that are one typing error apart, with the instances that carry each.

    Pairs that differ only in digits are numbering and left out.
    """
    use_utc(spark)
    tags = flatten_inventory(read_table(spark, root, INVENTORY)).select("instance_id", F.explode("tags").alias("t")).where(
        "t.Key IS NOT NULL").select("instance_id", "t.Key", "t.Value").distinct()
    used = tags.select(F.lit("key").alias("kind"), F.lit("").alias("tag_key"), F.col("Key").alias("text"), "instance_id").union(
        tags.where("Value IS NOT NULL").select(F.lit("value"), "Key", "Value", "instance_id"))
    texts = used.groupBy("kind", "tag_key", "text").agg(F.count_distinct("instance_id").alias("instances"))
    plain = lambda c: F.regexp_replace(c, "[0-9]", "")
    pairs = one_edit_pairs(texts.drop("instances")).where(plain(F.col("text_a")) != plain(F.col("text_b")))
    for side in ("a", "b"):
        pairs = pairs.join(texts.withColumnsRenamed({"text": f"text_{side}", "instances": f"instances_{side}"}),
                           ["kind", "tag_key", f"text_{side}"])
    return pairs.select("kind", "tag_key", "text_a", "text_b", "instances_a", "instances_b")


# Reference SQL (DuckDB, tables as views under their names): all texts compared with each other.
MISSPELT_TAGS_SQL = f"""
WITH t AS (SELECT DISTINCT id, t.Key AS k, t.Value AS v FROM (
  SELECT i.InstanceId AS id, unnest(i.Tags) AS t FROM ({sq.FLAT_ALL}) f) x WHERE t.Key IS NOT NULL),
u AS (SELECT 'key' AS kind, '' AS tag_key, k AS text, count(DISTINCT id) AS n FROM t GROUP BY ALL
      UNION ALL SELECT 'value', k, v, count(DISTINCT id) FROM t WHERE v IS NOT NULL GROUP BY ALL),
c AS (SELECT *, list_transform(string_split(text, ''), lambda c: unicode(c)) AS points FROM u)
SELECT a.kind, a.tag_key, a.text AS text_a, b.text AS text_b, a.n AS instances_a, b.n AS instances_b
FROM c a JOIN c b ON a.kind = b.kind AND a.tag_key = b.tag_key AND a.text < b.text
WHERE abs(length(a.text) - length(b.text)) <= 1
  AND regexp_replace(a.text, '[0-9]', '', 'g') <> regexp_replace(b.text, '[0-9]', '', 'g')
  AND CASE WHEN length(a.text) = length(b.text)
           THEN len(list_filter(list_zip(a.points, b.points), lambda p: p[1] <> p[2])) = 1
           ELSE list_contains(list_transform(range(1, greatest(length(a.text), length(b.text)) + 1), lambda i:
                  CASE WHEN length(a.text) > length(b.text) THEN left(a.text, i - 1) || substr(a.text, i + 1)
                       ELSE left(b.text, i - 1) || substr(b.text, i + 1) END),
                CASE WHEN length(a.text) > length(b.text) THEN b.text ELSE a.text END) END"""
