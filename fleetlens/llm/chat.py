"""Reply trees as chat transcripts for training, with the parts that bear loss.

A transcript is a sequence of turns ``<|role|>text<|end|>`` and a line break. Strings in a
text that this or another common chat format would take as control get a backslash after
their first character (one more, where they have some), so nothing a participant wrote can
open or end a turn, and taking one backslash away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stage

#: What makes a string after its first character, < or [, a control string.
CONTROL = r"(?=\||</?SYS>>|/?(?:s|bos|eos|pad|unk|mask)>|/?INST\]|/?(?:TOOL_CALLS|AVAILABLE_TOOLS|TOOL_RESULTS)\])"
END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2")


def turn_text(role: Column, text: Column) -> Column:
    """One turn of a transcript; ``text`` is escaped already."""
    return F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>"), text, F.lit(END))


def read_turns(transcript: Column) -> Column:
    """The turns (role, text) of a transcript."""
    parts = F.split(transcript, r"<\|end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda turn: F.struct(
        F.url_decode(F.regexp_extract(turn, r"^<\|([^|]*)\|>", 1)).alias("role"),
        unescape(F.regexp_replace(turn, r"^<\|[^|]*\|>", "")).alias("text")))


def read_loss_texts(transcript: Column, spans: Column) -> Column:
    """The texts under the loss spans of a transcript, in order."""
    whole = transcript.cast("binary")
    return F.transform(spans, lambda span: unescape(
        F.substring(whole, span["start"] + 1, span["length"]).cast("string")))


def reply_paths(posts: DataFrame, branches: int = 1) -> DataFrame:
    """Root-to-leaf paths of reply trees: (tree, leaf, rank, path_score, node, position).

    ``posts`` has tree, node, parent and score. Every round of self-joins doubles the
    stretch of ancestors that a post knows, so a thread of n replies takes log2(n) rounds.
    The leaves of a tree are ranked by the mean score of their path, longer paths and then
    lower ids first; the best ``branches`` are followed back to the root.

    A post whose parent does not exist is a root. Posts whose replies run in a circle have
    no root and are in no path.
    """
    known = posts.select("tree", F.col("node").alias("parent")).distinct()
    rooted = posts.join(known.withColumn("exists", F.lit(True)), ["tree", "parent"], "left")
    reach = stage(rooted.select("tree", "node", F.when(F.col("exists"), F.col("parent")).alias("up"),
                                F.coalesce("score", F.lit(0.0)).cast("double").alias("total"),
                                F.lit(1).cast("long").alias("depth")), "reply_steps")
    jumps, open_posts = [], reach.filter("up IS NOT NULL").count()
    longest = reach.count()
    while open_posts and 1 << len(jumps) <= longest:
        jumps.append(reach.filter("up IS NOT NULL").select("tree", "node", "up"))
        above = reach.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("depth").alias("further"))
        moved = reach.filter("up IS NOT NULL").join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("further")).alias("depth"))
        reach = stage(moved.unionByName(reach.filter("up IS NULL")), "reply_steps")
        open_posts = reach.filter("up IS NOT NULL").count()

    parents = posts.select("tree", F.col("parent").alias("node")).dropna().distinct()
    leaves = reach.filter("up IS NULL").join(parents, ["tree", "node"], "left_anti").withColumn(
        "path_score", F.col("total") / F.col("depth"))
    best = Window.partitionBy("tree").orderBy(F.desc("path_score"), F.desc("depth"), "node")
    steps = leaves.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= branches).select(
        "tree", F.col("node").alias("leaf"), "rank", "path_score", "node", F.col("depth").alias("position"))
    for i, jump in reversed(list(enumerate(jumps))):  # long steps first, while few posts are marked
        place = F.struct(F.col("node"), F.col("position"))
        higher = F.struct(F.col("up").alias("node"), (F.col("position") - (1 << i)).alias("position"))
        steps = steps.join(jump, ["tree", "node"], "left").select(
            "tree", "leaf", "rank", "path_score",
            F.inline(F.when(F.col("up").isNull(), F.array(place)).otherwise(F.array(place, higher))))
    return steps


def format_reply_trees(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """Transcripts of the best ``branches`` paths of each reply tree.

    ``messages`` has tree, node, parent, role, text and score. The result has tree, leaf,
    rank, path_score, ``transcript`` and ``loss_spans`` (start and length in UTF-8 bytes of
    the transcript), which cover the texts of ``learned_role`` and nothing between them.

    Null roles and texts count as empty, null scores as 0. Of rows that repeat a node of a
    tree one stays, the first by parent, role and text. Rows without tree or node are left out.
    """
    rows = messages.filter("tree IS NOT NULL AND node IS NOT NULL").groupBy("tree", "node").agg(
        F.min(F.struct("parent", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"), "score")).alias("post"))
    posts = stage(rows.select("tree", "node", "post.*"), "posts")
    paths = reply_paths(posts.select("tree", "node", "parent", "score"), branches)
    turns = paths.join(posts.select("tree", "node", "role", escape(F.col("text")).alias("text")), ["tree", "node"])
    turns = turns.withColumn("turn", turn_text(F.col("role"), F.col("text")))
    so_far = Window.partitionBy("tree", "leaf").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    text_end = F.sum(F.octet_length("turn")).over(so_far) - len(END)
    size = F.octet_length("text")
    span = F.when(F.col("role") == learned_role, F.struct((text_end - size).alias("start"), size.alias("length")))
    whole = turns.withColumn("span", span).groupBy("tree", "leaf", "rank", "path_score").agg(
        F.array_sort(F.collect_list(F.struct("position", "turn", "span"))).alias("turns"))
    spans = F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull())
    return whole.select("tree", "leaf", "rank", "path_score",
                        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("transcript"),
                        spans.alias("loss_spans"))


def threads(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) as reply trees, where each turn answers the one before.

    Turns without a number come last; rows that repeat a turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    at = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree"), at.alias("node"), "role", "text").withColumns(
        {"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)})


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from its transcript."""
    made = format_reply_trees(threads(conversations))
    read = made.select(F.col("tree").alias("conv_id"), "transcript", read_turns(F.col("transcript")).alias("turns"),
                       F.array_join(read_loss_texts(F.col("transcript"), F.col("loss_spans")), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("transcript").cast("long").alias("formatted_chars"))
