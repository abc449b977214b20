"""Toxic passages and documents, learned from labelled documents."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import merge_arrays, read_documents, stage

WORD = re.compile(r"\w+")

#: Leading characters by which a word is counted, short to long, and last the whole word (cut at 64).
STEMS = (3, 5, 8, 64)
BUCKETS = 1 << 18

#: Weight, in documents, of the prior that each stem takes from the next shorter one.
PRIOR_DOCS = 30.0

#: Words whose score a worker remembers.
REMEMBERED_WORDS = 300_000

#: Taken off each word's log-odds, so that a run of ordinary words loses score.
DRIFT = 1.0

#: Labelled documents from which the model learns, about; with more, each label is sampled by a hash of the id.
TRAINING_ROWS = 200_000

#: Labelled documents on which the calibration is fitted, at most.
CALIBRATION_ROWS = 20_000

#: A passage counts when so good a one is expected in fewer clean documents than this share.
SIGNIFICANT = 0.05


def fold_of(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document id, from its decimal text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def _stem_buckets(words: list[str]) -> np.ndarray:
    return np.array([[crc32(w[:n].encode()) % BUCKETS for n in STEMS] for w in words], np.int64).reshape(-1, len(STEMS))


def _count_documents(batches: Iterator[pd.DataFrame]) -> list[np.ndarray]:
    """Per label, the number of documents and, per stem bucket, of documents with such a word."""
    counts = np.zeros((2, len(STEMS), BUCKETS), np.int64)
    docs = np.zeros((2, 64), np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(WORD.findall((text or "").lower()))
            for level, size in enumerate(STEMS):
                stems = [crc32(s.encode()) % BUCKETS for s in {w[:size] for w in words}]
                counts[toxic, level][np.unique(np.array(stems, np.int64))] += 1
            docs[toxic, 0] += 1
    return [counts[0].ravel(), counts[1].ravel(), docs[0], docs[1]]


def word_scorer(clean: np.ndarray, toxic: np.ndarray, share: float,
                own: int | None = None) -> Callable[[list[str]], np.ndarray]:
    """A function from words to their log-odds of toxic against clean documents, less the drift.

    Each stem's toxic share has a Dirichlet prior centred on the share of the next shorter
    stem, the shortest on that of all documents; an unseen word thus scores as its stem does.
    For words of a document that was itself counted, ``own`` is its label: its share in the
    counts is left out, as if it were new.
    """
    known: dict[str, float] = {}
    base = np.log(share / (1 - share))

    def score(words: list[str]) -> np.ndarray:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list({w for w in words if w not in known})
        if new:
            buckets, part = _stem_buckets(new), np.full(len(new), share)
            for level in range(len(STEMS)):
                bad = toxic[level][buckets[:, level]] - (own == 1)
                good = clean[level][buckets[:, level]] - (own == 0)
                part = (bad + PRIOR_DOCS * part) / (bad + good + PRIOR_DOCS)
            known.update(zip(new, (np.log(part / (1 - part)) - base - DRIFT).tolist()))
        return np.array([known[w] for w in words])

    return score


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in one pass over its positive scores.

    A segment is maximal if no longer one around it scores more and no part of it can be
    left out for a gain; segments do not overlap.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum at end, last one that began lower
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, total[i], total[i + 1]
        back = len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= low:
                back = found[back][4]
            if back < 0 or found[back][3] >= high:
                break
            start, low, next_back = found[back][0], found[back][2], found[back][4]
            del found[back:]
            back = next_back
        found.append((start, i + 1, low, high, back))
    return [(a, b, float(high - low)) for a, b, low, high, _ in found]


def _evidence(segments: list[float], words: int, rate: float, level: float) -> tuple[float, float]:
    """Minus log p-value of the best segment, and the sum over all significant ones.

    The best score of n clean words follows an extreme-value law with the given rate and level.
    """
    if not segments:
        return 0.0, 0.0
    expected = np.exp(np.log(words) - rate * (np.array(segments) - level))
    surprise = -np.log(np.maximum(-np.expm1(-expected), 1e-12))
    return float(surprise.max()), float(surprise[surprise > -np.log(SIGNIFICANT)].sum())


def _extreme_value_law(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Rate and level of the best scores of clean documents, by moments."""
    rate = 1.0
    for _ in range(20):
        rest = best - np.log(words) / rate
        rate = min(5.0, max(0.05, np.pi / np.sqrt(6) / max(rest.std(), 1e-3)))
    return rate, float((best - np.log(words) / rate).mean() - 0.5772 / rate)


def _logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression (last: the constant) by Newton's method with a small ridge.

    Each row counts as often as ``times`` says.
    """
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (times * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (times * (p - y)) + 0.1 * w)
    return w


def _features(sums: np.ndarray, rate: float, level: float) -> np.ndarray:
    return np.array([np.log1p(_evidence(s, n, rate, level)) for s, n in sums]).reshape(-1, 2)


def sampled_shares(rows_of: np.ndarray, most: int) -> np.ndarray:
    """The share of the rows of each label to keep for about ``most`` in all, so that a rare label keeps half of them or all its own."""
    return np.minimum(1.0, np.maximum(most / 2, most - rows_of[::-1]) / np.maximum(rows_of, 1))


def fit(labelled: DataFrame, rows_of: np.ndarray | None = None) -> dict | None:
    """Learn from ``labelled`` (doc_id, text, toxic 0 or 1); None if it lacks either label.

    If ``labelled`` is a sample, ``rows_of`` tells how many clean and toxic documents there are.
    All documents give the word counts. A hashed sample of about CALIBRATION_ROWS of them,
    each scored without its own share in the counts, gives the extreme-value law and the
    calibration. Each label has at least half of the sample or all its rows in it, so a rare
    one is not missed; the calibration weighs the labels by their true shares.
    """
    rows = labelled.filter("toxic in (0, 1)").select(
        "text", F.col("toxic").cast("int").alias("toxic"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 40)).alias("part"))
    clean, toxic, n_clean, n_toxic = merge_arrays(
        rows.select("text", "toxic"), _count_documents, lambda a, b: [x + y for x, y in zip(a, b)])
    if not n_clean[0] or not n_toxic[0]:
        return None
    model = {"clean": clean.reshape(len(STEMS), -1).astype(np.float32),
             "toxic": toxic.reshape(len(STEMS), -1).astype(np.float32),
             "share": float(n_toxic[0] / (n_clean[0] + n_toxic[0]))}
    here = np.array([n_clean[0], n_toxic[0]], float)
    rows_of, kept = here if rows_of is None else rows_of, sampled_shares(here, CALIBRATION_ROWS)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def segment_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = [word_scorer(**shared.value, own=label) for label in (0, 1)]
        for batch in batches:
            words = [WORD.findall((t or "").lower()) for t in batch["text"]]
            yield pd.DataFrame({"segments": [[s for *_, s in best_segments(score[label](w))]
                                             for w, label in zip(words, batch["toxic"])],
                                "words": [max(1, len(w)) for w in words], "toxic": batch["toxic"]})

    below = [int((1 << 40) * share) for share in kept]
    sample = rows.filter(F.col("part") < F.when(F.col("toxic") == 1, below[1]).otherwise(below[0])).select("text", "toxic")
    seen = sample.mapInPandas(segment_scores, "segments array<double>, words long, toxic int").toPandas()
    if seen["toxic"].nunique() < 2:
        return None
    best = np.array([max(s, default=0.0) for s in seen["segments"]])
    calm = (seen["toxic"] == 0).to_numpy()
    model["rate"], model["level"] = _extreme_value_law(best[calm], seen["words"].to_numpy()[calm])
    sums = list(zip(seen["segments"], seen["words"]))
    label = seen["toxic"].to_numpy()
    times = (rows_of / rows_of.sum() * len(label) / np.bincount(label, minlength=2))[label]
    model["weights"] = _logistic(_features(sums, model["rate"], model["level"]), label, times)
    return model


def toxicity(docs: DataFrame, model: dict | None, column: str = "toxicity") -> DataFrame:
    """Add ``column``: score (0 to 1) and passages (start and length in characters, surprise) to ``docs``.

    Passages are the segments of words that clean documents hardly ever match. A null text
    scores as an empty one. Without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start:int,length:int,surprise:double>>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        score = model and word_scorer(model["clean"], model["toxic"], model["share"])
        for texts in batches:
            scores, passages = [], []
            for text in texts:
                lowered = (text or "").lower() if model else ""
                words = WORD.findall(lowered)
                found = best_segments(score(words)) if words else []
                passages.append(_passages(text, found, len(words), model) if found else [])
                if model:
                    x = _features([([s for *_, s in found], max(1, len(words)))], model["rate"], model["level"])
                    scores.append(float(1 / (1 + np.exp(-(x[0] @ model["weights"][:2] + model["weights"][2])))))
                else:
                    scores.append(0.0)
            yield pd.DataFrame({"score": scores, "passages": passages})

    return docs.withColumn(column, judged("text"))


def _passages(text: str, found: list[tuple[int, int, float]], words: int, model: dict) -> list[dict]:
    strong = [(a, b, p) for a, b, s in found
              if (p := _evidence([s], words, model["rate"], model["level"])[0]) > -np.log(SIGNIFICANT)]
    if not strong:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    return [{"start": spans[a][0], "length": spans[min(b, len(spans)) - 1][1] - spans[a][0], "surprise": p}
            for a, b, p in strong if a < len(spans)]


def learned(docs: DataFrame, labels: DataFrame) -> dict | None:
    """The model learned from ``docs`` with a label in ``labels``, without the fold (one in five) that is held out.

    A document with labels of both kinds counts as toxic. The chosen ids, TRAINING_ROWS at most
    but for chance, go to all tasks, so no text is shuffled; their documents are stored once.
    """
    known = labels.filter(fold_of(F.col("doc_id"), 5) != 0).filter("toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rows_of = np.array([counts.get(label, 0) for label in (0, 1)], float)
    clean, toxic = (int((1 << 40) * share) for share in sampled_shares(rows_of, TRAINING_ROWS))
    part = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1 << 40))
    chosen = known.filter(part < F.when(F.col("toxic") == 1, toxic).otherwise(clean))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit(stage(rows, "labelled_documents"), rows_of)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as toxic (0.5 or more), learned from ``labels`` (doc_id, toxic)."""
    return toxicity(docs, learned(docs, labels), "__toxicity").filter("__toxicity.score < 0.5").drop("__toxicity")


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document of the corpus."""
    docs = read_documents(spark, root)
    scored = toxicity(docs.select("doc_id", "text"), learned(docs, read_documents(spark, root, "labels")))
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"),
                         F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"))
