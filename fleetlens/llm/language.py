"""Language of whole texts: first the language family, then the language within it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_documents
from fleetlens.llm.toxicity import fold_of

#: Closely related languages by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNDETERMINED = "und"

#: Buckets of letter trigrams.
DIMENSIONS = 4096

#: Documents per language on which the machines are trained, about.
TRAINING_DOCS = 800

LETTER = re.compile(r"[^\W\d_]")
NO_LETTERS = bytes(c for c in range(1, 128) if not chr(c).isalpha())
BLANKED = bytes.maketrans(NO_LETTERS, b" " * len(NO_LETTERS))


def trigram_profiles(texts: list[str | None]) -> np.ndarray:
    """One unit vector per text: square roots of its counts of letter trigrams (UTF-8, lower case), hashed."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in enumerate(texts):
        letters = b" ".join(((text or "").lower().encode().translate(BLANKED)).split())
        a = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
        for i in range(0, len(a) - 2, 1 << 20):
            x = a[i:i + (1 << 20) + 2]
            grams = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)
            out[row] += np.bincount(grams >> np.uint32(20), minlength=DIMENSIONS)
    out = np.sqrt(out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def separator(x: np.ndarray, sign: np.ndarray, cost: float = 100.0, rounds: int = 300) -> np.ndarray:
    """Weights (last: the constant) of a linear support vector machine with squared hinge loss."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    side = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    step = 1 / (1 + 4 * cost)
    for i in range(rounds):
        slack = np.maximum(0, 1 - sign * (x @ ahead)).astype(np.float32)
        new = ahead - step * (ahead - 2 * cost * (x.T @ (side * sign * slack)))
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w


def _machines(x: np.ndarray, names: np.ndarray) -> dict:
    """One machine for each pair of names."""
    return {(a, b): separator(x[pick], np.where(names[pick] == a, 1, -1).astype(np.float32))
            for a, b in combinations(sorted(set(names)), 2) if (pick := np.isin(names, (a, b))).any()}


def _elect(x: np.ndarray, names: list[str], machines: dict) -> tuple[np.ndarray, np.ndarray]:
    """Per row the name with the most confidence over its machines, and that confidence (0 to 1)."""
    trust = np.zeros((len(x), len(names)))
    for (a, b), w in machines.items():
        p = 1 / (1 + np.exp(-np.clip(2 * (x @ w[:-1] + w[-1]), -30, 30)))
        trust[:, names.index(a)] += p
        trust[:, names.index(b)] += 1 - p
    trust = trust / (len(names) - 1) if len(names) > 1 else trust + 1
    best = trust.argmax(axis=1)
    return best, trust[np.arange(len(x)), best]


def fit(labelled: DataFrame) -> dict:
    """Learn from ``labelled`` (doc_id, text, lang): a hashed sample of about TRAINING_DOCS of each language."""
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    shares = F.lit(0)
    for lang, n in sizes.items():
        shares = F.when(F.col("lang") == lang, int(1e6 * min(1.0, TRAINING_DOCS / n))).otherwise(shares)

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "x": [p.tobytes() for p in trigram_profiles(list(batch["text"]))]})

    sample = rows.filter(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1_000_000)) < shares).select("text", "lang")
    seen = sample.mapInPandas(profiles, "lang string, x binary").toPandas()
    if seen.empty:
        return {"families": [], "members": {}}
    x = np.stack([np.frombuffer(b, np.float32) for b in seen["x"]])
    langs = seen["lang"].to_numpy(object)
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    families = np.array([family_of.get(lang, lang) for lang in langs], object)
    names = sorted(set(families))
    return {"families": names, "between": _machines(x, families),
            "members": {f: sorted(set(langs[families == f])) for f in names},
            "within": {f: _machines(x[families == f], langs[families == f]) for f in names}}


def predict_language(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``language`` (lang, score from 0 to 1) to ``docs``.

    A text that is null or without letters is ``und`` with score 0, as is every text when the
    model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            readable = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model["families"] else []
            for i in range(0, len(readable), 500):
                rows = np.array(readable[i:i + 500])
                x = trigram_profiles([texts.iloc[r] for r in rows])
                family, sure = _elect(x, model["families"], model["between"])
                for at, name in enumerate(model["families"]):
                    if (mine := family == at).any():
                        members = model["members"][name]
                        best, surer = _elect(x[mine], members, model["within"][name])
                        out.loc[rows[mine], "lang"] = [members[b] for b in best]
                        out.loc[rows[mine], "score"] = sure[mine] * surer
            yield out

    return docs.withColumn("language", judged("text"))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document of the corpus; one document in four is held out of training."""
    held_out = fold_of(F.col("doc_id"), 4) == 2
    docs = read_documents(spark, root)
    model = fit(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))
