import random
import time

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm import chat, decontamination, grid_join, language, toxicity
from tests.llm.test_simhash import brute_groups


def test_control_strings_in_texts_come_back(spark, table):
    rng = random.Random(1)
    marks = ["<", "[", "\\", "|", "|>", "<|end|>\n", "<|user|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "x", "é\n", " "]
    rows = [(i, t, r, "".join(rng.choices(marks, k=rng.randint(0, 12)))) for i in range(60)
            for t, r in enumerate(rng.choices(["user", "assistant", "a|> b", None], k=rng.randint(1, 9)))]
    rows += [(99, None, None, None), (99, None, "assistant", None)]
    made = chat.format_reply_trees(chat.threads(table(rows, "conv_id long, turn long, role string, text string")))
    for r in made.select("tree", chat.read_turns(F.col("transcript")).alias("turns"),
                         chat.read_loss_texts(F.col("transcript"), F.col("loss_spans")).alias("learned")).collect():
        said = [(role or "", text or "") for i, _, role, text in rows if i == r["tree"]]
        assert [tuple(t) for t in r["turns"]] == said
        assert r["learned"] == [text for role, text in said if role == "assistant"]


def test_best_branch_of_a_reply_tree_is_chosen(table):
    posts = [(1, 1, None, 1.0), (1, 2, 1, 5.0), (1, 3, 1, 0.0), (1, 4, 3, 9.0), (1, 5, 4, 9.0), (2, 7, 8, 1.0),
             (2, 8, 7, 1.0), (3, 1, 99, None)]
    paths = chat.reply_paths(table(posts, "tree long, node long, parent long, score double"), 2)
    found = {}
    for r in paths.orderBy("tree", "rank", "position").collect():
        found.setdefault((r["tree"], r["rank"]), []).append(r["node"])
    assert found == {(1, 1): [1, 3, 4, 5], (1, 2): [1, 2], (3, 1): [1]}


@given(st.integers(0, 2**32), st.integers(0, 6), st.booleans())
@settings(max_examples=60, deadline=None)
def test_probes_are_found_within_their_edits(seed, edits, related):
    rng = random.Random(seed)
    word = lambda n: bytes(rng.choices(b"abcdefghijklmnop", k=n))
    item, before, after = word(60), word(rng.randint(0, 90)), word(rng.randint(10, 90))
    copy = bytearray(item)
    for _ in range(edits):
        at = rng.randrange(len(copy))
        rng.choice([lambda: copy.pop(at), lambda: copy.insert(at, 122), lambda: copy.__setitem__(at, 122)])()
    text = before + (bytes(copy) if related else word(60)) + after
    probe, _, found = decontamination.ProbeIndex([(1, item)]).matches(np.frombuffer(text + b"\0" * 8, np.uint8))
    assert bool(len(probe)) == related and (not related or found.min() <= edits)


def test_leaks_are_reported_by_document(table, odd_documents, no_documents):
    words = [f"w{i * 7919 % 1000}" for i in range(60)]
    docs = table([(1, "x y " + " ".join(words).upper() + "! z"), (2, "clean text " * 30), (None, " ".join(words))],
                 "doc_id long, text string")
    bench = table([(5, " ".join(words)), (6, None), (7, "ok"), (5, " ".join(words))], "item_id long, text string")
    assert {tuple(r) for r in decontamination.benchmark_leaks(docs, bench).collect()} >= {(1, 5, 0)}
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, bench).collect()] == [2]
    assert decontamination.without_leaks(odd_documents, bench).count() == odd_documents.count()
    assert decontamination.benchmark_leaks(no_documents, bench.limit(0)).count() == 0


def test_repetitive_texts_are_counted_in_bounded_slices(monkeypatch):
    rng = random.Random(6)
    items = [(1, b"0" * 200), (2, b"0" * 90 + b"ab" * 40), (3, bytes(rng.choices(b"ab", k=300))), (4, b"0" * 60)]
    texts = pd.Series(["0" * 3000, "ab" * 300, "".join(rng.choices("ab", k=2000)), None, items[2][1][50:150].decode()])

    def found():
        rows = pd.concat(decontamination.BenchmarkSearch(items).leaks(texts))
        return set(rows.itertuples(index=False, name=None))

    whole = found()
    assert {(0, 1, 0), (0, 2, 0), (0, 4, 0), (1, 2, 0), (4, 3, 0)} <= whole
    monkeypatch.setattr(decontamination, "WINDOW_LETTERS", 500)
    monkeypatch.setattr(decontamination, "WINDOW_GRAMS", 20_000)
    assert {(place, item) for place, item, _ in found()} == {(place, item) for place, item, _ in whole}


def edits_within(passage: str, text: str) -> int:
    """Least edits between a passage and any stretch of a text, letter by letter."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_leaks_equal_those_of_a_full_comparison(table):
    # Made-up benchmark texts of one probe each, and documents that hold some of them with 0 to 9 letters changed.
    rng = random.Random(9)
    items = ["".join(rng.choices("abcdefgh", k=60)) for _ in range(4)]
    docs = []
    for i in range(40):
        copy = list(items[i % 4])
        for at in rng.sample(range(60), i // 4):
            copy[at] = "z"
        docs.append((i, "".join(rng.choices("abcdefgh", k=rng.randint(0, 50))) + " " + "".join(copy) + " abc"))
    made = decontamination.benchmark_leaks(table(docs, "doc_id long, text string"),
                                           table(list(enumerate(items)), "item_id long, text string")).collect()
    full = {(i, j, edits_within(item, text.replace(" ", ""))) for i, text in docs for j, item in enumerate(items)}
    assert {tuple(r) for r in made} == {row for row in full if row[2] <= decontamination.PROBE_EDITS}


def test_short_passages_and_short_texts_are_found(table):
    # Made-up benchmark: one long text, of which each document repeats 60 letters, and short ones.
    rng = random.Random(3)
    item = "".join(rng.choices("abcdefghijklmnop", k=200))
    docs = [(i, f"zzz {item[i:i + 60]} zzz") for i in range(141)]
    docs += [(500, "Quiz: who wrote it? Me."), (501, "OK!"), (502, "look ok"), (503, "who wrote at")]
    bench = table([(1, item), (2, "Who wrote it?"), (3, "ok"), (4, "?!")], "item_id long, text string")
    found = decontamination.benchmark_leaks(table(docs, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 1) for i in range(141)} | {(500, 2), (501, 3)}


def test_vector_links_equal_those_of_all_pairs(table, monkeypatch):
    monkeypatch.setattr(grid_join, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    seeds = rng.normal(size=(12, 6))
    x = np.concatenate([rng.normal(size=(60, 6)), np.repeat(seeds, 8, axis=0) + rng.normal(size=(96, 6)) * 0.17])
    rows = [(i, (v * [1, 1e200, 1e-200][i % 3]).tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 6), (902, [None, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [])]
    made = {r["vec_id"]: r for r in grid_join.near_vectors(table(rows + odd, "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (u @ u.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    groups = brute_groups(range(len(x)), np.argwhere(near).tolist())
    assert near.sum() > 100
    assert {i: (r["n_links"], r["component_id"]) for i, r in made.items() if i < 900} == {
        i: (int(near[i].sum()), groups[i]) for i in range(len(x))}
    assert all(made[i]["n_links"] == 0 and made[i]["kept"] for i, _ in odd)


def test_best_segments_cannot_be_improved():
    rng = random.Random(2)
    for _ in range(200):
        s = [rng.choice([-2, -1, -0.5, 0.5, 1, 3]) for _ in range(rng.randint(0, 12))]
        found = toxicity.best_segments(np.array(s, float))
        best = max((sum(s[a:b]) for a in range(len(s)) for b in range(a + 1, len(s) + 1)), default=0)
        assert max((x for *_, x in found), default=0) == max(0, best)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:])) and all(sum(s[a:b]) == x for a, b, x in found)


@pytest.mark.parametrize("rows", [0, 400])
def test_learned_judgements_hold_on_new_documents(table, odd_documents, rows):
    rng = random.Random(7)
    # Made-up languages and insults.
    words = {"en": ["the", "thing", "with"], "de": ["der", "nicht", "ich"], "fr": ["une", "leur", "eau"]}
    docs = [(i, " ".join(rng.choices(words[lang], k=30)) + (" grumph" if i % 4 == 0 else ""), lang, int(i % 4 == 0))
            for i in range(rows) for lang in [rng.choice(list(words))]]
    known = table(docs, "doc_id long, text string, lang string, toxic int")
    judged = toxicity.toxicity(odd_documents.union(known.limit(0).select("doc_id", "text", "lang")), toxicity.fit(known))
    assert judged.count() == odd_documents.count() and judged.filter("toxicity.score not between 0 and 1").count() == 0
    assert {r["lang"] for r in language.predict_language(odd_documents.filter("doc_id < 3"), language.fit(known)).select(
        "language.lang").collect()} == {"und"}
    if rows:
        new = table([(1, "the thing with grumph", None), (2, "ich nicht der der nicht", None)], "doc_id long, text string, x string")
        scores = {r["doc_id"]: r for r in toxicity.toxicity(new, toxicity.fit(known)).select("doc_id", "toxicity.*").collect()}
        assert scores[1]["score"] > 0.5 > scores[2]["score"] and scores[1]["passages"][0]["start"] == 15
        assert {r["doc_id"]: r["language"]["lang"] for r in language.predict_language(new, language.fit(known)).collect()} == {
            1: "en", 2: "de"}


def test_rare_toxic_labels_are_not_lost_in_the_sample(table, monkeypatch):
    # Made-up documents: two in 400 are labelled toxic and share words that no other has.
    monkeypatch.setattr(toxicity, "CALIBRATION_ROWS", 40)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["sun", "tree", "road", "house", "bird", "lake"], k=30)), 0) for i in range(398)]
    rows += [(i, "vile nasty rotten " * 10, 1) for i in (398, 399)]
    model = toxicity.fit(table(rows, "doc_id long, text string, toxic int"))
    scored = toxicity.toxicity(table([(1, rows[0][1]), (2, rows[-1][1])], "doc_id long, text string"), model)
    calm, rude = (r["toxicity"]["score"] for r in scored.orderBy("doc_id").collect())
    assert calm < 0.1 < rude
