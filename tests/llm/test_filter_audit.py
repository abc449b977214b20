import random
from itertools import permutations

import numpy as np
import pytest

from fleetlens.llm import filter_audit

WORDS = ["Word", "other", "third", "AB", "é", "%", "a|b"] + [f"w{i}" for i in range(150)]


def brute(docs, labels):
    """Apply the filters one after another to the documents of each part, in every order."""
    smallest = {}
    for doc, text, _ in docs:
        smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    fails, parts = {}, {}
    for doc, text, lang in docs:
        text = text or ""
        words = text.split()
        fails[doc] = {name for name, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": smallest[text] < doc}.items() if bad}
        parts.setdefault(lang or "", []).append(doc)
    quality, toxic = ({d for d, *marks in labels if marks[i] == 1} for i in (0, 1))
    rows = {}
    for part, ids in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in fails[d]}
                left -= gone
                total[name] += len(gone)
                failing = {d for d in ids if name in fails[d]}
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(fails[d] == {name} for d in ids),
                    len(gone & quality), len(gone & toxic)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def test_equals_applying_every_order(table):
    rng = random.Random(2)
    texts = [None, "", " ", "A", "x #"] + [
        " ".join(rng.choices(WORDS[:rng.choice([5, 60, 157])], k=rng.choice([5, 99, 100, 130]))) for _ in range(60)]
    texts += [" ".join(rng.sample(WORDS[7:], 110)) for _ in range(20)]
    docs = [(i, rng.choice(texts), rng.choice(["de", "en", "", None])) for i in range(300)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 400, 2)]
    made = filter_audit.filter_interactions(table(docs, "doc_id long, text string, lang string"),
                                            table(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(made) == 3 * 600
    assert {tuple(r[:3]): list(r[3:]) for r in made} == brute(docs, labels)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100, 1001])
def test_carry_save_count_of_bits(size):
    words = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
    assert filter_audit.positional_popcount(words).tolist() == [sum(int(w) >> i & 1 for w in words) for i in range(32)]


def test_odd_rows(table, odd_documents, no_documents):
    labels = table([(3, 1, 0), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    made = filter_audit.filter_interactions(odd_documents.selectExpr("*", "line AS lang", "1 AS failed"), labels)
    last = made.filter("filter_order = 'ABCDE' AND step = 1").collect()
    assert {r["part"]: (r["kept"] + r["removed"], r["good_lost"], r["toxic_lost"]) for r in last} == {
        "": (1, 0, 0), "x": (11, 2, 2)}
    assert filter_audit.filter_interactions(no_documents.selectExpr("*", "line AS lang"), labels).count() == 0
