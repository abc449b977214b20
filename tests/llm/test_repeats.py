import hashlib
import random
from collections import Counter

import pytest

from fleetlens.llm import repeats


def brute(texts, length):
    """Per text the bytes left and the (start, length) of each cut, by counting every string."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t) + 2)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i + 1:i + length + 1] = b"\1" * length
        edges = [i for i in range(len(t) + 1) if gone[i] != gone[i + 1]]
        out.append((bytes(b for b, g in zip(t, gone[1:]) if not g), [(a, b - a) for a, b in zip(edges[::2], edges[1::2])]))
    return out


def made_up_texts(rng, length, count):
    """Random texts that share passages, with runs of one letter and copies, made up for the tests."""
    passages = ["".join(rng.choices("abcé \n", k=rng.randint(length // 2, 3 * length))) for _ in range(8)]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(0, 6)):
            passage = rng.choice(passages)
            a = rng.randint(0, len(passage) - 1)
            parts.append(rng.choice([passage, passage[a:], passage[:a], "x" * rng.randint(0, 2 * length), "ab" * length,
                                     "".join(rng.choices("abcdefg", k=rng.randint(0, 2 * length)))]))
        texts.append("".join(parts))
    return texts + texts[:5] + [None, ""]


@pytest.mark.parametrize("length, group_rows", [(12, 4096), (30, 4), (61, 1)])
def test_cuts_what_counting_every_string_finds(table, monkeypatch, length, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    texts = made_up_texts(random.Random(length), length, 60)
    made = repeats.drop_repeats(table(list(enumerate(texts)), "doc_id long, text string"), length).collect()
    expected = brute([(t or "").encode() for t in texts], length)
    for row in made:
        kept, removed = expected[row["doc_id"]]
        assert bytes(row["kept"]) == kept and [tuple(r) for r in row["removed"]] == removed
    assert len(made) == len(texts)


def test_groups_stay_whole_when_a_join_becomes_a_broadcast(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "12k", "spark.sql.adaptive.autoBroadcastJoinThreshold": "12k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    rng = random.Random(3)

    def letters(count):
        return "".join(rng.choices("abcdefgh", k=count))

    shared = [letters(40) for _ in range(20)]
    texts = [letters(50) + shared[i % 20] + letters(50) for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        made = repeats.drop_repeats(docs, 30).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    expected = brute([t.encode() for t in texts], 30)
    assert sum(bytes(r["kept"]) != expected[r["doc_id"]][0] for r in made) == 0 and len(made) == len(texts)


def test_first_digits_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc", k=n)).encode() + b"a" * 300 for n in (1000, 0, 40, 7)] + [None, b"short"]

    def digits():
        tables = [repeats.segments(parts, 30) for parts in repeats._blocks(texts, 30)]
        return sorted((text, start + i, digit, start + place) for t in tables
                      for text, start, starts, place, digit, _ in zip(*(v.tolist() for v in t.values()))
                      for i in range(starts))

    whole = digits()
    monkeypatch.setattr(repeats, "BLOCK", 64)
    assert digits() == whole
    assert [r[:2] for r in whole] == [(i, k) for i, t in enumerate(texts) for k in range(len(t or b"") - 29)]


def test_odd_rows_keep_their_columns(odd_documents, no_documents):
    docs = odd_documents.selectExpr("*", "'mine' AS row", "1 AS kept")
    made = repeats.drop_repeats(docs, 3)
    rows = made.collect()
    assert len(rows) == docs.count() and {*made.columns} == {*docs.columns, "n_bytes", "removed"}
    by_text = {r["text"]: r for r in rows}
    assert bytes(by_text["one"]["kept"]) == b"" and bytes(by_text[None]["kept"]) == b""
    assert bytes(by_text["a b"]["kept"]) == b"a b" and bytes(by_text["w " * 30_000]["kept"]) == b""
    assert repeats.drop_repeats(no_documents).count() == 0


def test_report_digests_the_rest(spark, table, scratch_dir):
    shared = "".join(random.Random(1).choices("abcdefgh ", k=400))
    table([(i, f"own{i}{shared}{i}") for i in range(3)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for row in repeats.repeat_report(spark, scratch_dir).collect():
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (405, 400, 1)
        assert row["kept_sha256"] == hashlib.sha256(f"own{row['doc_id']}{row['doc_id']}".encode()).hexdigest()
