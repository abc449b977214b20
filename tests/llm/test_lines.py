import hashlib
import random
from collections import Counter

import pytest

from fleetlens.llm import lines, membership


@pytest.fixture(autouse=True)
def small_filters(monkeypatch):
    monkeypatch.setattr(membership, "FILTER_BITS", 1 << 12)


def brute(docs, min_docs, keep_first):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    seen = Counter(k for _, t in docs for k in {key(x) for x in (t or "").split("\n")} if k)
    out, spared = {}, set()
    for doc, text in sorted(docs):
        kept = []
        for line in (text or "").split("\n"):
            k = key(line)
            if k and seen[k] >= min_docs and (not keep_first or k in spared):
                continue
            spared.add(k)
            kept.append(line)
        out[doc] = ("\n".join(kept), len((text or "").split("\n")))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_the_lines_that_enough_documents_share(table, keep_first):
    rng = random.Random(5)
    pool = [f"line {i}" for i in range(40)] + ["", " ", "ÄB", "äb", "Line 1 ", "LINE 2\r", " line 3"]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 9)))) for i in range(60)]
    made = lines.drop_common_lines(table(docs, "doc_id long, text string"), 8, keep_first).collect()
    expected = brute(docs, 8, keep_first)
    assert {r["doc_id"]: (r["text"], r["n_lines"]) for r in made} == expected
    assert all(r["n_dropped"] == r["n_lines"] - len(r["text"].split("\n")) or not r["text"] for r in made)


def test_odd_rows_keep_their_columns(odd_documents, no_documents):
    made = lines.drop_common_lines(odd_documents, 2)
    rows = {r["doc_id"]: r for r in made.collect()}
    assert made.count() == odd_documents.count() and made.columns == [*odd_documents.columns, "n_lines", "n_dropped"]
    assert rows[0]["text"] is None and rows[0]["n_lines"] == 1
    assert rows[4]["text"] == "" and rows[4]["n_dropped"] == 1
    assert lines.drop_common_lines(no_documents).count() == 0


def test_report_digests_the_rest(spark, table, scratch_dir):
    table([(i, f"own {i}\nshared") for i in range(10)], "doc_id long, text string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    for row in lines.common_line_report(spark, scratch_dir).collect():
        assert row["n_lines"] == 2 and row["n_dropped"] == 1
        assert row["kept_sha256"] == hashlib.sha256(f"own {row['doc_id']}".encode()).hexdigest()
