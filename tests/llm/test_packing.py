import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm import packing, token_files, tokens

TEXTS = st.text(st.sampled_from("aB c\n\t ́éÉİΣ'st12!?.<|>\U0001f600\x1c"), max_size=40)


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(TEXTS, max_size=5))
@settings(max_examples=200, deadline=None)
def test_ids_of_words_are_those_of_the_text(whole, texts):
    with open(tokens.vocabulary_path(), encoding="utf-8") as file:
        encode = tokens.text_encoder(file.read())
    made = encode([t.encode() for t in texts])
    assert [np.frombuffer(m, "<u4").tolist() for m in made] == [whole(t) for t in texts]


def sequences(rows):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    return by_sequence


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 60), min_size=1, max_size=12))
@settings(max_examples=200, deadline=None)
def test_runs_need_no_more_sequences_than_best_fit_one_by_one(counts):
    gaps = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fit = min((g for g in gaps if g >= length), default=None)
            gaps.remove(fit) if fit else None
            gaps.append((fit or 32) - length)
    runs = packing.best_fit_runs(counts, 32)
    filled = defaultdict(int)
    for r in runs.sort_values(["length", "rank"], ascending=[False, True]).itertuples():
        for i in range(r.n):
            assert filled[r.sequence + i] == r.offset
            filled[r.sequence + i] += r.length
    assert runs.groupby("length")["n"].sum().to_dict() == counts
    assert max(filled.values()) <= 32 and len(filled) <= len(gaps) + 1


def test_documents_fill_sequences_without_gaps(table, odd_documents, no_documents, whole):
    rows = packing.pack_documents(odd_documents, 64).collect()
    expected = []
    for doc in odd_documents.collect():
        ids = [*whole(doc["text"]), 0]
        expected += [(doc["doc_id"], i // 64, i, len(ids[i:i + 64]), zlib.crc32(np.array(ids[i:i + 64], "<u4").tobytes()))
                     for i in range(0, len(ids), 64)]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(expected, key=key)
    for placed in sequences(rows).values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64
    least = -(-sum(r["length"] for r in rows) // 64)
    assert len(sequences(rows)) <= least + 1
    assert packing.pack_documents(no_documents).count() == 0


def test_token_files_hold_all_documents_in_order(spark, odd_documents, no_documents, whole, scratch_dir):
    token_files.write_token_files(odd_documents, f"{scratch_dir}/ids")
    rows = token_files.read_token_files(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in odd_documents.collect()),
                                                 key=lambda d: (d is not None, d))
    at, texts = 0, {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    for r in rows:
        assert r["start"] == at and r["n_tokens"] == len(r["ids"]) and r["ids"] == [*whole(texts[r["doc_id"]]), 2]
        at += r["n_tokens"]
    token_files.write_token_files(no_documents, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
