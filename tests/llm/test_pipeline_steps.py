"""Filtering steps on documents with odd rows and clashing column names, and learning from a sample of labels."""

import random

import numpy as np
import pytest

from fleetlens.llm import common, membership, simhash, toxicity


def test_split_by_id_never_misplaces_a_wanted_row(table, odd_documents):
    ids = table([(3,), (5,)], "other long")
    outside, inside = membership.split_by_id(odd_documents, ids)
    assert outside.count() + inside.count() == odd_documents.count()
    assert {r["doc_id"] for r in inside.collect()} >= {3, 5} and not {3, 5} & {r["doc_id"] for r in outside.collect()}


@pytest.mark.parametrize("rows, partitions", [(0, 1), (5, 1), (1000, 40)])
def test_arrays_merge_in_rounds(spark, monkeypatch, rows, partitions):
    monkeypatch.setattr(common, "TASK_PARTITIONS", 2)
    monkeypatch.setattr(common, "MERGED_AT_ONCE", 3)

    def build(batches):
        total = np.zeros(50, np.int64)
        for batch in batches:
            total += np.bincount(batch["id"] % 50, minlength=50)
        return [total]

    found, = common.merge_arrays(spark.range(0, rows, 1, partitions), build, lambda a, b: [a[0] + b[0]])
    assert found.tolist() == np.bincount(np.arange(rows) % 50, minlength=50).tolist()


def test_one_document_of_each_group_stays(table, odd_documents):
    kept = simhash.keep_one_per_group(odd_documents).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept)[:3] == [(False, 0), (False, 3), (False, 3)]
    assert any(r["doc_id"] is None for r in kept)


def test_toxic_documents_go_and_columns_stay(table, monkeypatch):
    # Made-up documents and insults; more labels than the model learns from.
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 300)
    rng = random.Random(8)
    docs = [(i, " ".join(rng.choices(["sun", "tree", "road", "bird", "lake"], k=20)) + " vile nasty rotten" * (i % 10 == 0), "mine")
            for i in range(1000)]
    labels = [(i, int(i % 10 == 0)) for i, *_ in docs] + [(0, 0)]
    kept = toxicity.without_toxic(table(docs, "doc_id long, text string, toxicity string"), table(labels, "doc_id long, toxic int"))
    assert kept.columns == ["doc_id", "text", "toxicity"]
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(1000) if i % 10}
