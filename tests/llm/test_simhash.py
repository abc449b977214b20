import random

import pytest
import xxhash

from fleetlens.llm import common, simhash


def brute_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprints_match_their_definition():
    for text in [None, "", "A b", "one Two three", " x y z w", "a b c a b c a b c", "é È " * 50]:
        assert simhash.fingerprint(None if text is None else text.encode()) == brute_print(text)


def test_groups_equal_those_of_all_pairs(spark, table, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 16)
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = {0, *seeds}
    for seed in seeds * 12:
        for _ in range(rng.randint(1, 4)):
            seed ^= 1 << rng.randrange(64)
        prints.add(seed)
    rows = list(enumerate(sorted(prints)))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in rows]
    edges = simhash.linked_prints(table(signed, "id long, print long"))
    found = {r["id"]: r["component"] for r in common.components(edges).collect()}
    near = [(a, b) for a, p in rows for b, q in rows if a < b and (p ^ q).bit_count() <= 3]
    assert {i: found.get(i, i) for i, _ in rows} == brute_groups([i for i, _ in rows], near)


def test_one_document_of_each_group_stays(table, odd_documents, no_documents):
    words = [f"w{i}" for i in range(300)]
    docs = [(5, " ".join(words)), (2, " ".join(words).upper()), (9, "something else entirely here"), (7, " ".join(words))]
    kept = simhash.keep_one_per_group(table(docs, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 9]
    odd = simhash.keep_one_per_group(odd_documents)
    assert odd.columns == odd_documents.columns
    ids = [r["doc_id"] for r in odd.collect()]
    assert {0, 3, None} <= set(ids) and not {1, 2, 4} & set(ids)
    assert simhash.keep_one_per_group(no_documents).count() == 0


def test_rows_without_id_link_documents(table):
    def bits(a, b):
        return (simhash.fingerprint(" ".join(a).encode()) ^ simhash.fingerprint(" ".join(b).encode())).bit_count()

    # A chain of made-up texts, each within reach of the next; the one between the named two has no id.
    rng = random.Random(4)
    chain = [[f"w{i}" for i in range(400)]]
    while len(chain) < 3:
        text = list(chain[-1])
        text[rng.randrange(400)] = f"x{rng.random()}"
        if 2 <= bits(text, chain[-1]) <= 3 and (len(chain) < 2 or bits(text, chain[0]) > 3):
            chain.append(text)
    rows = [(i, " ".join(text)) for i, text in zip((7, None, 4), chain)] + [(None, "alone")]
    found = simhash.near_duplicates(table(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (7, 4)]


@pytest.mark.parametrize("size", [1, 60])
def test_components_of_a_path(table, size):
    edges = [(i * 7 % size, (i + 1) * 7 % size) for i in range(size - 1)]
    found = {r["id"]: r["component"] for r in common.components(table(edges, "a long, b long")).collect()}
    assert found == ({i: 0 for i in range(size)} if size > 1 else {})
