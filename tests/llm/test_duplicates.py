"""Duplicate and passage operators against brute force on invented rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from bourse.llm import exact_dedup, exchange, passages, simhash
from tests.llm.conftest import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_golomb_code_round_trip():
    for values in ([], [0], [5, 6, 7], sorted(random.Random(1).sample(range(1 << 48), 999))):
        assert exchange.golomb_decode(exchange.golomb_encode(np.array(values, np.int64))).tolist() == values


def test_exact_duplicates(odd_docs, no_docs):
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    groups = Counter((t or "").translate(LOWER) for _, t in TEXTS)
    assert sorted(r.group_size for r in rows) == sorted(groups[(t or "").translate(LOWER)] for _, t in TEXTS)
    assert sum(r.kept for r in rows) == len(groups)
    assert {r.keep_id for r in rows if r.doc_id in (1, 2)} == {2}
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.schema == odd_docs.schema and left.count() == len(groups)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_links_equal_all_close_pairs():
    rng = random.Random(2)
    own = {0, (1 << 64) - 1}
    while len(own) < 900:  # a third of them around one value
        base = 0xABCDEF0123456789 if len(own) % 3 else rng.getrandbits(64)
        own.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))))
    own = sorted(own)
    for bits in (0, 3):
        found = set()
        for bucket in range(1 << bits):
            a, b = simhash.linked(np.array(own, np.uint64), bucket, bits)
            assert all((own[i] ^ own[j]).bit_count() <= 3 for i, j in zip(a, b))
            found |= set(zip(a.tolist(), b.tolist()))
        a, b = (np.array(x) for x in zip(*found))
        close = [(i, j) for i in range(len(own)) for j in range(i) if (own[i] ^ own[j]).bit_count() <= 3]
        expected = simhash.forest(len(own), *(np.array(x) for x in zip(*close)))
        assert simhash.forest(len(own), a, b).tolist() == expected.tolist()


@pytest.mark.parametrize("rows, crowded", [(1 << 12, 1 << 16), (64, 1 << 16), (64, 40), (1 << 12, 40)])
def test_groups_of_chained_fingerprints(spark, monkeypatch, rows, crowded):
    """Groups over many buckets equal a comparison of all pairs, also where
    buckets are crowded."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", rows)
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(4)
    own = {0}
    for _ in range(60):  # chains whose ends differ in many bits
        at = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            own.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
    own |= {0x5555555500000000 ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(400)}
    own = np.array(sorted(own), np.uint64)
    close = np.argwhere(np.triu(np.bitwise_count(own[:, None] ^ own[None, :]) <= 3, 1))
    root = simhash.forest(len(own), *close.T)
    frame = spark.createDataFrame([(int(x),) for x in own.view(np.int64)], "fingerprint long")
    got = {r.fingerprint: r.component for r in simhash.cluster_fingerprints(frame).collect()}
    groups = [got[int(x)] for x in own.view(np.int64)]
    assert len(set(zip(groups, root.tolist()))) == len(set(groups)) == len(set(root.tolist()))


def test_near_duplicates(spark, odd_docs, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == len(TEXTS)
    assert {r.component_id for r in got if r.fingerprint == "0" * 16} == {3}
    words = "a plain text. with two sentences!".split()
    shingles = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(4)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in shingles) > 2)
    assert {(r.fingerprint, r.component_id) for r in got if r.doc_id in (1, 2)} == {(f"{bits:016x}", 1)}
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.schema == odd_docs.schema
    assert left.count() == len({r.component_id if r.component_id else r.fingerprint for r in got})
    assert simhash.near_duplicates(no_docs).count() == 0


def removed(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        covered = {k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1
                   for k in range(i, i + window)}
        out.append((len(w), len(covered), " ".join(x for i, x in enumerate(w) if i not in covered)))
    return sorted(out)


def test_repeated_passages(odd_docs, no_docs):
    got = passages.remove_passages(odd_docs)
    assert sorted((r.n_words, r.n_removed, r.text) for r in got.collect()) == removed([t for _, t in TEXTS], 35)
    cleaned = passages.clean_passages(odd_docs)
    assert cleaned.columns == odd_docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in cleaned.collect()}
    assert texts[7] == ("start one end one", 17) and texts[1][0] == TEXTS[0][1]
    assert passages.remove_passages(no_docs).count() == 0


def test_passages_of_a_tiny_vocabulary(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 60))) for _ in range(80)]
    got = passages.remove_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 9)
    assert sorted((r.n_words, r.n_removed, r.text) for r in got.collect()) == removed(texts, 9)
