"""The operators applied to a data folder, and the corpus pipeline, against
plain Python on invented documents."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from bourse.llm import queries
from tests.llm.conftest import TEXTS
from tests.llm.test_runs_mix_and_codes import check_mix, plain_codes
from tests.llm.test_tokens import PUBLIC

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def prose(rng, count):
    """Made-up sentences without repeated passages."""
    out = []
    while len(out) < count:
        out += ["".join(rng.choices(["ka", "lo", "mi", "ter", "sun", "ve"], k=rng.randint(1, 5))) for _ in range(8)]
        out[-1] += "."
    return " ".join(out[:count])


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(11)
    rows = [(i, text) for i, text in dict((i, t) for i, t in TEXTS if i is not None).items()]
    good = [(100 + i, prose(rng, rng.randint(60, 200))) for i in range(120)]
    copies = [(300 + i, good[i][1].upper() if i % 2 else good[i][1]) for i in range(10)]
    near = [(400 + i, good[20 + i][1] + " end") for i in range(10)]
    shared = prose(rng, 60)
    passages = [(500 + i, f"{prose(rng, 50)} {shared} {prose(rng, 50)}") for i in range(4)]
    toxic = [(600 + i, prose(rng, 40) + " you vile scum.") for i in range(60)]
    junk = [(700 + i, "$$$ ### " * 40) for i in range(3)] + [(710, "too few words")]
    return [(i, t, "aa" if i % 2 else "bb", f"s{i % 3}", len(t or "")) for i, t in
            rows + good + copies + near + passages + toxic + junk]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").repartition(
        3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int("vile" in (t or ""))) for i, t, *_ in documents if i >= 100],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = np.random.default_rng(2).normal(0, 0.2, (330, 8)).round(2)
    spark.createDataFrame([(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)] + [(999, None, 1)],
                          "vec_id long, embedding array<double>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_packed_sequences(spark, folder, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in documents}
    held, sequences = defaultdict(int), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert len(own) == r.length and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        held[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert held == {i: len(x) for i, x in ids.items()}
    for own in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_byte_tokens(spark, folder, documents):
    got = {r.doc_id: tuple(r)[1:] for r in queries.byte_tokens(spark, folder).collect()}
    for i, text, *_ in documents:
        ids = PUBLIC.encode_ordinary(text or "")
        assert got[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha(text or ""))


def test_toxic_documents(spark, folder, documents):
    got = {r.doc_id: r for r in queries.toxic_documents(spark, folder).collect()}
    assert len(got) == len(documents)
    for i, text, *_ in documents:
        assert got[i].held_out == (fold(i, 4) == 2) and got[i].predicted == (got[i].score >= 0.3)
        assert 0 <= got[i].score <= 1 and got[i].predicted == ("vile" in (text or ""))


def test_document_languages(spark, folder, documents):
    got = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    for i, text, *_ in documents:
        assert got[i].held_out == (fold(i, 5) == 0) and 0 <= got[i].score <= 1
        assert (got[i].lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))


def test_near_duplicate_documents(spark, folder, documents):
    prints = {}
    for i, text, *_ in documents:
        words = WORD.findall(lowered(text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        values = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        ones = ((values[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).sum(0)
        prints[i] = sum(1 << b for b in range(64) if 2 * int(ones[b]) > len(shingles))
    least = {i: i for i in prints}
    while True:
        new = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == least:
            break
        least = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert got == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}


def test_exact_duplicate_documents(spark, folder, documents):
    groups = defaultdict(list)
    for i, text, *_ in documents:
        groups[lowered(text or "")].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in queries.exact_duplicate_documents(spark, folder).collect()}
    assert got == {i: (max(own), len(own), i == max(own), sha(text)) for text, own in groups.items() for i in own}


def test_repeated_passages(spark, folder, documents):
    words = {i: WORD.findall(t or "") for i, t, *_ in documents}
    windows = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, folder).collect()}
    for i, own in words.items():
        gone = {p for k in range(len(own) - 34) if windows[tuple(own[k:k + 35])] > 1 for p in range(k, k + 35)}
        assert got[i] == (len(own), len(gone), sha(" ".join(w for p, w in enumerate(own) if p not in gone)))


def test_quality_verdicts(spark, folder, documents):
    got = {r.doc_id: r for r in queries.quality_verdicts(spark, folder).collect()}
    for i, text, *_ in documents:
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = len({p for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for p in range(k, k + 5)})
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert not (r.base_failed and r.kept) and (r.kept or not 100 <= i < 200)


def test_mixed_documents(spark, folder, documents):
    check_mix(queries.mixed_documents(spark, folder).collect(), [(i, source, text) for i, text, _, source, _ in documents])


def test_compressed_vectors(spark, folder):
    rows = sorted(spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 999").collect())
    codes, books = plain_codes([[math.floor(1024 * x) for x in r.embedding] for r in rows])
    errors = defaultdict(int)
    for r, own in zip(rows, codes):
        errors[r.label] += sum(e for e, _ in own)
    digest = sha(",".join(str(x) for book in books for entry in book for x in entry))
    assert sorted(queries.compressed_vectors(spark, folder).collect()) == [
        (r.vec_id, "".join(f"{c:02x}" for _, c in own), sum(e for e, _ in own), errors[r.label], digest)
        for r, own in zip(rows, codes)]


def test_pipeline_keeps_one_of_each_clean_document(spark, folder, documents):
    packed = defaultdict(int)
    for r in corpus_pipeline.run(spark, folder).collect():
        packed[r.doc_id] += r.length
        assert r.doc_tokens >= r.length
    kept = set(packed)
    assert not kept & {3, 4, 5, 700, 701, 702, 710}
    assert all(len(kept & {100 + i, 300 + i}) == 1 for i in range(10))
    group = {r.doc_id: r.component_id for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert all(len(kept & {120 + i, 400 + i}) == len({group[120 + i], group[400 + i]}) for i in range(10))
    assert any(group[120 + i] == group[400 + i] for i in range(10))
    assert {i for i, *_ in documents if 130 <= i < 220 or 500 <= i < 600} <= kept


def test_pipeline_of_an_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
