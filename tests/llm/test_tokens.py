"""Encoders against the public libraries, packing and shards by round trip."""

import os
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bourse.llm import byte_bpe, packing, token_shards, word_tokens
from tests.llm.conftest import TEXTS

PUBLIC_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


VOCABULARY = byte_bpe.Vocabulary(byte_bpe.ranks_source())
PUBLIC = tiktoken.Encoding("public", pat_str=PUBLIC_SPLIT, mergeable_ranks=VOCABULARY.ranks, special_tokens={})


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab the'sT1 \n\t 　\x1cé日.!"), max_size=40), max_size=4))
def test_byte_ids_equal_the_public_library(texts):
    encoder = byte_bpe.byte_encoder(byte_bpe.ranks_source())
    ids, ends = encoder.encode(pa.array(texts, pa.string()))
    data, stops = encoder.decode(ids, ends)
    for i, text in enumerate(texts):
        assert ids[ends[i]:ends[i + 1]].tolist() == PUBLIC.encode_ordinary(text)
        assert data[stops[i]:stops[i + 1]].tobytes().decode() == text


@settings(max_examples=100, deadline=None)
@given(st.text("abcdehinot", max_size=30), st.text("abcdehinot", max_size=9), st.integers(0, 30), st.integers(0, 9))
def test_edits_equal_a_new_encoding(text, more, start, length):
    data, start = text.encode(), min(start, len(text))
    stop = min(start + length, len(data))
    encoding = byte_bpe.PrefixEncoding(VOCABULARY, data)
    encoding.replace(start, stop, more.encode())
    encoding.append(b"ing")
    whole = data[:start] + more.encode() + data[stop:] + b"ing"
    assert encoding.data == whole
    assert encoding.tokens() == byte_bpe.PrefixEncoding(VOCABULARY, whole).tokens()
    assert b"".join(VOCABULARY.tokens[t] for t in encoding.tokens()) == whole


def test_encoded_documents(odd_docs, no_docs):
    got = byte_bpe.encode_documents(odd_docs).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, bytes(r.decoded)) for r in got) == sorted(
        (i or 0, len(PUBLIC.encode_ordinary(t or "")), (t or "").encode()) for i, t in TEXTS)
    assert byte_bpe.encode_documents(no_docs).count() == 0


def test_pieces_hold_every_id_once(odd_docs, no_docs, word_ids):
    pieces = packing.pack_documents(odd_docs).collect()
    sequences, held = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append(p)
        held[p.doc_id, p.doc_tokens].append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) <= own[0].context <= 2048
    ids = word_ids(TEXTS[8][1]) + [1]
    own = sorted(held[6, len(ids)], key=lambda p: p.start)
    assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes()
    assert sum(p.length for p in pieces) == sum(len(word_ids(t)) + 1 for _, t in TEXTS)
    assert packing.pack_documents(no_docs).count() == 0


def test_step_groups_hold_equal_tokens():
    packer = packing.Packer()
    for i in range(3000):
        packer.add(packing.Piece(i, 0, np.zeros(zlib.crc32(b"%d" % i) % 900 + 1, "<u4"), 0))
    windows = list(packer.windows())
    groups = packing.step_groups(windows, 1 << 14)
    tokens = defaultdict(int)
    for (size, _), group in zip(windows, groups):
        tokens[group] += size
    assert max(tokens.values()) <= 1 << 14
    assert all(sum(len(p.ids) for p in w) == size for size, w in windows)


@pytest.mark.parametrize("count", [1, 2, 5, 1000, 4097])
def test_slots_are_a_permutation(count):
    slots = token_shards.permute(np.arange(count), count, key=3)
    assert sorted(slots.tolist()) == list(range(count))
    assert count < 9 or slots.tolist() != token_shards.permute(np.arange(count), count, key=4).tolist()


def test_shards_read_back_by_offset(odd_docs, no_docs, word_ids):
    path = os.path.join(tempfile.mkdtemp(prefix="shards-"), "out")
    rows = token_shards.write_token_shards(odd_docs, path, length=256, shard_rows=64).collect()
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    tokens, long = 0, np.array(word_ids(TEXTS[8][1]), "<u4").tobytes()
    for r in rows:
        with open(os.path.join(path, files[r.shard]), "rb") as f:
            f.seek(r.byte_offset)
            ids = np.frombuffer(f.read(512), "<u2")
        assert len(ids) == 256 and (ids[r.n_tokens:] == 1).all()
        if r.doc_ids == [6]:
            assert ids.astype("<u4").tobytes() in long + np.ones(256, "<u4").tobytes()
        tokens += r.n_tokens
    assert tokens == sum(len(word_ids(t)) + 1 for _, t in TEXTS)
    assert token_shards.write_token_shards(no_docs).count() == 0


def test_shards_do_not_depend_on_how_a_second_reading_is_split(spark, word_ids):
    folder = tempfile.mkdtemp(prefix="shards-")
    texts = [f"text number {i} " * (1 + i % 7) for i in range(400)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8).write.parquet(folder + "/docs")
    docs, plain, splits = spark.read.parquet(folder + "/docs"), token_shards.staged, "spark.sql.files.maxPartitionBytes"

    def resplit(df, name):
        """Files are split otherwise after the first table is stored."""
        out = plain(df, name)
        spark.conf.set(splits, "1k")
        return out

    before = spark.conf.get(splits)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(token_shards, "staged", resplit)
            rows = token_shards.write_token_shards(docs, folder + "/out", length=64, shard_rows=1 << 13).collect()
    finally:
        spark.conf.set(splits, before)
    file, = (f for f in os.listdir(folder + "/out") if f.startswith("part-"))
    with open(os.path.join(folder, "out", file), "rb") as f:
        data = f.read()
    assert len(data) == len(rows) * token_shards.record_bytes(64)
    whole = {i: np.array([*word_ids(t), 1], "<u2").tobytes() for i, t in enumerate(texts)}
    for r in rows:
        ids = data[r.byte_offset:r.byte_offset + 2 * r.n_tokens]
        assert ids in b"".join(whole[i] for i in r.doc_ids)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aZéÉßẞİıǅǆŉµªº²½×÷ñ«»¡'sS19-—_ʼ́Ωσς日"), min_size=1, max_size=12))
def test_word_ids_equal_the_public_library(word_ids, word):
    encoder = word_tokens.word_encoder(word_tokens.tokenizer_source())
    ids, _ = encoder.encode(pa.array([word]))
    assert ids.tolist() == word_ids(word)


def test_ids_that_do_not_fit_are_refused(spark, monkeypatch):
    monkeypatch.setattr(token_shards, "MOST", 100)
    with pytest.raises(Exception, match="does not fit in 16 bits"):
        token_shards.write_token_shards(spark.createDataFrame([(1, "some words")], "doc_id long, text string"))
