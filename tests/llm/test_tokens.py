"""Token ids against the tokenizer libraries, and packed files read back."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from gridlake.llm import byte_pairs, packed_ids, pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDER = os.environ["TOKENIZER_DIR"]
# Invented texts with the odd cases of the format.
TEXTS = [None, "", " ", "\n\n  x", "don't 'tis I'll we've!'s 'REs", "<|endoftext|> 12three\t", "é漢字   ½٣ \0a", "a" * 3000,
         "word " * 20000, "same text", "same text", "🙂" * 40 + "  "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 - 5, text, "a clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_pieces_match_the_pattern():
    rng = random.Random(5)
    signs = list(" '  '\n\tab1.,! strevlmdS\0é")
    for _ in range(500):
        texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3)]
        assert pieces.split_texts(texts) == [regex.findall(PATTERN, text) for text in texts]


def test_every_character_is_classed_as_the_library_does():
    with open(f"{FOLDER}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        lines = file.read()
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(lines), special_tokens={})
    # All planes that hold characters; the others are unassigned or for private use.
    codes = [c for c in (*range(0x34000), *range(0xE0000, 0xE0200)) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{chr(c)}1" for c in codes[at : at + 4096]) for at in range(0, len(codes), 4096)]
    for text, ids in zip(texts, byte_pairs.BytePairs(lines).encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)


def test_long_texts_are_cut_where_pieces_start():
    encoder = pieces.PieceEncoder(lambda new: [p.encode() for p in new], remembered=5, at_once=16)
    texts = ["", "ab  cd's \n x" * 9, "y" * 50, "short", " " * 40]
    assert list(encoder.encode(texts)) == [t.encode() for t in texts]


def test_byte_pairs_match_the_library(docs):
    with open(f"{FOLDER}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = byte_pairs.round_trip(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    decoded = byte_pairs.decode(byte_pairs.encode(docs))
    assert {r.doc_id: bytes(r.bytes).decode() for r in decoded.collect()} == texts


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_packed_ids_unpack_from_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 70_001, dtype=np.uint64).astype(np.uint32)
    data = packed_ids.pack(ids, bits)
    assert len(data) == -(-len(ids) * bits // 8)
    for start, count in [(0, len(ids)), (1, 9), (65_535, 3), (69_999, 2), (5, 0)]:
        assert (packed_ids.unpack(data, bits, start, count) == ids[start : start + count]).all()


def test_packed_documents_read_back(spark, docs, tmp_path):
    name = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(name)
    library.encode_special_tokens = True
    packed_ids.write_ids(docs, name, f"{tmp_path}/ids")
    rows = packed_ids.read_ids(spark, f"{tmp_path}/ids", packed_ids.bits_needed(library.get_vocab_size())).collect()
    start, bits = 0, packed_ids.bits_needed(library.get_vocab_size())
    for row, source in zip(sorted(rows), sorted(docs.collect(), key=lambda r: r.doc_id), strict=True):
        ids = library.encode(source.text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (source.doc_id, start, len(ids))
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert packed_ids.read_document(spark, f"{tmp_path}/ids", bits, row.doc_id).tolist() == ids
        start += len(ids)
    with pytest.raises(KeyError):
        packed_ids.read_document(spark, f"{tmp_path}/ids", bits, 2)


def test_tables_without_rows(docs):
    none = docs.where("false")
    assert byte_pairs.round_trip(none).count() == 0


def test_corpus_digests_match_the_ids_read_back(spark, sf001):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    start = 0
    for row in sorted(packed_ids.packed_documents(spark, sf001).collect()):
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
