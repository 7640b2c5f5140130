"""Token operators against the published tokenizer libraries and direct sums."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablecraft.llm import packing, prefix_bpe, token_lengths
from tablecraft.llm.differencing import fill
from tablecraft.llm.tokens import parse_ranks, read_ranks, token_ids

ODD = ["", " ", "  \n\n x", "<|endoftext|> x", "don't  stop'll", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "-" * 300, "été 中文 😀​\x85　", "12345 6 ½", "\x00\x01", "a" * 3000 + " b"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return prefix_bpe.PrefixEncoder(parse_ranks(read_ranks()))


@pytest.fixture(scope="module")
def docs(spark, data_root):
    generated = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([*enumerate(ODD, 10**6), (7 * 10**6, None)], "doc_id long, text string")
    return generated.unionByName(odd).cache()


def test_ids_equal_the_library(docs, library):
    for _, text in docs.collect():
        assert token_ids(read_ranks(), text).tolist() == library(text)


def test_prefix_tokens_equal_the_library(docs, library, spark):
    got = {r.doc_id: r for r in prefix_bpe.decode_ids(prefix_bpe.encode_texts(docs).withColumnRenamed("text", "own").selectExpr("*", "ids as again")).collect()}
    for doc_id, text in docs.collect():
        assert got[doc_id].again == library(text)
        assert bytes(got[doc_id].decoded) == (text or "").encode()


def test_append_and_edit_equal_fresh_encoding(encoder):
    rng = random.Random(3)
    alphabet = [b"a", b"the", b" ", b"ing", b"x", b"er", b"in", b"\xc3", b"==", b"aa"]
    for _ in range(150):
        data = b"".join(rng.choices(alphabet, k=rng.randint(1, 300)))
        last = encoder.extend(data, [])
        more = data + b"".join(rng.choices(alphabet, k=5))
        assert encoder.extend(more, list(last)) == encoder.extend(more, [])
        start = rng.randint(0, len(data))
        end = rng.randint(start, min(len(data), start + 9))
        changed, edited = encoder.edit(data, last, start, end, b"".join(rng.choices(alphabet, k=rng.randint(0, 4))))
        assert edited == encoder.extend(changed, [])


def test_encoded_documents(spark, sf0001, library):
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    for r in prefix_bpe.encoded_documents(spark, sf0001).collect():
        ids = library(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(texts[r.doc_id].encode()).hexdigest())


def test_context_limits_equal_direct_sums(spark, docs, library):
    lengths = [len(library(text)) for _, text in docs.collect()]
    rows = token_lengths.context_limits(token_lengths.length_histogram(docs)).collect()
    assert {r.context_limit: r.n_documents for r in rows} == Counter(lengths)
    for r in rows:
        limit = r.context_limit
        assert r.n_longer == sum(n > limit for n in lengths)
        assert r.n_tokens_kept == sum(min(n, limit) for n in lengths)
        assert r.n_tokens_lost == sum(lengths) - r.n_tokens_kept
        assert r.quantile == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_packing_holds_every_token_once(docs, library):
    rows = packing.pack_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text in docs.collect():
        ids, at = np.array([*library(text), 0], "<u4"), 0
        for r in sorted(by_doc.pop(doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    assert not by_doc
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert sum(r.length for r in rows) > 0.97 * 1024 * len(by_sequence)


def test_packed_ids_pass_through(docs):
    pieces = packing.place_pieces(packing.cut_pieces(docs.limit(20), capacity=64), capacity=64)
    assert all(len(r.ids) == 4 * r.length for r in pieces.collect())


def test_differencing_keeps_all_items():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(1, 100) for _ in range(rng.randint(0, 200))]
        windows = fill(sizes, 100)
        assert sorted(i for _, members in windows for i in members) == list(range(len(sizes)))
        assert all(total == sum(sizes[i] for i in members) <= 100 for total, members in windows)


@pytest.mark.parametrize("run", [packing.pack_documents, prefix_bpe.encode_texts, lambda d: token_lengths.context_limits(token_lengths.length_histogram(d))])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pieces_encoded_together_equal_single_ones(encoder):
    rng = random.Random(5)
    alphabet = ["a", "the", " ", "ing", "x", "er", "in", "é", "==", "aa", "中", "\n"]
    pieces = {"".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(500)} | {"a" * 20_000}
    assert dict(encoder.encode_all(pieces)) == {piece: encoder.encode(piece.encode()) for piece in pieces}
