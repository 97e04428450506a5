"""Encoding, decoding and packing against the tokenizer libraries."""

import hashlib
import os
import random
import time

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from matchmart.llm.packing import packed
from matchmart.llm.pieces import PieceCoder, encoded, encoding_digests

ALPHABET = "abthe ndé▁ \t\n\x00\x1c\xa0　日本😀́.,'s0123ﬁ<>/_-="


def odd_texts():
    rng = random.Random(5)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(60))) for _ in range(800)]
    return texts + [None, "", " ", "same", "same", "a" * 5000, "\U00020000" * 100_000, "the cat " * 20_000, "-" * 999, "<|endoftext|> <s></s>",
                    "one <|endoftext|>\n two<|endoftext|><|endoftext|>  <|endoftext| >"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids long, part string")


def test_pieces_equal_the_library(spark, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = odd_texts()
    rows = {r.doc_id: (r.ids, r.decoded) for r in encoded(table(spark, texts), model).collect()}
    expected = {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert rows == {i: (ids, library.decode(ids) if ids else "") for i, ids in expected.items()}
    digests = {r.doc_id: tuple(r)[1:] for r in encoding_digests(table(spark, texts), model).collect()}
    assert digests == {i: (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                           hashlib.sha256((library.decode(ids) if ids else "").encode()).hexdigest()) for i, ids in expected.items()}


def test_characters_outside_the_vocabulary(tokenizer_dir):
    coder = PieceCoder(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    start = time.process_time()
    assert len(coder.encode("\U00020000" * 100_000)) == 400_001
    assert time.process_time() - start < 5


def test_decoding_bytes_that_are_no_text(tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    coder = PieceCoder(model)
    assert coder.decode([coder.bytes[0xE2], coder.ids["a"]]) == "�a"


def test_sequences_join_back_to_the_documents(spark, tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    texts = odd_texts()
    rows = packed(table(spark, texts).repartition(5), tokenizer_dir, length=64).collect()
    ids = {i: [] for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert r.start + r.length == len(ids[r.doc_id]) <= r.doc_tokens
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert sorted(filled) == list(range(len(filled)))
    assert all(n == 64 for s, n in filled.items() if s < len(filled) - 1)


def test_no_documents(spark, tokenizer_dir):
    none = table(spark, ["x"]).limit(0)
    assert packed(none, tokenizer_dir).count() == 0
    assert encoding_digests(none, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).count() == 0
