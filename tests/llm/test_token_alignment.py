"""Token alignment against whole texts tokenised by the libraries; all texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import sentencepiece
from tokenizers import Tokenizer, decoders

from matchmart.llm.token_alignment import alignment_digests, aligned, last_tokens, link_scores

ALPHABET = "abthe ndé▁ \t\n\r\x00\x1c\xa0　日本😀́.,;'s0123ﬁ<>/_-="


def odd_texts():
    rng = random.Random(8)
    plain = ALPHABET.replace("▁", "")
    texts = ["".join(rng.choice(plain) for _ in range(rng.randrange(60))) for _ in range(600)]
    return texts + [None, "", " ", "  ", "a ", "same words", "same words", "x▁y", "a" * 3000, "the cat " * 20_000, "漢" * 3000,
                    "<|endoftext|> <s></s>", "if (a) {\r\n  b();\r\n}", "internationalisation of tokenisers"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, i, "x", b"") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a long, groups string, links binary")


def expected(texts, tokenizer_dir, piece_file):
    a_model = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    rows, counts = [], Counter()
    for text in texts:
        whole = f" {text or ''}".encode()
        encoding = a_model.encode(f" {text or ''}", add_special_tokens=False)
        a, b = encoding.ids, b_model.encode(text or "")
        b_bytes = [bytes([int(b_model.id_to_piece(i)[1:-1], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(b_bytes) != whole:
            rows.append((0, 0, [], ""))
            continue
        assert decoders.ByteLevel().decode(encoding.tokens).encode() == whole
        a_ends = dict(zip(accumulate(map(len, encoding.tokens)), range(1, len(a) + 1)))
        b_ends = dict(zip(accumulate(map(len, b_bytes)), range(1, len(b) + 1)))
        cuts = [(a_ends[e], b_ends[e]) for e in sorted(a_ends.keys() & b_ends.keys())]
        links = [(a[i - 1], b[j - 1]) for i, j in cuts]
        counts.update(links)
        groups = ";".join(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}" for (i, j), (k, m) in zip([(0, 0), *cuts], cuts))
        rows.append((len(a), len(b), links, groups))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(n_a, n_b, len(links), len(links), sum(counts[link] == highest[link[1]] for link in links), sum(counts[k] for k in links),
             groups) for n_a, n_b, links, groups in rows]


def files(tokenizer_dir):
    return tokenizer_dir, os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_alignment_equals_the_libraries(spark, tokenizer_dir):
    texts = odd_texts()
    wanted = expected(texts, *files(tokenizer_dir))
    assert sum(row[0] > 0 for row in wanted) > 500
    rows = sorted(alignment_digests(table(spark, texts).repartition(5), *files(tokenizer_dir)).collect())
    assert [tuple(r)[1:] for r in rows] == [
        (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "") for row in wanted]


def test_rare_links_are_joined(spark, tokenizer_dir):
    texts = odd_texts()
    wanted = expected(texts, *files(tokenizer_dir))
    for frequent in 0, 7:
        rows = link_scores(aligned(table(spark, texts), *files(tokenizer_dir)), frequent).orderBy("doc_id").collect()
        assert [(r.n_a, r.n_b, r.n_best, r.count_sum, r.groups) for r in rows] == [(r[0], r[1], r[4], r[5], r[6]) for r in wanted]


def test_cuts_in_any_place():
    rng = random.Random(2)
    for _ in range(500):
        texts = [[[*sorted(rng.sample(range(1, 40), rng.randrange(30))), 40] for _ in "ab"] for _ in range(3)]
        a, b = ([40 * i + end for i, text in enumerate(texts) for end in text[side]] for side in (0, 1))
        high = np.cumsum([len(text[0]) for text in texts]) - 1
        low = np.array([0, *high[:-1] + 1])
        assert last_tokens(np.array(a), np.array(b), low, high).tolist() == [a.index(e) for e in sorted({*a} & {*b})]


def test_no_documents(spark, tokenizer_dir):
    assert alignment_digests(table(spark, ["x"]).limit(0), *files(tokenizer_dir)).count() == 0
