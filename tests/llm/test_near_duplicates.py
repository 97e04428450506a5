import os
import random
import re

import pytest

from matchmart.llm.near_duplicates import deduplicated, near_duplicates

WORDS = [a + b for a in ("ka", "to", "mi", "re", "su", "lo", "ne", "vi") for b in ("n", "r", "s", "l", "m", "t", "p", "k")]


def brute_force(rows, length, percent=80):
    """Component of every document by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(length, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            small, large = sorted((len(x), len(y)))
            if small * 100 >= percent * large > 0 and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("length", [4, 5])
def test_groups_edited_copies_like_all_pairs(spark, length):
    """A text, exact copies, many edited copies of it, chains of edits, and strangers."""
    rng = random.Random(length)
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d", "a b c d e"]
    base = [rng.choice(WORDS) for _ in range(150)]
    for edits in range(60):
        copy = list(base)
        for _ in range(edits % 9):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    step = [rng.choice(WORDS) for _ in range(80)]
    for _ in range(12):
        step = step[2:] + [rng.choice(WORDS) for _ in range(2)]
        texts.append("  ".join(step).title())
    texts += [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(3, 90))) for _ in range(40)]
    texts += ["word " * 50_000]
    rng.shuffle(texts)
    rows = [(i * 7 + 3, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, block int")
    assert found(near_duplicates(docs, length)) == brute_force(rows, length)


def test_given_documents_match_all_pairs(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
        assert found(near_duplicates(docs, 4)) == brute_force([tuple(r) for r in docs.collect()], 4)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (9, text), (9, "x y")],
                                 "doc_id long, text string")
    rows = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, None, True)] * 2
    assert [(r.component_id, r.kept) for r in rows if r.doc_id == 5] == [(5, True)] * 2
    assert near_duplicates(docs.limit(0)).count() == 0
    assert deduplicated(docs.where("doc_id = 5 or text like 'a%'")).where("doc_id = 9").count() == 0


def test_other_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 5), (2, "a b c d e f", 6)], "doc_id long, text string, dropped long")
    assert [tuple(r) for r in deduplicated(docs).collect()] == [(1, "a b c d e f", 5)]
