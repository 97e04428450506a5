import hashlib
import random
from collections import Counter

from matchmart.llm.fingerprints import edit_sensitivity

WORDS = [a + b for a in ("ka", "tö", "mi", "re", "su") for b in ("n", "r", "s", "lo", "😀")]


def weighted_jaccard(one, other):
    weigh = lambda text: Counter({w: n * len(w) for w, n in Counter(text.split()).items()})
    a, b = weigh(one), weigh(other)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_likeness_estimates_the_weighted_similarity(spark):
    rng = random.Random(8)
    vocabulary = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(300)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 200))) for _ in range(300)]
    texts += ["", None, "x", "same text", "same text", "long word " * 60_000]
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1, "e") for i, t in rows] + [(None, "no id", 1, "e")],
                                 "doc_id long, text string, after int, edited string")
    found = {r.doc_id: r for r in edit_sensitivity(docs.repartition(7)).collect()}
    assert set(found) == {i for i, _ in rows}
    error = []
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = found[i]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) == (row.near_edited == 1.0)
        if text.split() and edited.split():
            error += [row.near_edited - weighted_jaccard(text, edited)]
        if text.split() and following.split():
            error += [row.near_next - weighted_jaccard(text, following)]
    assert abs(sum(error) / len(error)) < 0.02
    assert (sum(e * e for e in error) / len(error)) ** 0.5 < 0.1
    same = [found[i] for i, text in rows if text == "same text"]
    assert same[0].fingerprint == same[1].fingerprint and same[0].near_next == 1.0


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    row, = edit_sensitivity(docs).collect()
    assert (row.n_chars, row.near_next) == (7, 1.0)
    assert edit_sensitivity(docs.limit(0)).count() == 0
