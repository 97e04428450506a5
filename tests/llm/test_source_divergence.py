"""Source divergence against a plain count over rows made up for the test."""

import random
import re
import string
from collections import Counter, defaultdict

from matchmart.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, term string, value string"


def expected(rows, min_docs=3, top_terms=200):
    texts = [(lang or "", source or "", Counter(TERM.findall((text or "").translate(LOWER)))) for _, text, lang, source, *_ in rows]
    held, used = defaultdict(Counter), defaultdict(Counter)
    for lang, source, words in texts:
        held[lang].update(words.keys())
        used[lang, source].update(words)
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        sources = {s: shares(c) for (l, s), c in used.items() if l == lang}
        usual = shares(sum((c for (l, _), c in used.items() if l == lang), Counter()))
        for source, p in sources.items():
            pair = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), s.encode()) for s, q in sources.items() if s != source]
            term = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept
                    if used[lang, source][t] and p[t] > usual[t]]
            for part, found, most in ("pair", pair, None), ("term", term, top_terms):
                out |= {(lang, source, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(sorted(found)[:most], 1)}
    return out


def made_up_documents():
    rng = random.Random(3)
    words = ["the", "The", "ÉTÉ", "été", "naïve", "x", "日本", "😀a", "don't", "K", "a1b", "zebra", "straße", "\x7fq", "ı", "İ"]
    rows = []
    for i in range(300):
        text = rng.choice([" ", "\n", "-"]).join(rng.choices(words, weights=range(1, 17), k=rng.randrange(30)))
        rows.append((i, text, rng.choice(["en", "fr", "", None]), rng.choice(["a", "b", "ç", "", None]), 1, "t", "v"))
    return rows + [(400, None, "en", "empty", 0, None, None), (401, "once", "xx", "a", 4, None, None), (402, "", "xx", "b", 0, None, None),
                   (403, "long " * 50_000, "en", "a", 0, None, None), rows[0], rows[0]]


def test_divergence_equals_a_plain_count(spark):
    rows = made_up_documents()
    found = source_divergence(spark.createDataFrame(rows, COLUMNS), top_terms=5).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(rows, top_terms=5)


def test_blocks_of_terms_add_up(spark, monkeypatch):
    monkeypatch.setattr("matchmart.llm.source_divergence.BLOCK_TERMS", 3)
    rows = made_up_documents()
    assert set(map(tuple, source_divergence(spark.createDataFrame(rows, COLUMNS)).collect())) == expected(rows)


def test_without_documents_or_common_terms(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert source_divergence(none).count() == 0
    rare = [(1, "one", "en", "a", 1, "", ""), (2, "two", "en", "b", 1, "", "")]
    assert set(map(tuple, source_divergence(spark.createDataFrame(rare, COLUMNS)).collect())) == expected(rare) == {
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
