"""String similarity used to propose aliases for unmapped team names.

Spark has no Jaro-Winkler function, so the score is computed in Python on
blocks of names that Spark deals out (see :mod:`matchmart.operators.matching`).
"""

from __future__ import annotations

import math

import numpy as np

#: Winkler's prefix bonus: at most this many leading characters count ...
PREFIX_LIMIT = 4
#: ... each adding this share of the remaining distance ...
PREFIX_SCALE = 0.1
#: ... and only when the plain Jaro similarity is above this threshold.
BOOST_THRESHOLD = 0.7


def jaro(s: str, t: str) -> float:
    """Jaro similarity of two strings compared by code point."""
    ls, lt = len(s), len(t)
    if ls == 0 or lt == 0:
        return 0.0
    window = max(max(ls, lt) // 2 - 1, 0)
    s_hit = [False] * ls
    t_hit = [False] * lt
    matches = 0
    for i, ch in enumerate(s):
        for j in range(max(0, i - window), min(i + window + 1, lt)):
            if not t_hit[j] and t[j] == ch:
                s_hit[i] = t_hit[j] = True
                matches += 1
                break
    if matches == 0:
        return 0.0
    half_transpositions = 0
    k = 0
    for i in range(ls):
        if s_hit[i]:
            while not t_hit[k]:
                k += 1
            if s[i] != t[k]:
                half_transpositions += 1
            k += 1
    transpositions = half_transpositions / 2.0
    return (matches / ls + matches / lt + (matches - transpositions) / matches) / 3.0


def jaro_winkler(s: str, t: str) -> float:
    """Jaro-Winkler similarity (Winkler 1990) of two strings compared by code point."""
    sim = jaro(s, t)
    if sim > BOOST_THRESHOLD:
        prefix = 0
        for a, b in zip(s[:PREFIX_LIMIT], t[:PREFIX_LIMIT]):
            if a != b:
                break
            prefix += 1
        sim += prefix * PREFIX_SCALE * (1.0 - sim)
    return sim


def similarity_score(name: str | None, candidate: str | None) -> int | None:
    """Jaro-Winkler of the lower-cased strings on a 0-100 integer scale."""
    if name is None or candidate is None:
        return None
    return int(math.floor(100.0 * jaro_winkler(name.lower(), candidate.lower()) + 1e-9))


def tiered_score(name: str | None, candidate: str | None) -> int | None:
    """100 for equal trimmed lower-case names, 95 when one contains the other,
    otherwise the Jaro-Winkler score.  Only the equality tier trims spaces."""
    if name is None or candidate is None:
        return None
    low_name, low_cand = name.lower(), candidate.lower()
    if low_name.strip(" ") == low_cand.strip(" "):
        return 100
    if low_cand in low_name or low_name in low_cand:
        return 95
    return similarity_score(name, candidate)


SCORERS = {"similarity": similarity_score, "tiered": tiered_score}


class CandidateBlock:
    """Candidates prepared for a quick upper bound of their scores.

    Two strings cannot have more matching characters than they have in common.
    Characters are counted in :data:`CELLS` cells, which can only raise the bound.
    """

    CELLS = 64

    def __init__(self, candidates: list[str], kind: str) -> None:
        self.tiered = kind == "tiered"
        lower = [c.lower() for c in candidates]
        self.sizes = np.array([len(c) for c in lower])
        self.counts = np.array([self._count(c) for c in lower])
        self.heads = np.array([self._head(c, -1) for c in lower])

    def _count(self, text: str) -> np.ndarray:
        return np.bincount([ord(c) % self.CELLS for c in text], minlength=self.CELLS)

    def _head(self, text: str, filler: int) -> list[int]:
        return ([ord(c) for c in text[:PREFIX_LIMIT]] + [filler] * PREFIX_LIMIT)[:PREFIX_LIMIT]

    def highest_scores(self, name: str) -> np.ndarray:
        """For each candidate, a score that ``name`` cannot exceed with it."""
        name = name.lower()
        common = np.minimum(self.counts, self._count(name)).sum(axis=1)
        jaro_limit = (common / max(len(name), 1) + common / np.maximum(self.sizes, 1) + 1) / 3
        prefix = np.cumprod(self.heads == self._head(name, -2), axis=1).sum(axis=1)
        boosted = jaro_limit + prefix * PREFIX_SCALE * (1 - jaro_limit)
        limit = np.floor(100 * np.where(jaro_limit > BOOST_THRESHOLD, boosted, jaro_limit) + 1e-6)
        if self.tiered:
            # one name can only contain the other if all characters of the shorter one are common
            limit[common == np.minimum(self.sizes, len(name))] = 100
        return limit
