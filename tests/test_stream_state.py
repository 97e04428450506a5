"""The per-price state function of the change stream, driven directly with
made-up appearances and a stand-in for Spark's group state."""

from __future__ import annotations

from datetime import datetime

import pandas as pd

from matchmart.streaming.prices import _advance_price


class FakeState:
    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = tuple(value)


def appearances(rows):
    return pd.DataFrame(rows, columns=["price_id", "file_name", "line_no", "landed_at", "landed_at_us", "odds_price"])


def run(state, rows, late=False):
    out = pd.concat(_advance_price(("p1",), iter([appearances(rows)]), state))
    return [tuple(None if pd.isna(v) else v for v in r[["file_name", "line_no", "odds_price", "previous_price"]])
            for _, r in out[out["late"] == late].iterrows()]


T1, T2, T3 = datetime(2025, 6, 28, 6), datetime(2025, 6, 29, 6), datetime(2025, 6, 30, 6)


def us(t):
    return int((t - datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def test_first_appearance_and_changes_only():
    state = FakeState()
    got = run(state, [("p1", "f2", 1, T2, us(T2), 120), ("p1", "f1", 3, T1, us(T1), 110),
                      ("p1", "f3", 2, T3, us(T3), 120)])
    assert got == [("f1", 3, 110, None), ("f2", 1, 120, 110)]


def test_replayed_appearances_are_not_applied_twice():
    state = FakeState()
    rows = [("p1", "f1", 1, T1, us(T1), 110), ("p1", "f2", 1, T2, us(T2), 130)]
    run(state, rows)
    assert run(state, rows) == []
    assert run(state, [("p1", "f3", 4, T3, us(T3), 110)]) == [("f3", 4, 110, 130)]


def test_null_price_is_a_value():
    state = FakeState()
    got = run(state, [("p1", "f1", 1, T1, us(T1), None), ("p1", "f2", 1, T2, us(T2), None),
                      ("p1", "f3", 1, T3, us(T3), 100)])
    assert got == [("f1", 1, None, None), ("f3", 1, 100, None)]


def test_a_price_listed_twice_on_one_line_keeps_both_values():
    state = FakeState()
    rows = [("p1", "f1", 1, T1, us(T1), 120), ("p1", "f1", 1, T1, us(T1), 110)]
    assert run(state, rows) == [("f1", 1, 110, None), ("f1", 1, 120, 110)]
    assert run(state, rows) == []


def test_a_late_file_is_reported_and_leaves_the_sequence_alone():
    state = FakeState()
    run(state, [("p1", "f2", 1, T2, us(T2), 120)])
    assert run(state, [("p1", "f1", 5, T1, us(T1), 90)], late=True) == [("f1", 5, 90, None)]
    assert run(state, [("p1", "f3", 1, T3, us(T3), 130)]) == [("f3", 1, 130, 120)]
