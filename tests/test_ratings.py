from datetime import datetime, timedelta

import pytest

from matchmart.plans import ratings


def test_rounds_follow_changes_of_competition_not_matches(spark, monkeypatch):
    teams, day = [1, 2, 3, 4], datetime(2024, 1, 1)
    rows, expected = [], {t: 1500.0 for t in teams}
    for i in range(60):
        home, away = teams[i % 4], teams[(i + 1 + i % 3) % 4]
        rows.append((i, day + timedelta(days=i), "FINISHED", home, away, i % 3, 1, "CUP" if i >= 50 else "LEAGUE"))
        won = (0.0, 0.5, 1.0)[i % 3]
        moved = 20 * (won - 1 / (1 + 10 ** ((expected[away] - expected[home]) / 400)))
        expected[home] += moved
        expected[away] -= moved
    matches = spark.createDataFrame(rows, "match_id long, match_at_utc timestamp_ntz, match_status string, home_team_id long, "
                                          "away_team_id long, home_score long, away_score long, competition string")
    rounds, replay = [], ratings._replay
    monkeypatch.setattr(ratings, "_replay", lambda *args: rounds.append(1) or replay(*args))
    found = {r.team_id: r.rating for r in ratings.elo_ratings(matches).collect()}
    assert found == pytest.approx(expected) and len(rounds) <= 2
