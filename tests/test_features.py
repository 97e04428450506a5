"""One-to-one links, features known at kickoff and requests still needed, against plain loops over the given tables."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from matchmart import jobs
from matchmart.operators.one_to_one import one_to_one
from matchmart.plans.staging import typed_matches
from matchmart.schemas import MATCHES_RAW
from matchmart.sources.tables import RawTables
from tests.conftest import data_root

SCORED = "FINISHED"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def linked(spark, request, tmp_path_factory):
    folder = os.path.join(data_root(), request.param)
    return folder, jobs.linked_matches(RawTables(spark, folder), str(tmp_path_factory.mktemp("links")))


def season(kickoff):
    return kickoff.year - (kickoff.month < 7)


def test_links_equal_a_sequential_choice(linked):
    _, built = linked
    pairs = [(abs(r.match_at_utc - r.odds_event_at_utc), r.match_id, r.odds_event_id) for r in built["int_matches_with_odds"].collect()
             if None not in (r.match_id, r.odds_event_id, r.match_at_utc, r.odds_event_at_utc)
             and season(r.match_at_utc) == season(r.odds_event_at_utc)]
    wanted, taken = {}, set()
    for gap, match_id, event_id in sorted(pairs, key=lambda p: (p[0], p[1], p[2].encode())):
        if match_id not in wanted and event_id not in taken:
            wanted[match_id] = event_id, gap // timedelta(minutes=1)
            taken.add(event_id)
    candidates = Counter(match_id for _, match_id, _ in pairs)
    rows = {r.match_id: tuple(r)[1:] for r in built["links"].collect()}
    assert len(taken) > 20 and max(candidates.values()) > 1
    assert rows == {r.match_id: (*wanted.get(r.match_id, (None, None)), candidates[r.match_id])
                    for r in built["stg_matches"].collect() if r.match_id is not None}


def test_long_chains_of_pairs(spark):
    pairs = [(i, i // 2, (i + 1) // 2) for i in range(9)]  # each pair blocks the next one
    rows = one_to_one(spark.createDataFrame(pairs, "n int, a int, b int"), "a", "b", ["n"]).collect()
    assert sorted(map(tuple, rows)) == pairs[::2]
    assert one_to_one(spark.createDataFrame([], "n int, a int, b int"), "a", "b", ["n"]).count() == 0


def known_at(snapshots, kickoff, own):
    """The other matches that were known to be finished at ``kickoff``, by their newest snapshot until then."""
    for match_id, versions in snapshots.items():
        seen = [v for v in versions if v.loaded_at <= kickoff]
        if match_id != own and seen:
            last = seen[-1]
            if last.match_status == SCORED and None not in (last.home_score, last.away_score, last.home_team_id, last.away_team_id,
                                                            last.match_at_utc) and last.match_at_utc < kickoff:
                yield last


def test_features_equal_a_loop_over_what_was_known(spark, linked):
    folder, built = linked
    snapshots = defaultdict(list)
    rows = typed_matches(RawTables(spark, folder).matches_raw).where("match_id IS NOT NULL").collect()
    text = {r: tuple((v is not None, v) for v in (r.match_at_utc, r.match_status, r.home_team_id, r.home_team_name, r.away_team_id,
                                                  r.away_team_name, r.home_score, r.away_score, r.competition)) for r in rows}
    for r in sorted(rows, key=lambda r: (r.loaded_at, r.batch_id, text[r])):
        snapshots[r.match_id].append(r)
    found = {r.match_id: r for r in jobs.pre_match_features(spark, folder).collect()}
    matches = [r for r in built["stg_matches"].collect() if None not in (r.match_id, r.match_at_utc, r.home_team_id, r.away_team_id)]
    assert found.keys() == {r.match_id for r in matches}
    for m in matches[::7]:
        known = sorted(known_at(snapshots, m.match_at_utc, m.match_id), key=lambda r: (r.match_at_utc, r.match_id))
        wanted = []
        for team in m.home_team_id, m.away_team_id:
            last = [(r.home_score, r.away_score, r) if r.home_team_id == team else (r.away_score, r.home_score, r)
                    for r in known if team in (r.home_team_id, r.away_team_id)][-5:]
            wanted += [sum(3 * (a > b) + (a == b) for a, b, _ in last), sum(a for a, _, _ in last),
                       (m.match_at_utc - last[-1][2].match_at_utc) // timedelta(hours=1)] if last else [None] * 3
        met = [r for r in known if {r.home_team_id, r.away_team_id} == {m.home_team_id, m.away_team_id}]
        won = [r for r in met if r.home_score != r.away_score
               and (r.home_score > r.away_score) == (r.home_team_id == m.home_team_id)]
        assert list(found[m.match_id][4:12]) == [*wanted, len(met), len(won)]
    assert any(r.home_prob and 0 < r.home_prob < 1 for r in found.values())


def test_a_later_correction_changes_no_earlier_features(spark, sf001, tmp_path):
    tables = RawTables(spark, os.path.join(os.path.dirname(sf001), "sf0.001"))
    before = jobs.pre_match_features(spark, tables.base_dir).drop("result")
    newest = tables.matches_raw.agg(F.max("loaded_at")).first()[0]

    def corrected(text):  # a made-up correction: the home side scored nine more goals
        match = json.loads(text)
        score = (match.get("score") or {}).get("fullTime") or {}
        if isinstance(score.get("home"), int):
            score["home"] += 9
        return json.dumps(match)

    rows = [(r.batch_id, r.competition, newest + timedelta(days=400), corrected(r.data)) for r in tables.matches_raw.collect()]
    for name in "odds_raw", "map_teams":
        tables.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    tables.matches_raw.unionByName(spark.createDataFrame(rows, MATCHES_RAW)).write.parquet(f"{tmp_path}/matches_raw.parquet")
    after = jobs.pre_match_features(spark, str(tmp_path)).drop("result")
    assert before.count() == after.count() > 0 and before.exceptAll(after).count() == 0


def test_score_disagreements(spark, linked):
    folder, built = linked
    finals = {}
    for r in sorted(RawTables(spark, folder).odds_raw.collect(), key=lambda r: r.loaded_at):
        event = json.loads(r.data)
        score = event.get("score") or {}
        if score.get("event_status") == "STATUS_FINAL":
            finals[event.get("event_id")] = score.get("score_home"), score.get("score_away")
    links = {r.match_id: r.odds_event_id for r in built["links"].collect()}
    wanted = set()
    for m in built["stg_matches"].collect():
        own, other = (m.home_score, m.away_score), finals.get(links.get(m.match_id), (None, None))
        if m.match_status == SCORED and None not in (*own, *other) and own != other:
            wanted.add((m.match_id, *own, *other, (own[0] > own[1]) - (own[0] < own[1]) != (other[0] > other[1]) - (other[0] < other[1])))
    rows = jobs.feed_score_disagreements(spark, folder).collect()
    assert {(r.match_id, r.home_score, r.away_score, r.odds_home_score, r.odds_away_score, r.result_differs) for r in rows} == wanted


def test_backfill_requests_cover_the_unsettled_days(spark, linked):
    folder, built = linked
    newest = max(r.loaded_at for r in RawTables(spark, folder).matches_raw.select("loaded_at").collect()).date()
    open_days = Counter((m.competition, m.match_at_utc.date()) for m in built["stg_matches"].collect()
                        if m.match_at_utc and m.match_at_utc.date() < newest and m.match_status != "CANCELLED"
                        and not (m.match_status == SCORED and None not in (m.home_score, m.away_score)))
    covered = Counter()
    for r in jobs.plan_backfill_requests(spark, folder).collect():
        days = [r.date_from + timedelta(days=i) for i in range((r.date_to - r.date_from).days + 1)]
        assert r.matches == sum(open_days[r.competition, d] for d in days)
        assert not open_days[r.competition, days[0] - timedelta(days=1)] and not open_days[r.competition, days[-1] + timedelta(days=1)]
        covered.update((r.competition, d) for d in days)
    assert covered == Counter(open_days.keys()) and covered


def test_head_to_head_by_competition_adds_up(spark, linked):
    folder, _ = linked
    parts = jobs.head_to_head_by_competition(spark, folder)
    figures = ["meetings", "a_wins", "b_wins", "draws", "a_goals", "b_goals"]
    total = parts.groupBy("team_a", "team_b").agg(*(F.sum(c).alias(c) for c in figures), F.max("last_met_at").alias("last_met_at"))
    whole = jobs.head_to_head(spark, folder)
    assert parts.groupBy("competition", "season", "team_a", "team_b").count().where("count > 1").count() == 0
    assert total.exceptAll(whole).count() == whole.exceptAll(total).count() == 0
