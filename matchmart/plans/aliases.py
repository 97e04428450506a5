"""Which names and ids mean one club: clusters of spellings, an alias list that grows by
confident proposals, and teams known by the kickoffs they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart import schemas
from matchmart.functions import json_long
from matchmart.operators.graph import connected_components
from matchmart.operators.nested import explode_present, parse_payload
from matchmart.plans.intermediate import int_matches_normalized, int_matches_with_odds
from matchmart.plans.staging import typed_matches, typed_teams


def alias_clusters(matches_raw: DataFrame, teams_raw: DataFrame, odds_raw: DataFrame,
                   map_teams: DataFrame) -> DataFrame:
    """Every team spelling with its cluster (smallest name in its component) and cluster size.

    Names are linked when they share a fixture-feed team id, share an
    odds-feed team id, or form an alias-list row.  Team ids become vertices
    of their own, so a shared id links its names without pairing them up.
    """
    m = typed_matches(matches_raw)
    fixture = (m.select(F.col("home_team_name").alias("name"), F.col("home_team_id").alias("fid"))
               .unionByName(m.select(F.col("away_team_name").alias("name"), F.col("away_team_id").alias("fid")))
               .unionByName(typed_teams(teams_raw).select(F.col("team_name").alias("name"),
                                                          F.col("team_id").alias("fid")))
               .where(F.col("name").isNotNull()).distinct())
    e = odds_raw.select(parse_payload("data", schemas.ODDS_HEADER).alias("e"))
    odds = (explode_present(e, "e.teams", "t")
            .select(F.col("t.name").alias("name"), json_long("t.team_id").alias("oid"))
            .where(F.col("name").isNotNull()).distinct())
    pairs = map_teams.select("football_api_name", "odds_api_name")
    names = (fixture.select("name").unionByName(odds.select("name"))
             .unionByName(pairs.select(F.col("football_api_name").alias("name")))
             .unionByName(pairs.select(F.col("odds_api_name").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    vertex = F.concat(F.lit("n:"), F.col("name"))
    fid = F.concat(F.lit("f:"), F.col("fid").cast("string"))
    oid = F.concat(F.lit("o:"), F.col("oid").cast("string"))
    edges = (fixture.where(F.col("fid").isNotNull()).select(vertex.alias("src"), fid.alias("dst"))
             .unionByName(odds.where(F.col("oid").isNotNull()).select(vertex.alias("src"), oid.alias("dst")))
             .unionByName(pairs.where(F.col("football_api_name").isNotNull() & F.col("odds_api_name").isNotNull())
                          .select(F.concat(F.lit("n:"), "football_api_name").alias("src"),
                                  F.concat(F.lit("n:"), "odds_api_name").alias("dst"))))
    vertices = names.select(vertex.alias("id"), F.col("name").alias("label"))
    labels = connected_components(vertices, edges)
    named = labels.where(F.col("id").startswith("n:")).select(
        F.expr("substring(id, 3)").alias("name"), F.col("component").alias("cluster"))
    sizes = named.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return named.join(sizes, "cluster").select("name", "cluster", "cluster_size")


def accepted_aliases(proposals: DataFrame, map_teams: DataFrame, min_confidence: int = 95) -> DataFrame:
    """The proposed aliases that can join the list: ``football_api_name, odds_api_name, confidence``.

    ``proposals`` are rows of ``diag_missing_team_mappings``.  The list holds one
    name per club, so clubs it has already are left out, and of several names for
    one club the most confident is taken (of equal ones the smallest).
    """
    confident = (proposals.where((F.col("confidence") >= min_confidence) & (F.col("odds_api_name") != ""))
                 .withColumnRenamed("proposed_football_api_name", "football_api_name")
                 .join(map_teams.select("football_api_name"), "football_api_name", "left_anti"))
    best = F.min(F.struct((-F.col("confidence")).alias("order"), "odds_api_name", "confidence")).alias("best")
    return (confident.groupBy("football_api_name").agg(best)
            .select("football_api_name", "best.odds_api_name", "best.confidence"))


def alias_effect(added: DataFrame, map_teams: DataFrame, extended: DataFrame, stg_matches: DataFrame,
                 stg_odds_events: DataFrame) -> DataFrame:
    """The ``added`` aliases with the matches of their club, and how many of these link
    to an odds event with the list as it was and as it is now."""
    # one event per pair of names, so that a match stays one row however often the two teams met
    events = (stg_odds_events.dropDuplicates(["home_team_name", "away_team_name"])
              .withColumn("odds_event_id", F.lit(1)))
    clubs = F.array_distinct(F.array("home_team_name", "away_team_name"))
    rows = (stg_matches.select("home_team_name", "away_team_name", F.explode(clubs).alias("football_api_name"))
            .join(added.select("football_api_name"), "football_api_name"))
    for linked, aliases in (("linked_before", map_teams), ("linked_after", extended)):
        found = int_matches_with_odds(int_matches_normalized(rows, aliases), aliases, events)
        rows = found.select(*rows.columns, F.col("odds_event_id").isNotNull().alias(linked))
    counts = rows.groupBy("football_api_name").agg(F.count(F.lit(1)).alias("matches"),
                                                   F.count_if("linked_before").alias("linked_before"),
                                                   F.count_if("linked_after").alias("linked_after"))
    return added.join(counts, "football_api_name", "left").fillna(0, ["matches", "linked_before", "linked_after"])


def teams_by_schedule(stg_matches: DataFrame, stg_odds_events: DataFrame, odds_raw: DataFrame,
                      matches_with_odds: DataFrame) -> DataFrame:
    """For every odds-feed team the fixture-feed club that kicks off with it most often.

    A match and an event meet when competition and kickoff are the same; their home
    teams and their away teams are then paired.  A team's own club is there every
    time, other clubs only by chance, so ``shared`` far above ``runner_up_shared``
    is a sure sign.  ``linked_by_name`` counts the shared meetings that the names
    link as well: where it is lower, the alias list lacks a spelling.
    """
    events = stg_odds_events.where(F.col("odds_event_id").isNotNull())
    sides = F.array_compact(F.array_distinct(F.array("home_team_odds_id", "away_team_odds_id")))
    teams = (events.select(F.explode(sides).alias("odds_team_id")).groupBy("odds_team_id")
             .agg(F.count(F.lit(1)).alias("events")))

    competitions = odds_raw.select(parse_payload("data", schemas.ODDS_HEADER)["event_id"].alias("odds_event_id"),
                                   F.col("sport").alias("competition")).distinct()
    kickoffs = (events.join(competitions, "odds_event_id")
                .select("odds_event_id", "competition", F.col("event_at_utc").alias("match_at_utc"),
                        "home_team_odds_id", "away_team_odds_id"))
    links = matches_with_odds.select("match_id", "odds_event_id", F.lit(1).alias("linked")).distinct()
    pairs = F.array_distinct(F.array(*(F.struct(F.col(f"{side}_team_odds_id").alias("odds_team_id"),
                                                F.col(f"{side}_team_id").alias("team_id")) for side in ("home", "away"))))
    paired = (stg_matches.where(F.col("match_id").isNotNull()).join(kickoffs, ["competition", "match_at_utc"])
              .join(links, ["match_id", "odds_event_id"], "left").select(F.inline(pairs), "linked")
              .where(F.col("odds_team_id").isNotNull() & F.col("team_id").isNotNull())
              .groupBy("odds_team_id", "team_id").agg(F.count(F.lit(1)).alias("shared"), F.count("linked").alias("linked")))

    best_first = Window.partitionBy("odds_team_id").orderBy(F.desc("shared"), "team_id")
    first, second = F.col("place") == 1, F.col("place") == 2
    best = (paired.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= 2).groupBy("odds_team_id")
            .agg(F.max(F.when(first, F.col("team_id"))).alias("team_id"),
                 F.max(F.when(first, F.col("shared"))).alias("shared"),
                 F.max(F.when(second, F.col("shared"))).alias("runner_up_shared"),
                 F.max(F.when(first, F.col("linked"))).alias("linked_by_name")))
    return teams.join(best, "odds_team_id", "left").fillna(0, ["shared", "runner_up_shared", "linked_by_name"])
