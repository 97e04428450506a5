"""Odds analytics: price histories, margins, best prices, coverage and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions import american_to_decimal, implied_probability
from matchmart.operators.nested import explode_present, parse_payload
from matchmart.plans.marts import MONEYLINE_MARKET_ID
from matchmart import schemas


def price_movements(price_snapshots: DataFrame) -> DataFrame:
    """Opening, latest, lowest and highest value of every price and how often it changed.

    Snapshot copies within one batch (the same listing returned for several
    requested days) are first combined per price and batch, map-side, so the
    per-price window sees one row per batch.
    """
    rows = price_snapshots.where(F.col("price_id").isNotNull() & F.col("odds_price").isNotNull())
    per_batch = rows.groupBy("price_id", "batch_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("loaded_at"),
        F.max_by("odds_price", "loaded_at").alias("batch_price"),
        F.min("odds_price").alias("lo"), F.max("odds_price").alias("hi"),
        F.min_by("odds_price", "loaded_at").alias("first_price"),
    )
    w = Window.partitionBy("price_id").orderBy("loaded_at", "batch_id")
    seq = per_batch.withColumn("_prev", F.lag("batch_price").over(w))
    return seq.groupBy("price_id").agg(
        F.min_by("first_price", F.struct("first_loaded_at", "batch_id")).alias("opening_price"),
        F.max_by("batch_price", F.struct("loaded_at", "batch_id")).alias("latest_price"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("batch_price"))).alias("changes"),
    )


def _moneyline_quotes(market_lines: DataFrame) -> DataFrame:
    return market_lines.where((F.col("market_id") == MONEYLINE_MARKET_ID) & F.col("odds_price").isNotNull()
                              & (F.col("odds_price") != 0))


def bookmaker_margin(market_lines: DataFrame) -> DataFrame:
    """Overround of each sportsbook's current moneyline on each event."""
    q = _moneyline_quotes(market_lines)
    out = q.groupBy("odds_event_id", "sportsbook_id").agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.sum(implied_probability("odds_price")).alias("book_sum"),
        F.bool_and(F.col("odds_closed_at").isNotNull()).alias("all_closed"),
    )
    return out.select("odds_event_id", "sportsbook_id", "outcomes", "book_sum",
                      (F.col("book_sum") - F.lit(1.0)).alias("margin"), "all_closed")


def best_available_odds(market_lines: DataFrame) -> DataFrame:
    """Per event and moneyline outcome, the sportsbook offering the best payout."""
    q = _moneyline_quotes(market_lines).withColumn("_dec", american_to_decimal("odds_price"))
    best = F.min_by(F.struct("odds_price", "_dec", "sportsbook_id"),
                    F.struct(-F.col("_dec"), F.col("sportsbook_id")))
    out = q.groupBy("odds_event_id", "participant_name").agg(
        best.alias("_b"), F.count_distinct("sportsbook_id").alias("books"))
    return out.select("odds_event_id", "participant_name", F.col("_b.odds_price").alias("best_price"),
                      F.col("_b._dec").alias("best_decimal"), F.col("_b.sportsbook_id").alias("best_book"),
                      "books")


def closing_price_spread(market_lines: DataFrame) -> DataFrame:
    """How far sportsbooks disagree on each closing moneyline outcome."""
    q = _moneyline_quotes(market_lines).where(F.col("odds_closed_at").isNotNull()) \
        .withColumn("_p", implied_probability("odds_price"))
    return q.groupBy("odds_event_id", "participant_name").agg(
        F.count_distinct("sportsbook_id").alias("books"),
        F.min("odds_price").alias("min_price"),
        F.max("odds_price").alias("max_price"),
        (F.max("_p") - F.min("_p")).alias("prob_range"),
    )


def price_implied_probabilities(market_lines: DataFrame) -> DataFrame:
    """Implied win probability of every current price."""
    return market_lines.select("price_id", "odds_event_id", "market_id", "sportsbook_id", "participant_name",
                               "odds_price", implied_probability("odds_price").alias("implied_prob"))


def sportsbook_coverage(market_lines: DataFrame) -> DataFrame:
    """Events, markets and prices quoted per sportsbook, and how many are closed."""
    return market_lines.groupBy("sportsbook_id").agg(
        F.count_distinct("odds_event_id").alias("events"),
        F.count_distinct("market_id").alias("markets"),
        F.count(F.lit(1)).alias("prices"),
        F.count_if(F.col("odds_closed_at").isNotNull()).alias("closed_prices"),
        F.count_if(F.col("is_main_line")).alias("main_lines"),
    )


def odds_snapshot_coverage(odds_raw: DataFrame, price_snapshots: DataFrame) -> DataFrame:
    """Per odds event: raw snapshots, batches, load span, markets, books and prices seen."""
    parsed = odds_raw.select("batch_id", "loaded_at", parse_payload("data", schemas.ODDS_PAYLOAD).alias("e"))
    raw = parsed.select(F.col("e.event_id").alias("odds_event_id"), "batch_id", "loaded_at", "e.markets") \
        .where(F.col("odds_event_id").isNotNull())
    seen = raw.groupBy("odds_event_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    markets = (explode_present(raw, "markets.market_id", "_m", keep=["odds_event_id"])
               .select("odds_event_id", F.round("_m", 0).cast("bigint").alias("_m"))
               .groupBy("odds_event_id").agg(F.count_distinct("_m").alias("markets")))
    books = (price_snapshots.where(F.col("odds_event_id").isNotNull())
             .groupBy("odds_event_id").agg(F.count_distinct("sportsbook_id").alias("books"),
                                           F.count_distinct("price_id").alias("prices")))
    out = seen.join(markets, "odds_event_id", "left").join(books, "odds_event_id", "left")
    return out.select("odds_event_id", "snapshots", "batches", "first_loaded_at", "last_loaded_at",
                      F.coalesce("markets", F.lit(0)).alias("markets"), F.coalesce("books", F.lit(0)).alias("books"),
                      F.coalesce("prices", F.lit(0)).alias("prices"))


def price_id_conflicts(price_snapshots: DataFrame) -> DataFrame:
    """Price ids whose snapshots disagree on what they price, plus one row (price id
    NULL) counting the snapshot rows without a price id."""
    ident = ["odds_event_id", "market_id", "participant_id", "line_id", "sportsbook_id"]
    combos = price_snapshots.groupBy("price_id", *ident).agg(F.count(F.lit(1)).alias("_n"))
    per_id = combos.groupBy("price_id").agg(F.count(F.lit(1)).alias("variants"),
                                            F.sum("_n").alias("snapshots"))
    conflicts = per_id.where(F.col("price_id").isNotNull() & (F.col("variants") > 1))
    nulls = price_snapshots.agg(F.count_if(F.col("price_id").isNull()).alias("snapshots")).select(
        F.lit(None).cast("string").alias("price_id"), F.lit(None).cast("bigint").alias("variants"), "snapshots")
    return conflicts.select("price_id", "variants", "snapshots").unionByName(nulls)


def odds_as_of_kickoff(price_snapshots: DataFrame, stg_odds_events: DataFrame) -> DataFrame:
    """The last known value of every price at or before its event's kickoff.

    Copies of a price within one load (one listing returned for several
    requested days) are combined before the join, so the heavily repeated
    listing does not skew the join on the event id.
    """
    rows = price_snapshots.where(F.col("price_id").isNotNull())
    reduced = rows.groupBy("price_id", "odds_event_id", "loaded_at").agg(
        F.any_value(F.struct("market_id", "participant_name_raw", "sportsbook_id", "odds_price")).alias("_v"))
    kickoffs = stg_odds_events.select("odds_event_id", F.col("event_at_utc").alias("kickoff")) \
        .where(F.col("kickoff").isNotNull())
    before = reduced.join(kickoffs, "odds_event_id").where(F.col("loaded_at") <= F.col("kickoff"))
    latest = before.groupBy("price_id").agg(
        F.max_by(F.struct("odds_event_id", "_v", "loaded_at", "kickoff"), "loaded_at").alias("_r"))
    return latest.select("price_id", F.col("_r.odds_event_id").alias("odds_event_id"),
                         F.col("_r._v.market_id").alias("market_id"),
                         F.col("_r._v.participant_name_raw").alias("participant_name_raw"),
                         F.col("_r._v.sportsbook_id").alias("sportsbook_id"),
                         F.col("_r._v.odds_price").alias("odds_price"),
                         F.col("_r.loaded_at").alias("snapshot_loaded_at"),
                         F.col("_r.kickoff").alias("kickoff"))


def match_event_link_coverage(stg_matches: DataFrame, matches_with_odds: DataFrame) -> DataFrame:
    """Per competition, matches linked to no, one or several odds events."""
    links = matches_with_odds.groupBy(F.col("match_id").alias("_mid")).agg(
        F.count("odds_event_id").alias("links"))
    m = stg_matches.select("match_id", "competition").join(
        links, F.col("match_id").eqNullSafe(F.col("_mid")), "left").select(
        "match_id", "competition", F.coalesce("links", F.lit(0)).alias("links"))
    return m.groupBy("competition").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count_if(F.col("match_id").isNotNull() & (F.col("links") == 0)).alias("unlinked"),
        F.count_if(F.col("match_id").isNotNull() & (F.col("links") == 1)).alias("linked_once"),
        F.count_if(F.col("match_id").isNotNull() & (F.col("links") > 1)).alias("linked_many"),
        F.sum(F.when(F.col("match_id").isNotNull() & (F.col("links") > 1), F.col("links") - 1).otherwise(0)).cast("bigint").alias("extra_rows"),
    )


def link_kickoff_mismatches(matches_with_odds: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Match-event links whose kickoffs are more than ``max_gap_hours`` apart.

    Matches are linked to odds events by team names alone, so a pairing that
    recurs (a return fixture, a cup meeting) links to events of other dates;
    these rows are the suspicious links.
    """
    linked = matches_with_odds.where(F.col("odds_event_id").isNotNull() & F.col("match_at_utc").isNotNull()
                                     & F.col("odds_event_at_utc").isNotNull())
    gap = F.abs(F.timestamp_diff("MINUTE", F.col("match_at_utc"), F.col("odds_event_at_utc"))) / 60.0
    return linked.select("match_id", "odds_event_id", "competition", "home_team_name", "away_team_name",
                         "match_at_utc", "odds_event_at_utc", gap.cast("double").alias("gap_hours")) \
        .where(F.col("gap_hours") > max_gap_hours)


def closing_line_value(price_snapshots: DataFrame) -> DataFrame:
    """How each sportsbook's moneyline price moved from its first quote to its last closed quote.

    Per event, participant and sportsbook: the opening price (earliest
    snapshot), the closing price (latest snapshot with the price closed; NULL
    if it never closed), their implied probabilities and the shift between
    them.  Snapshots tied on load time go to the later batch, then the higher
    price.
    """
    rows = price_snapshots.where((F.col("market_id") == MONEYLINE_MARKET_ID) & F.col("odds_price").isNotNull())
    order = F.struct("loaded_at", "batch_id", "odds_price")
    closed = F.when(F.col("odds_closed_at").isNotNull(), F.col("odds_price"))
    closed_order = F.when(F.col("odds_closed_at").isNotNull(), order)
    out = rows.groupBy("odds_event_id", "participant_name_raw", "sportsbook_id").agg(
        F.min_by("odds_price", order).alias("opening_price"),
        F.max_by(closed, closed_order).alias("closing_price"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    opening_p = implied_probability("opening_price")
    closing_p = implied_probability("closing_price")
    return out.select("odds_event_id", "participant_name_raw", "sportsbook_id", "opening_price", "closing_price",
                      opening_p.alias("opening_prob"), closing_p.alias("closing_prob"),
                      (closing_p - opening_p).alias("prob_shift"), "snapshots")
