from matchmart.plans import staging
from matchmart.plans.staging import stg_odds_market_lines


def test_prices_are_dealt_out_before_they_are_sorted(spark):
    odds = spark.createDataFrame([], "batch_id string, loaded_at timestamp_ntz, data string")
    names = spark.createDataFrame([("a", "b")], "participant_name_raw string, participant_name_clean string")
    odds = odds.unionByName(spark.range(3).selectExpr("'b' batch_id", "timestamp_ntz'2024-01-01' loaded_at", "'{}' data"))
    plan = stg_odds_market_lines(odds, names)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.index("Exchange hashpartitioning(price_id"):]


def test_more_payload_text_means_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(staging, "PAYLOAD_BYTES", 10, raising=False)
    names = spark.createDataFrame([("a", "b")], "participant_name_raw string, participant_name_clean string")
    for rows in 1000, 3000:
        odds = spark.range(rows).selectExpr("'b' batch_id", "timestamp_ntz'2024-01-01' loaded_at", "'{}        ' data")
        plan = stg_odds_market_lines(odds, names)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(price_id#" in plan and f", {rows})" in plan
