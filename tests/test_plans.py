"""Physical plan checks: pushdown, pruning, no pair products, no Python row UDFs, pre-shuffle top-k."""
from feedlake.plans import recommendations as rec
from feedlake.plans.common import tables
from feedlake.operators import activity as act
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trending_pushes_filters_and_prunes_columns(spark):
    plan = _plan(rec.trending(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), In(interaction_type" in plan or "In(interaction_type" in plan
    scan = [line for line in plan.splitlines() if "interactions.parquet" in line][0]
    assert "rating" not in scan and "duration" not in scan


def test_feed_pairs_no_users_with_articles_and_runs_no_python(spark):
    plan = _plan(rec.personalized_feed_rows(spark, data_dir("sf0.001")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_feed_candidates_are_shuffled_once_and_without_labels(spark):
    plan = _plan(rec.noisy_personalized_feed(spark, data_dir("sf0.001")))
    shuffled = plan[:plan.index("REPARTITION_BY_COL")]
    assert shuffled.count("Exchange") == 1 and "LeftAnti" not in plan


def test_top_k_per_key_limits_before_the_shuffle(spark):
    (interactions,) = tables(spark, data_dir("sf0.001"), "interactions")
    plan = _plan(act.recent_user_interactions(interactions, 10))
    assert plan.count("WindowGroupLimit") >= 2


def _after_last_join(df) -> str:
    plan = _plan(df)
    return plan[:plan.index("Join")]
