"""Learned recommendations: only untouched published articles, and clearly more hits than by chance."""

import pytest
from pyspark.sql import functions as F

from feedlake.functions.columns import as_of_literal
from feedlake.operators.learned import interaction_weights, learned_recommendations, measure_hits
from feedlake.plans.common import tables
from feedlake.plans.recommendations import LEARNED_UNTIL
from tests.builders import article, interaction, table
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_later_interactions_confirm_the_feed(spark, scale):
    users, contents, interactions = tables(spark, data_dir(scale), "users", "contents", "interactions")
    weights = interaction_weights(interactions.filter(F.col("created_at") < as_of_literal(LEARNED_UNTIL)))
    feed = learned_recommendations(users, contents, weights).cache()
    later = interactions.filter(F.col("created_at") >= as_of_literal(LEARNED_UNTIL))
    hits = measure_hits(feed, contents, weights, later).first()
    assert hits.recommended == feed.count()
    # These tables hold fewer than 10,000 training rows, for which twice the chance is a fair bar all the same.
    assert hits.hits >= 2 * hits.expected_by_chance > 0
    assert feed.join(weights, ["user_id", "content_id"]).isEmpty()
    assert feed.join(contents.filter("is_published"), "content_id", "left_anti").isEmpty()
    ranks = feed.groupBy("user_id").agg(F.max("rank").alias("top"), F.countDistinct("rank").alias("n"))
    assert ranks.filter("top <> n").isEmpty()


def test_few_articles_drafts_and_no_training_rows(spark):
    users = table(spark, "users", [dict(user_id=u, email=f"{u}@example.org") for u in (1, 2, 3, 4)])
    contents = table(spark, "contents", [article(1), article(2), article(3, published=False)])
    rows = [interaction(1, 1, 1, "view"), interaction(2, 2, 1, "like"), interaction(3, 2, 2, "share"),
            interaction(4, 3, 3, "view"), interaction(5, 9, 2, "view")]
    weights = interaction_weights(table(spark, "interactions", rows))
    got = {(r.user_id, r.rank, r.content_id) for r in learned_recommendations(users, contents, weights).collect()}
    # User 2 touched everything, user 3 only a draft, user 4 nothing, user 9 is no known user.
    assert got == {(1, 1, 2), (3, 1, 1), (3, 2, 2)}
    assert learned_recommendations(users, contents, weights.limit(0)).count() == 0
