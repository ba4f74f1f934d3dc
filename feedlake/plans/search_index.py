"""Searching through a stored index that follows the admin edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.search_index import add_to_index, search_with_index
from feedlake.plans.catalog import SEARCH_KEYS_CTE
from feedlake.plans.common import tables
from feedlake.plans.maintenance import APPLY_CONTENT_EDITS_SQL, content_edit_log
from feedlake.session import checkpoint_root, output_path


def follow_edits(contents: DataFrame, edits: DataFrame, path: str) -> None:
    """Bring the index at ``path`` up to date with an edit log; only the articles that it names are read.

    ``contents`` is the catalogue before these edits.
    """
    named = edits.select(F.when(F.col("op") == "insert", F.col("seq")).otherwise(F.col("content_id")).alias("content_id"))
    named = named.filter("content_id IS NOT NULL").distinct()
    before = contents.join(named, "content_id", "left_semi")
    none = before.select("content_id").limit(0)
    checkpoint_root(contents.sparkSession)
    after = content_edit_log(before, none, edits)["contents"].checkpoint()  # read three times below
    add_to_index(after, path, removed=before.select("content_id").join(after.select("content_id"), "content_id", "left_anti"))


def search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index the catalogue, apply the edit log to the index, and answer all searches from it."""
    contents, edits, searches = tables(spark, base_dir, "contents", "content_edits", "searches")
    path = output_path(spark, "search-index")
    add_to_index(contents, path)
    follow_edits(contents, edits, path)
    return search_with_index(spark, path, searches)


SEARCH_INDEX_SQL = f"""
WITH edited AS ({APPLY_CONTENT_EDITS_SQL}),
{SEARCH_KEYS_CTE.replace("JOIN contents c", "JOIN edited c")}
SELECT s.search_id, s.accepted,
       CASE WHEN s.accepted THEN (SELECT count(*) FROM m WHERE m.search_id = s.search_id) END AS total_hits
FROM s
"""
