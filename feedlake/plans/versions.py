"""Training rows that know only the past: interactions beside the article and profile of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import versions as ver
from feedlake.plans.common import materialize, tables
from feedlake.plans.maintenance import INSERT_CONTENTS_SQL, _truthy_sql
from feedlake.plans.recommendations import json_list_sql


def interactions_as_they_were(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every interaction with its article and profile at that moment; stores all versions of both."""
    users, contents, interactions, patches, edits = tables(
        spark, base_dir, "users", "contents", "interactions", "user_patches", "content_edits")
    articles = materialize(ver.article_versions(contents, edits), "article-versions")
    profiles = materialize(ver.profile_versions(users, patches), "profile-versions")
    return ver.interactions_as_they_were(interactions, articles, profiles)


# For each interaction, the last value among the edits in effect by then, without versions.
INTERACTIONS_AS_THEY_WERE_SQL = f"""
WITH ins AS ({INSERT_CONTENTS_SQL}),
cat AS (
  SELECT content_id, CAST(-1 AS BIGINT) AS born, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS ts, category, difficulty_level, is_published
  FROM contents
  UNION ALL SELECT content_id, content_id, created_at, category, difficulty_level, is_published FROM ins
), gone AS (
  SELECT d.content_id, min(d.seq) AS seq FROM content_edits d JOIN cat USING (content_id)
  WHERE d.op = 'delete' AND d.seq > cat.born GROUP BY d.content_id
), e AS (
  SELECT m.content_id, m.seq, m.ts, m.op, CASE WHEN json_valid(m.body) AND json_type(m.body) = 'OBJECT' THEN m.body END AS j
  FROM content_edits m JOIN cat USING (content_id) LEFT JOIN gone g USING (content_id)
  WHERE m.op IN ('patch', 'delete') AND m.seq > cat.born AND (g.seq IS NULL OR m.seq <= g.seq)
), ok AS (
  SELECT content_id, born AS seq, ts, 'insert' AS op, {{'v': category}} AS c, {{'v': difficulty_level}} AS d, {{'v': is_published}} AS p
  FROM cat
  UNION ALL
  SELECT content_id, seq, ts, op,
         CASE WHEN json_exists(j, '$.category') THEN {{'v': json_extract_string(j, '$.category')}} END,
         CASE WHEN json_exists(j, '$.difficulty_level') THEN {{'v': json_extract_string(j, '$.difficulty_level')}} END,
         CASE WHEN json_exists(j, '$.is_published') THEN {{'v': CASE WHEN json_extract_string(j, '$.is_published') IS NOT NULL
              THEN {_truthy_sql("json_extract_string(j, '$.is_published')")} END}} END
  FROM e WHERE op = 'delete' OR (
    j IS NOT NULL AND len(json_keys(j)) > 0
    AND NOT (json_exists(j, '$.title') AND json_extract_string(j, '$.title') IS NULL)
    AND NOT (json_exists(j, '$.category') AND json_extract_string(j, '$.category') IS NULL))
), art AS (
  SELECT *, max(ts) OVER (PARTITION BY content_id ORDER BY seq) AS starts FROM ok
), a AS (
  SELECT i.interaction_id, arg_max(art.c, art.seq) FILTER (WHERE art.c IS NOT NULL) AS c,
         arg_max(art.d, art.seq) FILTER (WHERE art.d IS NOT NULL) AS d,
         arg_max(art.p, art.seq) FILTER (WHERE art.p IS NOT NULL) AS p, bool_or(art.op = 'delete') AS deleted
  FROM interactions i JOIN art ON art.content_id = i.content_id AND art.starts <= i.created_at GROUP BY i.interaction_id
), pp AS (
  SELECT p.*, CASE WHEN json_valid(p.patch) AND json_type(p.patch) = 'OBJECT' THEN p.patch END AS j FROM user_patches p
), prof AS (
  SELECT user_id, CAST(-1 AS BIGINT) AS seq, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS ts,
         {{'v': {json_list_sql('preferences')}}} AS prefs, {{'v': is_active}} AS active
  FROM users
  UNION ALL
  SELECT user_id, seq, ts,
         CASE WHEN json_type(j, '$.preferences') = 'ARRAY'
              THEN {{'v': CAST(json_extract_string(j, '$.preferences[*]') AS VARCHAR[])}} END,
         CASE WHEN mode = 'admin' AND json_exists(j, '$.is_active')
              THEN {{'v': {_truthy_sql("json_extract_string(j, '$.is_active')")}}} END
  FROM pp WHERE user_id IN (SELECT user_id FROM users) AND j IS NOT NULL AND len(json_keys(j)) > 0
    AND NOT (json_exists(j, '$.name') AND json_extract_string(j, '$.name') IS NULL)
), pt AS (
  SELECT *, max(ts) OVER (PARTITION BY user_id ORDER BY seq) AS starts FROM prof
), u AS (
  SELECT i.interaction_id, arg_max(pt.prefs, pt.seq) FILTER (WHERE pt.prefs IS NOT NULL) AS prefs,
         arg_max(pt.active, pt.seq) FILTER (WHERE pt.active IS NOT NULL) AS active
  FROM interactions i JOIN pt ON pt.user_id = i.user_id AND pt.starts <= i.created_at GROUP BY i.interaction_id
)
SELECT i.interaction_id, CASE WHEN NOT a.deleted THEN a.c.v END AS category,
       CASE WHEN NOT a.deleted THEN a.d.v END AS difficulty_level, CASE WHEN NOT a.deleted THEN a.p.v END AS is_published,
       u.prefs.v AS preferences, u.active.v AS is_active
FROM interactions i LEFT JOIN a USING (interaction_id) LEFT JOIN u USING (interaction_id)
"""
