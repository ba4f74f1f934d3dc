"""Reports over the event topics: deliveries merged into events, clicks, metrics, searches and announcements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import json_type, trim_space
from feedlake.operators.ranking import rank_within, top_k_per
from feedlake.streaming.parse import PAYLOAD_SCHEMAS, Payload, _value_text, event_time


def merge_deliveries(envelopes: DataFrame) -> DataFrame:
    """One row per event: messages of a topic with equal values are deliveries of one event.

    ``partition``, ``offset`` and ``kafka_timestamp`` are those of the first
    delivery by position; ``deliveries`` counts envelope rows.
    """
    first = F.min(F.struct("partition", "offset", F.col("timestamp").alias("kafka_timestamp")))
    return (envelopes.groupBy("topic", "value").agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))
            .select("topic", "_first.*", "deliveries", "value"))


def with_event_id(events: DataFrame) -> DataFrame:
    """Adds the payload's event_id; null when the value is malformed."""
    return _value_text(events).withColumn("event_id", Payload("event_id string")["event_id"]).drop("_json")


def _topic_events(envelopes: DataFrame, topic: str) -> tuple[DataFrame, Payload]:
    """The topic's different messages, and access to their fields."""
    return (_value_text(envelopes.filter(F.col("topic") == topic).select("value").distinct()),
            Payload(PAYLOAD_SCHEMAS[topic]))


def recommendation_click_rates(envelopes: DataFrame) -> DataFrame:
    """Per day and feed position: recommendations shown, clicked, and their ratio."""
    events, p = _topic_events(envelopes, "recommendations")
    rows = events.select(F.to_date(event_time(p["timestamp"])).alias("day"), p["position"].alias("position"),
                         p["recommended"].alias("recommended"), p["clicked"].alias("clicked"))
    return (rows.filter(F.col("recommended") & F.col("day").isNotNull()).groupBy("day", "position")
            .agg(F.count(F.lit(1)).alias("shown"), F.count_if("clicked").alias("clicks"))
            .withColumn("click_rate", F.col("clicks") / F.col("shown")))


def metric_summary(envelopes: DataFrame) -> DataFrame:
    """Per day and metric, overall and per tag value: events, mean, median and 95th percentile.

    The percentiles are occurring values, read off a distributed ranking, so a
    metric with very many events is no single task's work.
    """
    events, p = _topic_events(envelopes, "analytics-metrics")
    tags = F.when(json_type(F.try_variant_get("_json", "$.tags", "variant")) == "object",
                  F.try_variant_get("_json", "$.tags", "map<string,variant>"))
    texts = F.transform(F.filter(F.map_entries(tags), lambda e: json_type(e["value"]) == "string"), lambda e: F.struct(
        e["key"].alias("tag"), F.try_variant_get(e["value"], "$", "string").alias("tag_value")))
    overall = F.array(F.struct(F.lit(None).cast("string").alias("tag"), F.lit(None).cast("string").alias("tag_value")))
    fields = F.struct(F.to_date(event_time(p["timestamp"])).alias("day"), p["metric_name"].alias("metric_name"),
                      p["metric_value"].alias("metric_value"),
                      F.concat(overall, F.coalesce(texts, F.array_except(overall, overall))).alias("tags"))
    # Exploding one struct parses each message once; a plain filter would be pushed down with a copy of the parsing.
    rows = (events.select(F.explode(F.array(fields)).alias("_e")).select("_e.*")
            .dropna(subset=["day", "metric_name", "metric_value"])
            .select("day", "metric_name", F.explode("tags").alias("_t"), "metric_value")
            .select("day", "metric_name", "_t.tag", "_t.tag_value", "metric_value"))
    keys = ["day", "metric_name", "tag", "tag_value"]
    ranked = rank_within(rows, keys, ["metric_value"])
    totals = (ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"), F.avg("metric_value").alias("mean"))
              .withColumnsRenamed({k: f"_{k}" for k in keys}))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]

    def percentile(hundredths: int) -> F.Column:
        return F.min(F.when(F.col("rank") * 100 >= F.col("events") * hundredths, F.col("metric_value")))

    return (ranked.join(totals, same).groupBy(*keys, "events", "mean")
            .agg(percentile(50).alias("p50"), percentile(95).alias("p95")))


def search_event_metrics(searches: DataFrame, top: int = 10) -> DataFrame:
    """Per day: searches, the share without a result, and the ``top`` terms; a day without terms has one row."""
    rows = (searches.filter(F.col("timestamp").isNotNull())
            .select("user_id", "query", "category", "results_count", "timestamp", "event_id", "source").distinct()
            .select(F.to_date("timestamp").alias("day"), "results_count", trim_space("query").alias("term")))
    days = rows.groupBy("day").agg(F.count(F.lit(1)).alias("searches"), F.try_divide(
        F.count_if(F.col("results_count") == 0), F.count("results_count")).alias("zero_hit_rate"))
    terms = rows.filter(F.col("term") != "").groupBy("day", "term").agg(F.count(F.lit(1)).alias("term_searches"))
    best = top_k_per(terms, "day", [F.col("term_searches").desc(), F.col("term").asc()], top)
    return days.join(best, "day", "left").select(
        "day", "searches", "zero_hit_rate", F.col("rank").cast("int"), "term", "term_searches")
