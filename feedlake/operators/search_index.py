"""A stored search index over the published articles, which follows edits without being built anew.

The index is a folder of three tables: ``articles`` with the searchable texts,
``postings`` with the pieces of one to three characters that occur in each, and
``pieces`` with the number of articles per piece.  Every update appends a part to
each, ``articles`` last.  An article counts as its latest part has it, so earlier
postings of it no longer match, and neither do those of an update that was stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import like_term_pattern
from feedlake.operators.catalog import match_condition, search_keys, trigrams

FIELDS = ("title", "excerpt", "author")
ARTICLES = "content_id bigint, category string, is_published boolean, title string, excerpt string, author string, part string"
POSTINGS = "piece string, content_id bigint, part string"
PIECES = "piece string, n bigint, part string"


def text_pieces(text: Column) -> Column:
    """The distinct pieces of up to three characters of a text; the empty piece is in every text, and null has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.when(text.isNotNull(), F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(
        F.lit(""), *(F.substring(text, i, n) for n in (1, 2, 3)))))))


def term_pieces(term: Column) -> Column:
    """Pieces that every text matching a search term has: those of its literal runs between wildcards, else the empty one."""
    runs = F.transform(F.regexp_extract_all(term, F.lit(r"((?:[^%_\\]|\\[\s\S])+)")), lambda r: F.regexp_replace(r, r"\\([\s\S])", "$1"))
    pieces = F.flatten(F.transform(runs, lambda r: F.when(F.length(r) < 3, F.array(r)).otherwise(trigrams(r))))
    return F.when(F.size(pieces) > 0, F.array_distinct(pieces)).otherwise(F.array(F.lit("")))


def add_to_index(contents: DataFrame, path: str, removed: DataFrame | None = None) -> None:
    """Put articles into the index at ``path``: all of them at first, later those that are new or changed.

    ``removed`` holds the ids (content_id) of deleted articles.  Drafts are noted as such, and not found.
    """
    spark, before = contents.sparkSession, None
    if removed is not None:
        before = spark.read.schema(ARTICLES).parquet(f"{path}/articles").agg(F.max("part")).first()[0]
    # Parts are named so that a later one sorts last, and no two attempts share a name.
    part = f"{int(before.split('-')[0]) + 1 if before else 0:09d}-{os.urandom(4).hex()}"
    articles = contents.select("content_id", "category", F.coalesce("is_published", F.lit(False)).alias("is_published"), *FIELDS)
    pieces = F.array_distinct(F.flatten(F.array_compact(F.array(*(text_pieces(F.col(f)) for f in FIELDS)))))
    postings = articles.filter("is_published").select(F.explode(pieces).alias("piece"), "content_id")
    postings.repartitionByRange("piece", "content_id").sortWithinPartitions("piece", "content_id").write.parquet(f"{path}/postings/part={part}")
    written = spark.read.parquet(f"{path}/postings/part={part}")
    written.groupBy("piece").agg(F.count("*").alias("n")).write.parquet(f"{path}/pieces/part={part}")
    if removed is not None:
        gone = removed.select("content_id", F.lit(False).alias("is_published"))
        articles = articles.unionByName(gone, allowMissingColumns=True)
    articles.write.parquet(f"{path}/articles/part={part}")


def search_with_index(spark: SparkSession, path: str, searches: DataFrame) -> DataFrame:
    """Every search with whether it is accepted and how many articles match: search_id, accepted, total_hits.

    A term reads only the postings of its rarest piece, and the articles found are
    then compared with the whole term.  Terms of wildcards alone read the empty piece.
    """
    asked = search_keys(searches)
    keys = asked.filter("accepted").select(F.col("term").alias("k_term"), F.col("category").alias("k_category")).distinct()
    sizes = spark.read.schema(PIECES).parquet(f"{path}/pieces").groupBy("piece").agg(F.sum("n").alias("n"))
    options = keys.withColumn("piece", F.explode(term_pieces(F.col("k_term")))).join(sizes, "piece", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "piece"))["piece"]
    chosen = options.groupBy("k_term", "k_category").agg(rarest.alias("piece")).withColumn("k_pattern", like_term_pattern("k_term"))
    latest = Window.partitionBy("content_id").orderBy(F.desc("part"))
    articles = (spark.read.schema(ARTICLES).parquet(f"{path}/articles").withColumn("_age", F.rank().over(latest))
                .filter((F.col("_age") == 1) & F.col("is_published")).drop("_age", "is_published"))
    postings = spark.read.schema(POSTINGS).parquet(f"{path}/postings")
    found = chosen.join(postings, "piece").join(articles, ["part", "content_id"]).filter(match_condition(list(FIELDS)))
    hits = found.groupBy("k_term", "k_category").agg(F.count("*").alias("hits"))
    answered = asked.join(hits, (F.col("term") == F.col("k_term")) & F.col("category").eqNullSafe(F.col("k_category")), "left")
    return answered.select("search_id", "accepted", F.when(F.col("accepted"), F.coalesce("hits", F.lit(0))).alias("total_hits"))
