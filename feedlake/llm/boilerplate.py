"""Removal of lines that many sites share: notices, menus, licence texts, syndicated passages.

How many distinct sites a line appears on is estimated by HyperLogLog sketches,
merged by aggregation, so that a line on every site costs a sketch per task and
not a row per site. Lines whose estimate lies near the threshold are counted
exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, row_id, set_apart, small_side, stored, stored_table

# 2^10 registers estimate within 3.3 %; four times that on either side is counted exactly.
SKETCH_BITS, MARGIN = 10, 0.13


def line_hash(line: Column) -> Column:
    """A hash of the line in lower case with runs of white space as one space; null for a blank line."""
    plain = F.trim(F.lower(F.regexp_replace(line, r"\s+", " ")))
    return F.when(plain != "", F.xxhash64(plain))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The hashes of ``lines`` (hash, site) that appear on ``min_sites`` or more distinct sites."""
    spread = lines.groupBy("hash").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
    spread = spread.select("hash", F.hll_sketch_estimate("sketch").alias("sites"))
    spread = stored(spread.filter(F.col("sites") >= min_sites * (1 - MARGIN) - 0.5))
    near = F.col("sites") <= min_sites * (1 + MARGIN) + 0.5
    counted = lines.join(small_side(spread.filter(near)), "hash", "left_semi").distinct()
    exact = counted.groupBy("hash").agg(F.count(F.lit(1)).alias("sites")).filter(F.col("sites") >= min_sites)
    return spread.filter(~near).select("hash").union(exact.select("hash"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """``docs`` without widespread lines, and ``_removed``, the number of lines taken out of each.

    ``docs`` needs doc_id, text and source, which names the site; other columns
    pass through. A text without a line of its own is the copy of a document and
    not a page with boilerplate: it stays whole, for removal of near duplicates to
    judge. So no text becomes empty.
    Blank lines stay. Null texts stay null. A null source is a site of its own.
    """
    names = docs.columns
    docs, restored = set_apart(docs)
    text = F.col("in_text")
    split, row = F.split(text, "\n"), row_id(F.col("in_doc_id"), text)
    site = F.coalesce(F.concat(F.lit("="), F.col("in_source")), F.lit(""))
    lines = docs.select(row.alias("row"), site.alias("site"), F.explode(F.transform(split, line_hash)).alias("hash"))
    lines = stored_table(lines.filter(F.col("hash").isNotNull()), "lines")
    wide = stored(widespread_lines(lines.select("hash", "site"), min_sites))
    hits = stored(lines.join(small_side(wide), "hash", "left_semi").groupBy("row").agg(F.collect_set("hash").alias("hits")))
    marked = docs.withColumn("row", row).join(small_side(hits, 4_000_000, F.size("hits")), "row", "left")
    kept = F.filter(split, lambda line: ~F.coalesce(F.array_contains(F.col("hits"), line_hash(line)), F.lit(False)))
    marked = marked.withColumn("kept", F.when(F.col("hits").isNotNull(), kept))
    rest = F.array_join("kept", "\n")
    cleaned = F.col("hits").isNotNull() & rest.rlike(r"\S")
    restored[names.index("text")] = F.when(cleaned, rest).otherwise(text).alias("text")
    return marked.select(*restored, F.when(cleaned, F.size(split) - F.size("kept")).otherwise(0).alias("_removed"))


def line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the lines that five or more sources share."""
    cleaned = remove_boilerplate(documents(spark, base_dir, "doc_id", "text", "source"))
    return cleaned.select("doc_id", F.col("_removed").alias("removed_lines"), "text")


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The documents without those lines; columns as given, with n_chars, if there is one, counted again."""
    cleaned = remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.drop("_removed")
