"""Quality rules: measures of each text, and how much of it its host repeats elsewhere.

A host's pages share navigation, notices and templates. Lines are hashed and
counted over the distinct documents of each host; lines above the host's limit
are taken out, and documents that are mostly such lines, or short without them,
are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.boilerplate import line_hash
from feedlake.llm.common import documents, small_side, stored, stored_table, words


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(text_words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text, the first time included."""

    def covered(windows: Column) -> Column:
        """Sort the windows' hashes, keep places with an equal neighbour, and join the words they cover."""
        places = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def equal_neighbour(sorted_places: Column) -> Column:
            def repeats(x: Column, j: Column) -> Column:
                before, after = F.get(sorted_places, j - 1)["h"], F.get(sorted_places, j + 1)["h"]
                return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

            return F.sort_array(F.transform(F.filter(sorted_places, repeats), lambda x: x["i"]))

        def length(starts: Column) -> Column:
            own = F.transform(starts, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - x, F.lit(3))))
            return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, bound(bound(places, equal_neighbour), length)).otherwise(F.lit(0).cast("long"))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 3, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda third, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), third))

    return F.when(F.size(text_words) > 3, bound(bound(text_words, windows), covered)).otherwise(F.lit(0).cast("long"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add ``_m``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of the text; all 0 for null."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Words and windows as one struct: the text is split once.
    counts = bound(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"),
        repeated_words(w).alias("r")))
    return docs.withColumn("_c", counts).withColumn("_m", F.struct(
        F.col("_c.n").alias("n_words"),
        F.col("_c.chars").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.col("_c.r").alias("n_repeat_words"))).drop("_c")


def lines_above(lines: DataFrame, least_documents: int, host_share: float) -> DataFrame:
    """For each host and text that has any, the hashes of its lines above the host's limit: host, text_id, above.

    ``lines`` has host, text_id, hash. Equal texts count as one document. The
    limit is ``host_share`` of the host's documents, or ``least_documents`` if
    that is more.
    """
    hosts = lines.groupBy("host").agg(F.count_distinct("text_id").alias("documents"))
    counts = lines.groupBy("host", "hash").agg(F.count_distinct("text_id").alias("n"))
    limit = F.greatest(F.lit(float(least_documents)), F.col("documents") * F.lit(host_share))
    above = stored(counts.filter(F.col("n") > least_documents).join(hosts, "host").filter(F.col("n") > limit).select("host", "hash"))
    return lines.join(small_side(above), ["host", "hash"], "left_semi").groupBy("host", "text_id").agg(F.collect_set("hash").alias("above"))


def judge(docs: DataFrame, least_documents: int = 10, host_share: float = 0.001, most_repeated: float = 0.5,
          least_words: int = 50) -> DataFrame:
    """Each document's measures, verdict and content: doc_id, the measures, base_failed, kept, text.

    ``docs`` needs doc_id, text and source, which names the host; null is a host
    of its own. The measures are those of the whole text, and ``text`` is returned
    without the lines above its host's limit. A text fails by itself with under
    ``least_words`` words, or with more than half of them in repeated windows. It is
    also rejected when more than ``most_repeated`` of it are lines above the limit,
    or when under ``least_words`` words remain without them.
    """
    normal = F.transform(F.split(F.coalesce(F.col("text"), F.lit("")), "\n"),
                         lambda x: F.struct(line_hash(x).alias("hash"), F.length(x).alias("chars")))
    rows = text_measures(docs.select("doc_id", "text", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("host")))
    rows = stored_table(rows.select("doc_id", "host", "text", F.xxhash64("text").alias("text_id"), "_m.*", normal.alias("lines")), "measures")
    lines = rows.select("host", "text_id", F.inline("lines")).filter(F.col("hash").isNotNull()).drop("chars")
    above = stored(lines_above(lines, least_documents, host_share))
    rows = rows.join(small_side(above, 4_000_000, F.size("above")), ["host", "text_id"], "left")

    def stays(line: Column) -> Column:
        return ~F.coalesce(F.array_contains("above", line["hash"]), F.lit(False))

    def chars(which: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("lines", which), F.lit(0).cast("long"), lambda total, line: total + line["chars"])

    found = F.col("above").isNotNull()
    content = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: stays(F.get("lines", i))), "\n")
    rows = rows.withColumn("content", F.when(found, content).otherwise(F.col("text")))
    depleted = found & ((chars(lambda x: ~stays(x)) > most_repeated * chars(lambda x: x["hash"].isNotNull()))
                        | (F.size(words(F.col("content"))) < least_words))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                       (~failed & ~depleted).alias("kept"), F.col("content").alias("text"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures, verdict and remaining text of all documents, the source being the host."""
    return judge(documents(spark, base_dir, "doc_id", "text", "source"))
