"""Spelling variants: words that one typing error turns into each other, and the form each is grouped under.

A word's letters, counted, are a binary vector (first a, second a, first b, ...).
One inserted, deleted or replaced letter changes at most two of its places. The
letters are dealt into parts, so at most two parts differ, and one if the lengths
differ: leaving out every choice of so many parts gives signatures of which near
words share one. An equi-join on the signatures finds all candidates.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, stored, stored_table

# All characters but A-Z, a-z and those from À to ÿ. Java finds these ranges much faster than the negated letters.
NO_LETTERS = r"[\x00-@\[-`{-¿Ā-\x{10FFFF}]+"
PARTS = 4


def letter_runs(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """The long enough runs of letters in ``docs`` (doc_id, text), with A-Z in lower case: doc_id, word.

    Every occurrence is a row. A null text has none.
    """
    runs = docs.select("doc_id", F.explode(F.split("text", NO_LETTERS)).alias("word"))
    # Most runs are in lower case already, which is quicker to see than to bring about.
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lower = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(lower)
    return runs.filter(F.length("word") >= least_letters).select("doc_id", lower.alias("word"))


def vocabulary(runs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The words of ``runs`` that are long and frequent enough, each with its number of occurrences: word, n."""
    long_enough = runs.filter(F.length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def dealt_letters(words: DataFrame, parts: int) -> list[str]:
    """The letters in ``parts`` strings, dealt by frequency so that no part has all the common ones.

    The driver sees one row for each letter of the alphabet.
    """
    counts = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    letters = [r["letter"] for r in counts.orderBy(F.desc("count"), "letter").collect()]
    return ["".join(letters[i::parts]) for i in range(parts)]


def signatures(parts: int) -> tuple[Column, Column]:
    """Keys of ``word`` as the shorter and as the longer word of a pair; near words have a common one.

    ``own`` holds the word's letters by part. A key holds the length of the shorter
    word, the letters of all parts but those left out, and the half of the word,
    first or last, that the error leaves as it is. The half divides the groups of
    words that have the same letters.
    """

    def keys(left_out: int, shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        halves = [F.left(F.col("word"), half), F.right(F.col("word"), half)]
        return [F.xxhash64(F.lit(f"{out} {side}"), shorter, text, *(F.get("own", F.lit(i)) for i in range(parts) if i not in out))
                for out in combinations(range(parts), left_out) for side, text in enumerate(halves)]

    length = F.length("word")
    same = keys(2, length)
    return F.array(*same, *keys(1, length)), F.array(*same, *keys(1, length - 1))


def with_parts(words: DataFrame, parts: int) -> DataFrame:
    """``words`` with ``own``, each word's sorted letters by part."""
    letters = dealt_letters(words, parts)
    in_order = F.array_join(F.array_sort(F.split("word", "")), "")
    others = ["".join(x for j, x in enumerate(letters) if j != i) for i in range(parts)]
    return words.withColumn("own", F.transform(F.array(in_order), lambda w: F.array(*(F.translate(w, x, "") for x in others)))[0])


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """Each word of ``words`` (word, n) that has any, with its near words: word, near (an array of n, word).

    Near words differ by exactly one inserted, deleted or replaced letter, so a
    word has at most a few thousand, whatever the size of the vocabulary.
    """
    words, (shorter, longer) = stored_table(with_parts(words, parts), "letters"), signatures(parts)
    a = words.select(F.explode(shorter).alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = words.select(F.explode(longer).alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    pairs = a.join(b, "key").filter(once & (F.levenshtein("a", "b", 1) == 1))
    ways = F.array(F.struct(F.col("a").alias("word"), F.struct(F.col("b_n").alias("n"), F.col("b").alias("word")).alias("other")),
                   F.struct(F.col("b").alias("word"), F.struct(F.col("a_n").alias("n"), F.col("a").alias("word")).alias("other")))
    return pairs.select(F.inline(ways)).groupBy("word").agg(F.collect_set("other").alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last: word, root. ``forms`` has word, form, and no circles.

    Every step doubles the distance, so a chain of n words takes log2(n) joins.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = further.drop("moved")
        if further.filter("moved").isEmpty():
            return links


def variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Group the words of a vocabulary (word, n; each word once) by spelling: word, form, root, n, n_near, form_n.

    A word's form is its most frequent near word, the smallest in code-point order
    of several, if that occurs at least ``times`` (2 or more) as often; else null.
    Its root is the last form on the way from form to form, or the word itself.
    """
    words = stored_table(words.select("word", "n"), "vocabulary")
    # Most frequent first, then by code point.
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("less"), x["word"].alias("word"))))
    near = near_words(words).select("word", F.size("near").cast("long").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    follows = -F.col("best.less") >= times * F.col("n")
    found = stored_table(found.select("word", "n", "n_near", F.when(follows, F.col("best.word")).alias("form"),
                                      F.when(follows, -F.col("best.less")).alias("form_n")), "forms")
    ends = roots(found.filter("form IS NOT NULL"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return variants(vocabulary(letter_runs(documents(spark, base_dir, "doc_id", "text"))))
