"""Mixing sources to target weights.

Each source gets a target number of words. Complete epochs of the source come
first; the fraction that is left is drawn without replacement by
Efraimidis-Spirakis sampling: every document gets an exponential key, scaled by
its quality, and the smallest keys enter until the target is reached.

No source is ever sorted whole. Words are summed per source and key range
first; only the one range in which a source's target falls is put in order,
and a document is then taken by comparing its own key with that cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.common import documents, set_apart, small_side, stored, words

# Key ranges per factor e of the key. Whatever the qualities are, a range holds under 0.3 % of a source.
RANGES_PER_E = 128


def symbol_quality(text: Column) -> Column:
    """Quality from 0.05 to 1: the square of the share of characters that are no markup symbols."""
    kept = F.try_divide(F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")), F.length(text))
    return F.greatest(F.lit(0.05), F.coalesce(kept * kept, F.lit(0.05)))


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code-point order and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights)) + 1))


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: ``share`` of all words, dealt by weight, at most ``max_epochs`` of the source.

    What a source can't use goes to the others by weight until none is above its
    limit. Sorted by limit per weight, the sources that stop at their limit come
    first, and the words per weight that running sums leave for the rest are
    highest where the last of those has been counted.
    ``sources`` has a row for each source: source, source_size, weight.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_first())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share))
             - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    return levels.withColumn("target", F.least(limit, F.col("_level") * F.col("weight"))).drop("_level")


def draw(docs: DataFrame, size: Callable[[Column], Column], quality: Callable[[Column], Column], weights: list[float], share: float = 1.5,
         max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """``docs`` with a struct ``_mix``: size, source_size, target, copies.

    ``docs`` needs doc_id, text and source; other columns pass through. ``size``
    and ``quality`` (above 0) are read from the text. A source's
    taken words (copies x size) differ from its target by half of one document at
    most. Rows without words, and tables without any, take nothing from a target;
    rows without words have the copies that their key gives. A null source is a
    source of its own. Rows that agree in id and text are taken together. The
    draw depends on ids, texts and ``seed`` alone, so reruns agree.
    """
    docs, restored = set_apart(docs)
    unit = (F.pmod(F.xxhash64("in_doc_id", "in_text", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    text = F.col("in_text")
    ranged = docs.withColumns({"source": F.col("in_source"), "_size": size(text).cast("long"),
                               "_key": F.ln(-F.ln(unit) / quality(text))})
    ranged = ranged.withColumn("_range", F.floor(F.col("_key") * RANGES_PER_E))
    narrow = stored(ranged.select("source", "_size", "_key", "_range"))

    sums = narrow.groupBy("source", "_range").agg(F.sum("_size").alias("_words"))
    sources = sums.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(cycled_weights(sources, weights), share, max_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = stored(targets.withColumn("_epochs", epochs.cast("int")).withColumn(
        "_left", F.col("target") - F.col("_epochs") * F.col("source_size")).withColumnRenamed("source", "_source"))

    same = F.col("source").eqNullSafe(F.col("_source"))
    running = Window.partitionBy("_source").orderBy("_range")
    reached = (sums.join(small_side(targets), same)
               .withColumn("_before", F.sum("_words").over(running) - F.col("_words"))
               .filter((F.col("_before") < F.col("_left")) & (F.col("_left") <= F.col("_before") + F.col("_words"))))
    reached = stored(reached.select("_source", F.col("_range").alias("_last"), "_before", "_left"))
    inside = narrow.join(small_side(reached), same & (F.col("_range") == F.col("_last")))
    up_to = F.sum("_size").over(Window.partitionBy("_source").orderBy("_key"))
    fits = F.col("_before") + up_to - F.col("_size") / 2 <= F.col("_left")
    cuts = inside.withColumn("_fits", fits).groupBy("_source", "_last").agg(
        F.max(F.when(F.col("_fits"), F.col("_key"))).alias("_cut"))
    plan = targets.alias("t").join(cuts.alias("c"), F.col("t._source").eqNullSafe(F.col("c._source")), "left").select(
        "t._source", "source_size", "target", "_epochs", "_last", "_cut")

    drawn = (F.col("_range") < F.col("_last")) | ((F.col("_range") == F.col("_last")) & (F.col("_key") <= F.col("_cut")))
    copies = F.col("_epochs") + F.coalesce(drawn, F.lit(False)).cast("int")
    mixed = ranged.join(small_side(stored(plan)), same, "left")
    return mixed.select(*restored, F.struct(
        F.col("_size").alias("size"), "source_size", "target", copies.alias("copies")).alias("_mix"))


def mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 epochs takes, sources weighing 5, 2, 1 in turn."""
    docs = documents(spark, base_dir, "doc_id", "text", "source")
    mixed = draw(docs, lambda text: F.size(words(text)), symbol_quality, [5.0, 2.0, 1.0])
    return mixed.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target",
                        (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"), "_mix.copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the same mix, each as often as it is taken; columns as given."""
    mixed = draw(docs, lambda text: F.size(words(text)), symbol_quality, [5.0, 2.0, 1.0])
    repeated = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_mix.copies"))))
    return repeated.select(*docs.columns)
