"""Quality scores from boosted trees over statistics of each text.

The statistics are shares, such as those of symbols, capitals and repeated words, so
they don't depend on the language. Their values are sorted into bins, and each tree
splits where the histograms of the gradients promise most. All trees have the same
depth and lie in flat arrays, so that a batch of texts walks down all of them at once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, in_fold
from feedlake.llm.text import SPACE, shingle_hashes, text_bytes, text_slices, word_hashes

# Labelled documents that are learned from at most, those whose ids have the smallest hashes.
SAMPLE = 20_000
TREES, DEPTH, BINS, RATE = 60, 3, 64, 0.2

LINE_BREAK = np.arange(256) == 10
# Shares of bytes that are counted, each kind as a table over byte values.
KINDS = [np.isin(np.arange(256), np.frombuffer(kind, np.uint8)) for kind in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?!'\"()-", b"#*$%&|<>{}[]\\/@^_~=+`")] + [SPACE, np.arange(256) > 127]


def repeated(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """By row, how many hashes have an equal one before them, and how many have an equal one anywhere."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    equal = np.append(keys[1:] == keys[:-1], False)[:len(keys)]
    later = np.roll(equal, 1)
    rows = (keys >> np.uint64(40)).astype(np.int64)
    return np.bincount(rows[later], minlength=size), np.bincount(rows[equal | later], minlength=size)


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text; null is like an empty text."""
    data, offsets = text_bytes(texts)
    size, length = len(texts), np.maximum(np.diff(offsets), 1)
    columns = [np.diff(np.append(0, np.cumsum(kind[data]))[offsets]) / length for kind in KINDS]
    lines, line_bounds = word_hashes(texts, breaks=LINE_BREAK)
    words, bounds = word_hashes(texts)
    n, n_lines = np.diff(bounds), np.diff(line_bounds)
    row = np.repeat(np.arange(size), n)
    triples = shingle_hashes(words, 3)
    inside = row[:len(triples)] == row[2:] if len(triples) else np.zeros(0, bool)
    next_to = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    columns += [
        np.log1p(n), length / np.maximum(n, 1), n_lines / np.maximum(n, 1),
        repeated(lines, np.repeat(np.arange(size), n_lines), size)[0] / np.maximum(n_lines, 1),
        repeated(words, row, size)[0] / np.maximum(n, 1),
        repeated(triples[inside], row[:len(triples)][inside], size)[1] / np.maximum(n, 1),
        np.bincount(row[1:][next_to], minlength=size) / np.maximum(n, 1)]
    return np.stack(columns, 1)


@dataclass
class Trees:
    """Splits by tree and node, level by level from the root; leaf values by tree; the value without any tree.

    A row goes right where its feature is above the split's limit.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        trees, at = np.arange(len(self.leaves)), np.zeros((len(rows), len(self.leaves)), int)
        for level in range(self.leaves.shape[1].bit_length() - 1):
            node = at + (1 << level) - 1
            values = np.take_along_axis(rows, self.features[trees, node], 1)
            at = 2 * at + (values > self.limits[trees, node])
        return 1 / (1 + np.exp(-self.start - self.leaves[trees, at].sum(1)))


def best_splits(bins: np.ndarray, node: np.ndarray, nodes: int, gradients: np.ndarray, curvatures: np.ndarray,
                smooth: float = 1.0, least: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the feature and the last bin on the left that lower the loss most; the last bin of all if none does.

    Both sides need a curvature of ``least``, which keeps single odd rows from having a leaf.
    """
    gains = np.zeros((nodes, bins.shape[1], BINS))
    for f in range(bins.shape[1]):
        sums = [np.bincount(node * BINS + bins[:, f], x, nodes * BINS).reshape(nodes, BINS) for x in (gradients, curvatures)]
        (g, h), (g_all, h_all) = (s.cumsum(1) for s in sums), (s.sum(1, keepdims=True) for s in sums)
        gain = g ** 2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth) - g_all ** 2 / (h_all + smooth)
        gains[:, f] = np.where((h >= least) & (h_all - h >= least), gain, 0)
    best = gains.reshape(nodes, -1).argmax(1)
    some = gains.reshape(nodes, -1).max(1) > 1e-9
    return np.where(some, best // BINS, 0), np.where(some, best % BINS, BINS - 1)


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for labels 0 and 1; without rows, everything has the probability 0.5."""
    ones = labels.sum()
    trees = Trees(np.zeros((TREES, (1 << DEPTH) - 1), int), np.full((TREES, (1 << DEPTH) - 1), np.inf),
                  np.zeros((TREES, 1 << DEPTH)), float(np.log((ones + 0.5) / (len(labels) - ones + 0.5))))
    if not len(rows):
        return trees
    # The last bin has no upper limit.
    limits = np.append(np.quantile(rows, np.arange(1, BINS) / BINS, axis=0, method="lower"), np.full((1, rows.shape[1]), np.inf), 0)
    bins = np.stack([np.searchsorted(limits[:, f], rows[:, f]) for f in range(rows.shape[1])], 1)
    value = np.full(len(rows), trees.start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-value))
        gradients, curvatures, node = p - labels, p * (1 - p), np.zeros(len(rows), int)
        for level in range(DEPTH):
            feature, last = best_splits(bins, node, 1 << level, gradients, curvatures)
            here = slice((1 << level) - 1, (2 << level) - 1)
            trees.features[tree, here], trees.limits[tree, here] = feature, limits[last, feature]
            node = 2 * node + (bins[np.arange(len(rows)), feature[node]] > last[node])
        g, h = (np.bincount(node, x, 1 << DEPTH) for x in (gradients, curvatures))
        trees.leaves[tree] = -RATE * g / (h + 1)
        value += trees.leaves[tree, node]
    return trees


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Trees:
    """Trees from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    At most ``most`` labels take part. Only they are joined with the texts, and only
    the texts' statistics come to the driver.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in text_slices(b)):
            values = pa.array(list(statistics(batch["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["place"], batch["label"], values], ["place", "label", "values"])

    place = F.xxhash64("doc_id").alias("place")
    chosen = labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label", place).distinct().orderBy("place", "label").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "label", "text")
    sample = texts.mapInArrow(measure, "place long, label int, values array<double>").orderBy("place", "label", "values").limit(most).toArrow()
    return fit(np.array(sample["values"].to_pylist()), sample["label"].to_numpy())


def quality_of(spark: SparkSession, trees: Trees) -> Callable[[Column], Column]:
    """A function from a text column to the probability that the text is good. Null counts as empty."""
    shared = spark.sparkContext.broadcast(trees)

    def scores(texts: pa.Array) -> pa.Array:
        parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        return pa.array(np.concatenate([*(shared.value.probabilities(statistics(p["text"])) for p in parts), np.zeros(0)]))

    return F.arrow_udf(scores, "double")


def quality_score_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality by trees that learn from the labels of four fifths of them, and whether it is good enough.

    Most labelled documents are good, so a text is only rejected when it is
    clearly more likely to be bad.
    """
    docs = documents(spark, base_dir, "doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(os.path.join(base_dir, "labels.parquet")).select("doc_id", F.col("quality").cast("int").alias("label"))
    quality = quality_of(spark, train(docs, labels.filter(~held_out & F.col("doc_id").isNotNull())))
    scored = docs.withColumn("score", quality(F.col("text")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
