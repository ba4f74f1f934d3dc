"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Runs of one to three characters are hashed into buckets. How many documents have
each bucket is counted over the whole corpus. A multinomial logistic regression is
trained by follow-the-regularised-leader with an elastic-net penalty, which keeps
weights at zero that don't earn their place; then a temperature makes its
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, in_fold
from feedlake.llm.text import text_bytes, text_slices

BUCKETS, GRAM_SIZES = 4096, (1, 2, 3)
# Labelled documents that weights are learned from, shared equally among the languages.
SAMPLE = 4000


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each bucket's character n-grams occur."""
    data, offsets = text_bytes(texts)
    characters = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], ((data & 0xC0) != 0x80).cumsum()])[offsets]
    grams, total = [], np.zeros(len(characters), np.uint32)
    for n in GRAM_SIZES:
        size = max(0, len(characters) - n + 1)
        total = (total[:size] * np.uint32(0x01000193)) ^ (characters[n - 1:n - 1 + size] * np.uint32(0x9E3779B1))
        grams.append(((total * np.uint32(0x85EBCA6B)) >> np.uint32(20)).astype(np.int64))
    for a, b in zip(begins[:-1], begins[1:]):
        counts = np.zeros(BUCKETS, np.int64)
        for n, own in zip(GRAM_SIZES, grams):
            if b - a >= n:
                counts += np.bincount(own[a:b - n + 1], minlength=BUCKETS)
        yield counts


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and how many have each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have, n = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in (part for b in batches for part in text_slices(b)):
            for counts in gram_counts(batch["text"]):
                have[:-1] += counts > 0
                have[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(have)], ["bucket", "texts"])

    rows = docs.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).collect()
    out = np.zeros(BUCKETS + 1)
    for bucket, texts in rows:
        out[bucket] = texts
    return int(out[-1]), out[:-1]


@dataclass
class Classifier:
    """Inverse document frequencies, weights by bucket and language with the bias last, temperature, languages."""

    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    languages: list[str]

    def features(self, counts: np.ndarray) -> np.ndarray:
        return features(counts, self.idf)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return softmax((rows @ self.weights) / self.temperature)


def features(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF of length 1, with a constant at the end."""
    x = np.log1p(counts) * idf
    return np.append(x / max(1e-12, np.sqrt(x @ x)), 1.0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(rows: np.ndarray, labels: np.ndarray, classes: int, epochs: int = 4, rate: float = 2.0,
                      l1: float = 0.05, l2: float = 0.01) -> np.ndarray:
    """Weights by follow-the-regularised-leader, one row at a time, with L1 and L2 penalties."""
    z, n = np.zeros((rows.shape[1], classes)), np.zeros((rows.shape[1], classes))
    random = np.random.default_rng(6)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at = np.flatnonzero(rows[i])
            w = weights(z[at], n[at])
            error = softmax(rows[i, at] @ w)
            error[labels[i]] -= 1
            gradient = rows[i, at][:, None] * error
            squares = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / rate * w
            n[at] = squares
    return weights(z, n)


def labelled_sample(known: DataFrame, most: int = SAMPLE) -> DataFrame:
    """About ``most`` different texts of ``known`` (text, lang), every language with an equal share, as (lang, text, place).

    A text's hash decides whether it falls into its language's share, so rows are
    chosen where they lie, however common the language. A language with fewer
    rows than its share gives all. ``place`` runs from 0 to 1 within the share.
    """
    # A sample of ``most`` rows can't show more languages than that: the commonest count.
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most).collect()
    share = most // max(1, len(sizes))
    scales = known.sparkSession.createDataFrame([(r["lang"], max(1.0, r["count"] / share)) for r in sizes], "lang string, scale double")
    place = (F.xxhash64("text") / F.lit(2.0 ** 64) + 0.5) * F.col("scale")
    return known.join(F.broadcast(scales), "lang").select("lang", "text", place.alias("place")).filter("place <= 1").distinct()


def train(docs: DataFrame) -> Classifier | None:
    """A classifier from the text and lang of ``docs``; none if no row has both.

    Document frequencies cover all rows. Weights are learned from at most ``SAMPLE``
    rows (see ``labelled_sample``).
    """
    known = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in text_slices(b)):
            counts = [np.minimum(c, 65535).astype(np.uint16).tobytes() for c in gram_counts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["place"], pa.array(counts, pa.binary())], ["lang", "place", "counts"])

    sample = labelled_sample(known).mapInArrow(count, "lang string, place double, counts binary").orderBy(
        "place", "lang", "counts").limit(SAMPLE).toArrow()
    if not len(sample):
        return None
    total, have = document_frequencies(known)
    idf = np.log((1 + total) / (1 + have)) + 0.1
    names = sorted(set(sample["lang"].to_pylist()))
    labels = np.array([names.index(x) for x in sample["lang"].to_pylist()])
    rows = np.stack([features(np.frombuffer(c, np.uint16), idf) for c in sample["counts"].to_pylist()])
    # Every fifth row stays out and sets the temperature.
    out = np.arange(len(rows)) % 5 == 4
    weights = follow_the_leader(rows[~out], labels[~out], len(names))
    scores, own = rows[out] @ weights, labels[out]
    loss = lambda t: -np.log(np.maximum(softmax(scores / t)[np.arange(len(own)), own], 1e-12)).mean()
    temperature = min(np.geomspace(0.05, 5, 60), key=loss) if len(own) else 1.0
    return Classifier(idf, weights, float(temperature), names)


def identify(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """``docs`` with ``guess``: lang_pred and its probability, from the text alone.

    A text that is null or has no letter is ``und`` with probability 0, and so is
    every text without a classifier.
    """
    nothing = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if classifier is None:
        return docs.withColumn("guess", nothing)

    def guesses(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            for counts in gram_counts(part["text"]):
                p = classifier.probabilities(classifier.features(counts))
                names.append(classifier.languages[int(p.argmax())])
                scores.append(float(p.max()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    guess = F.arrow_udf(guesses, "lang_pred string, score double")("text")
    return docs.withColumn("guess", F.when(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), guess).otherwise(nothing))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language by a classifier that learns from four fifths of them."""
    docs = documents(spark, base_dir, "doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    classifier = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text"), classifier).select("doc_id", held_out.alias("held_out"), "guess.*")
