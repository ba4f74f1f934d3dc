"""Toxicity scores from a small convolutional network over hashed word embeddings.

Filters of one, two and three words slide over the text, and the strongest answer
of each filter anywhere in the text counts. All labelled documents teach the
network: each task descends over its own texts, and after each round the tasks'
weights are averaged. A threshold for each language is part of the score, so that
0.5 means the same everywhere; the language is guessed from the text, by the words
that are common in it.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, in_fold, small_side, stored, stored_table
from feedlake.llm.text import text_slices, word_hashes

WORD_BUCKETS, LANGUAGE_BUCKETS = 1 << 18, 1 << 13
EMBEDDING, FILTERS, WIDTHS = 4, 4, (1, 2, 3)
# How often the tasks' weights are averaged, how often a task goes over its texts in between, and texts that are worth a task.
ROUNDS, EPOCHS, TASK_TEXTS = 4, 3, 4000
# Steps in which logits are counted for the thresholds.
LOGIT_STEP = 0.001


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = word_hashes(texts)
    return (hashes >> np.uint64(46)).astype(np.int64), bounds


def bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts' word buckets in place of the texts."""
    for batch in (part for b in batches for part in text_slices(b)):
        words, bounds = word_buckets(batch["text"])
        texts = [words[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), batch["label"], batch["lang"], batch["half"]],
                                         ["words", "label", "lang", "half"])


def texts_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(words, np.int32) for words in batch["words"].to_pylist()]


@dataclass
class Network:
    """Embeddings, filters by width and offset, filter biases, output weights; languages and their thresholds."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    languages: np.ndarray | None = None
    thresholds: np.ndarray | None = None

    def tables(self) -> list[list[np.ndarray]]:
        """What each word adds to each filter at each offset."""
        return [[(self.embeddings @ w).astype(np.float32) for w in offsets] for offsets in self.filters]

    def pooled(self, words: np.ndarray, bounds: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Each filter's strongest answer in each text; 0, the least possible, where none answers."""
        out = np.zeros((len(bounds) - 1, FILTERS * len(WIDTHS)), np.float32)
        lengths = np.diff(bounds)
        for i, (width, offsets) in enumerate(zip(WIDTHS, tables)):
            texts = np.flatnonzero(lengths >= width)
            if len(texts):
                size = len(words) - width + 1
                answers = sum(table[words[k:k + size]] for k, table in enumerate(offsets))
                # Up to the text's last window, then from there to the next text, which is left out.
                edges = np.stack([bounds[texts], bounds[texts + 1] - width + 1], 1).ravel()
                edges = edges[:-1] if edges[-1] >= size else edges
                best = np.maximum.reduceat(answers, edges)[::2]
                out[texts, i * FILTERS:(i + 1) * FILTERS] = np.maximum(best + self.biases[i], 0)
        return out

    def logits(self, words: np.ndarray, bounds: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        return self.pooled(words, bounds, tables) @ self.output[:-1] + self.output[-1]

    def language(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The place of each text's most likely language."""
        if self.languages is None or len(self.languages) < 2:
            return np.zeros(len(bounds) - 1, int)
        total = np.zeros((len(words) + 1, len(self.languages)))
        np.cumsum(self.languages.T[words & (LANGUAGE_BUCKETS - 1)], axis=0, out=total[1:])
        return (total[bounds[1:]] - total[bounds[:-1]]).argmax(1)


def count_words(batches: Iterator[pa.RecordBatch], half: int | None) -> Iterator[pa.RecordBatch]:
    """Texts of each label that hold a word, from one half or all; and how often each language has it, at most 50 times a text."""
    counts, profiles = np.zeros((2, WORD_BUCKETS), np.int64), defaultdict(lambda: np.zeros(LANGUAGE_BUCKETS, np.int64))
    for batch in batches:
        for words, label, lang, own in zip(texts_of(batch), *(batch[c].to_pylist() for c in ("label", "lang", "half"))):
            if half is None or own == half:
                counts[label, np.unique(words)] += 1
            if lang is not None:
                profiles[lang] += np.minimum(np.bincount(words & (LANGUAGE_BUCKETS - 1), minlength=LANGUAGE_BUCKETS), 50)
    for label, lang, found in [(0, None, counts[0]), (1, None, counts[1]), *((None, lang, n) for lang, n in profiles.items())]:
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.int32()), pa.array([lang] * len(at), pa.string()),
                                          pa.array(at, pa.int32()), pa.array(found[at])], ["label", "lang", "word", "n"])


def first_embeddings(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Start each word's first dimension from how much likelier it is in texts of label 1; the others at random.

    ``counts`` has the texts that hold each word, and ``n`` all texts, by label.
    """
    n = n[:, None]
    smoothed = (counts + 2 * n / n.sum()) / n
    embeddings = np.random.default_rng(1).standard_normal((WORD_BUCKETS, EMBEDDING)) * 0.01
    embeddings[:, 0] = np.log(smoothed[1] / smoothed[0])
    return embeddings


def unpacked(weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Filters by width and offset, their biases and the output weights: views of one array."""
    sizes = [width * EMBEDDING * FILTERS for width in WIDTHS]
    *filters, biases, output = np.split(weights, np.cumsum([*sizes, len(WIDTHS) * FILTERS]))
    return ([f.reshape(width, EMBEDDING, FILTERS) for f, width in zip(filters, WIDTHS)],
            biases.reshape(len(WIDTHS), FILTERS), output)


def first_weights() -> np.ndarray:
    random = np.random.default_rng(2)
    weights = random.standard_normal(sum(WIDTHS) * EMBEDDING * FILTERS + 2 * len(WIDTHS) * FILTERS + 1) * 0.1
    filters, biases, output = unpacked(weights)
    for offsets in filters:
        offsets[:, 0] = np.abs(offsets[:, 0]) + 1 / len(offsets)
    biases[:], output[:-1], output[-1] = -0.5, 0.1, -1.0
    return weights


def descend(texts: list[np.ndarray], labels: np.ndarray, embeddings: np.ndarray, start: np.ndarray, importance: np.ndarray,
            seed: int) -> np.ndarray:
    """Go over the texts EPOCHS times from the weights and sums of squared gradients in ``start``; both as they are then."""
    random, state = np.random.default_rng(seed), start.copy()
    (filters, biases, output), squares = unpacked(state[0]), unpacked(state[1])

    def step(array: np.ndarray, total: np.ndarray, gradient: np.ndarray) -> None:
        total += gradient ** 2
        array -= 0.05 * gradient / np.sqrt(total)

    for i in (i for _ in range(EPOCHS) for i in random.permutation(len(texts))):
        words = texts[i]
        chosen, pooled = [], np.zeros(FILTERS * len(WIDTHS))
        for k, width in enumerate(WIDTHS):
            size = len(words) - width + 1
            if size < 1:
                chosen.append(None)
                continue
            answers = sum(embeddings[words[o:o + size]] @ w for o, w in enumerate(filters[k]))
            at = answers.argmax(0)
            chosen.append(at)
            pooled[k * FILTERS:(k + 1) * FILTERS] = np.maximum(answers[at, np.arange(FILTERS)] + biases[k], 0)
        error = importance[labels[i]] * (1 / (1 + np.exp(-np.clip(pooled @ output[:-1] + output[-1], -30, 30))) - labels[i])
        back = error * output[:-1] * (pooled > 0)
        step(output, squares[2], np.append(error * pooled, error))
        for k, at in enumerate(chosen):
            own = back[k * FILTERS:(k + 1) * FILTERS]
            if at is None or not own.any():
                continue
            step(biases[k], squares[1][k], own)
            for o, w in enumerate(filters[k]):
                step(w, squares[0][k][o], embeddings[words[at + o]].T * own)
    return state


def fit(texts: DataFrame, embeddings: np.ndarray, importance: np.ndarray) -> Network:
    """Train the filters on all ``texts`` (words, label); errors count by the label's ``importance``."""
    shared = texts.sparkSession.sparkContext.broadcast(embeddings)
    texts = texts.select("words", "label").coalesce(max(1, texts.count() // TASK_TEXTS))
    state = np.stack([first_weights(), np.full(len(first_weights()), 1e-3)])
    for turn in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = state, seed: int = turn) -> Iterator[pa.RecordBatch]:
            own, labels = [], []
            for batch in batches:
                own += texts_of(batch)
                labels += batch["label"].to_pylist()
            if own:
                end = descend(own, np.array(labels), shared.value, start, importance, seed)
                yield pa.RecordBatch.from_arrays([pa.array([len(own)]), pa.array([end.ravel().tolist()])], ["n", "state"])

        ends = texts.mapInArrow(learn, "n long, state array<double>").collect()
        state = np.average([r["state"] for r in ends], axis=0, weights=[r["n"] for r in ends]).reshape(state.shape)
    return Network(embeddings, *unpacked(state[0]))


def least_errors(x: np.ndarray, zeros: np.ndarray, ones: np.ndarray, least: int, otherwise: float) -> float:
    """The cut that errs least between texts of label 0 and 1, counted at ascending logits ``x``; with few texts, ``otherwise``."""
    if min(zeros.sum(), ones.sum()) < least or len(x) < 2:
        return otherwise
    # Errors if all up to here are called 0. Of cuts that are equally good, the widest gap's middle.
    errors = (ones.cumsum() + zeros.sum() - zeros.cumsum())[:-1]
    best = np.flatnonzero(errors <= errors.min() + 0.002 * (zeros.sum() + ones.sum()))
    gap = best[np.argmax(x[best + 1] - x[best])]
    return float((x[gap] + x[gap + 1]) / 2)


def calibrated(net: Network, texts: DataFrame) -> Network:
    """Add for each language the threshold that errs least on all ``texts``; with few of them, that of all languages."""
    shared = texts.sparkSession.sparkContext.broadcast(net)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tables = shared.value, shared.value.tables()
        for batch in (b.slice(a, 200) for b in batches for a in range(0, len(b), 200)):
            found = texts_of(batch)
            words, bounds = np.concatenate(found).astype(np.int64), np.cumsum([0, *map(len, found)])
            steps = np.rint(own.logits(words, bounds, tables).astype(float) / LOGIT_STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own.language(words, bounds), pa.int32()), pa.array(steps), batch["label"]],
                                             ["language", "step", "label"])

    counts = texts.select("words", "label").mapInArrow(answer, "language int, step long, label int").groupBy("language", "step").agg(
        F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones")).toPandas()

    def threshold(rows, least: int, otherwise: float) -> float:
        rows = rows.groupby("step")[["zeros", "ones"]].sum().sort_index()
        return least_errors(rows.index.to_numpy() * LOGIT_STEP, rows["zeros"].to_numpy(), rows["ones"].to_numpy(), least, otherwise)

    everywhere = threshold(counts, 5, 0.0)
    net.thresholds = np.array([threshold(counts[counts["language"] == k], 40, everywhere) for k in range(len(net.languages))])
    return net


def train(docs: DataFrame, labels: DataFrame) -> Network | None:
    """A network from ``docs`` (doc_id, text, lang) and ``labels`` (doc_id, label 0 or 1); none if a label is missing.

    All labelled texts take part. Word statistics come from one half and the filters
    from the other, so that they learn how far to trust them. Thresholds and the
    languages' word profiles come from all texts.
    """
    chosen = stored(labels.filter("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).distinct())
    texts = docs.select("doc_id", "text", "lang").join(small_side(chosen, 2_000_000), "doc_id")
    texts = texts.select("text", "label", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"))
    texts = stored_table(texts.mapInArrow(bucket_rows, "words binary, label int, lang string, half int"), "labelled-words")

    n = np.zeros((2, 2))  # by half and label
    for row in texts.groupBy("half", "label").count().collect():
        n[row["half"], row["label"]] = row["count"]
    if not n.sum(0).all():
        return None
    halves = bool(n.all())
    counted = texts.mapInArrow(lambda batches: count_words(batches, 0 if halves else None), "label int, lang string, word int, n long")
    counted = counted.groupBy("label", "lang", "word").agg(F.sum("n").alias("n")).toPandas()
    words = np.zeros((2, WORD_BUCKETS))
    of_label = counted[counted["label"].notna()]
    words[of_label["label"].astype(int), of_label["word"]] = of_label["n"]
    profiles = [np.ones(LANGUAGE_BUCKETS)]
    of_language = counted[counted["lang"].notna()]
    for k, (_, found) in enumerate(of_language.groupby("lang", sort=True)):
        profiles[k:] = [np.ones(LANGUAGE_BUCKETS)]
        profiles[k][found["word"]] += found["n"]

    net = fit(texts.filter("half = 1") if halves else texts, first_embeddings(words, n[0] if halves else n.sum(0)), n.sum() / (2 * n.sum(0)))
    net.languages = np.log([p / p.sum() for p in profiles])
    return calibrated(net, texts)


def toxicity_of(spark: SparkSession, net: Network | None) -> Callable[[Column], Column]:
    """A function from a text column to its toxicity from 0 to 1; 0 without a network.

    Null and empty texts have the score of a text in which no filter answers.
    """
    if net is None:
        return lambda text: F.lit(0.0)
    shared, ready = spark.sparkContext.broadcast(net), {}

    def scores(texts: pa.Array) -> pa.Array:
        own = shared.value
        if not ready:
            ready["tables"] = own.tables()
        out = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            words, bounds = word_buckets(part["text"])
            logits = own.logits(words, bounds, ready["tables"]) - own.thresholds[own.language(words, bounds)]
            out.append(1 / (1 + np.exp(-np.clip(logits, -30, 30).astype(float))))
        return pa.array(np.concatenate([*out, np.zeros(0)]))

    return F.arrow_udf(scores, "double")


def trained_on_labels(spark: SparkSession, base_dir: str) -> Network | None:
    """The network that the labels table teaches, without the fifth of the documents that is held out by id."""
    docs = documents(spark, base_dir, "doc_id", "text", "lang")
    labels = spark.read.parquet(os.path.join(base_dir, "labels.parquet")).select("doc_id", F.col("toxic").cast("int").alias("label"))
    learned = labels.filter(~in_fold(F.col("doc_id"), 5, 0) & F.col("doc_id").isNotNull())
    return train(docs, learned)


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, and whether it counts as toxic."""
    toxicity = toxicity_of(spark, trained_on_labels(spark, base_dir))
    scored = documents(spark, base_dir, "doc_id", "text").withColumn("score", toxicity(F.col("text")))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def harmless_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that don't count as toxic; columns as given."""
    toxicity = toxicity_of(spark, trained_on_labels(spark, base_dir))
    return docs.filter(toxicity(F.col("text")) < 0.5)
