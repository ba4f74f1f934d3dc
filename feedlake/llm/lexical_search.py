"""Ranked search for every item of a table, exact, with two hierarchies that prune whole batches at once.

A document's score for an item is a sum over the item's words. The documents of a
batch and the items are each halved again and again, like with like, and every node
holds the maximum of each coordinate below it. The product of two nodes' maxima
bounds all scores between them: where it can't reach the weakest best score that
the node's items have so far, none of these pairs is scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.common import documents, stored_table
from feedlake.llm.text import text_slices, word_hashes

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
BREAKS = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
# Items that one pass over the documents answers: at most so many, with so many different terms unless one has more.
ITEMS, TERMS = 512, 20_000
# Cells of the matrix that holds a batch of documents.
CELLS = 8 << 20
# One document in so many gives the scores to beat at the start.
FIRST_LOOK = 32


def arranged(rows: np.ndarray, leaf: int) -> np.ndarray:
    """An order of ``rows`` whose halves, quarters and so on hold similar rows, down to ``leaf`` of them.

    Each part is halved at the median of its rows' products with the difference of
    two rows far apart. The number of rows is ``leaf`` times a power of two.
    """
    order = np.arange(len(rows)).reshape(1, -1)
    while order.shape[1] > leaf:
        halves = []
        for part in order:
            own = rows[part]
            far = own[int((own @ own[0]).argmin())]
            halves += np.split(part[np.argsort(own @ (far - own[int((own @ far).argmin())]), kind="stable")], 2)
        order = np.array(halves)
    return order.ravel()


@dataclass
class Hierarchy:
    """Rows in their order, padded with empty ones, and the maxima of its parts from the whole down to the leaves."""

    order: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def over(cls, rows: np.ndarray, leaf: int) -> Hierarchy:
        size = leaf
        while size < len(rows):
            size *= 2
        padded = np.zeros((size, rows.shape[1]), rows.dtype)
        padded[:len(rows)] = rows
        order = arranged(padded, leaf)
        levels = [padded[order].reshape(size // leaf, leaf, -1).max(1).astype(float)]
        while len(levels[0]) > 1:
            levels.insert(0, np.maximum(levels[0][::2], levels[0][1::2]))
        return cls(order, levels)


@dataclass
class Items:
    """A block of items: ids, sorted hashes of their terms, and each item's terms as places among the hashes."""

    ids: list
    hashes: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, terms: list[np.ndarray]) -> Items:
        hashes = np.unique(np.concatenate([*terms, np.zeros(0, np.uint64)]))
        return cls(ids, hashes, [np.searchsorted(hashes, t) for t in terms])


def blocks(items: DataFrame) -> Iterator[Items]:
    """The items that have terms, block by block, so that the driver never holds more than one block."""
    ids, terms, total = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        hashes, _ = word_hashes(pa.array([row["text"]], pa.string()), breaks=BREAKS)
        own = np.unique(hashes)
        if ids and (len(ids) == ITEMS or total + len(own) > TERMS):
            yield Items.of(ids, terms)
            ids, terms, total = [], [], 0
        if len(own):
            ids.append(row["item_id"])
            terms.append(own)
            total += len(own)
    if ids:
        yield Items.of(ids, terms)


def term_counts(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """For each document with a term: doc_id, n (its terms), and where ``hashes`` has its terms (``places``), how often (``tf``)."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in (part for b in batches for part in text_slices(b)):
            words, bounds = word_hashes(batch["text"], breaks=BREAKS)
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            found = known[at] == words
            pairs, tf = np.unique(row[found] * len(known) + at[found], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(batch) + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pairs % len(known), tf)]
            rows = pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(bounds)), *lists], ["doc_id", "n", "places", "tf"])
            yield rows.filter(pa.array(np.diff(bounds) > 0))

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, places array<int>, tf array<int>")


def term_weights(total: int, have: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in have.tolist()], np.int64)


class Search:
    """The best documents so far for each item of a block, and the search of further batches."""

    def __init__(self, items: Items, weights: np.ndarray, most: int, least: np.ndarray):
        self.terms, self.weights, self.most = items.terms, weights, most
        rows = np.zeros((len(items.terms), len(weights)))
        for row, terms in zip(rows, items.terms):
            row[terms] = weights[terms]
        self.tree = Hierarchy.over(rows, 4)
        self.scores = [np.zeros(0, np.int64) for _ in items.terms]
        self.documents = [np.zeros(0, np.int64) for _ in items.terms]
        # A document below its item's least score can't be among the best.
        self.least = np.maximum(least, 1)

    def live_leaves(self, docs: Hierarchy) -> np.ndarray:
        """Which leaves of items may have a pair with which leaves of documents."""
        padded = np.full(len(self.tree.order), np.iinfo(np.int64).max)
        padded[:len(self.least)] = self.least
        weakest = padded[self.tree.order].reshape(len(self.tree.levels[-1]), -1).min(1)
        live = np.ones((1, 1), bool)
        for depth in range(max(len(self.tree.levels), len(docs.levels))):
            ours, theirs = (h.levels[min(depth, len(h.levels) - 1)] for h in (self.tree, docs))
            live = live.repeat(len(ours) // live.shape[0], 0).repeat(len(theirs) // live.shape[1], 1)
            rows, columns = np.flatnonzero(live.any(1)), np.flatnonzero(live.any(0))
            if not len(rows):
                return live
            # Rounding must not push a bound below a score that equals it.
            bounds = (ours[rows] @ theirs[columns].T) * (1 + 1e-9)
            live[np.ix_(rows, columns)] &= bounds >= weakest.reshape(len(ours), -1).min(1)[rows, None]
        return live

    def add(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Search documents by what one unit of weight of each term adds to their scores."""
        docs = Hierarchy.over(impacts, 16)
        live = self.live_leaves(docs)
        parts, groups = docs.order.reshape(live.shape[1], -1), self.tree.order.reshape(live.shape[0], -1)
        for group in np.flatnonzero(live.any(1)):
            rows = parts[live[group]].ravel()
            rows = rows[rows < len(ids)]
            for item in groups[group][groups[group] < len(self.terms)]:
                terms = self.terms[item]
                scores = impacts[np.ix_(rows, terms)].astype(np.int64) @ self.weights[terms]
                good = scores >= self.least[item]
                if good.any():
                    self.keep(item, scores[good], ids[rows[good]])

    def keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[item], scores), np.append(self.documents[item], ids)
        best = np.lexsort((ids, -scores))[:self.most]
        self.scores[item], self.documents[item] = scores[best], ids[best]
        if len(best) == self.most:
            self.least[item] = max(self.least[item], scores[best[-1]])


def best_documents(counts: DataFrame, items: Items, weights: np.ndarray, mean: tuple[int, int], most: int,
                   least: np.ndarray) -> DataFrame:
    """The ``most`` best documents of every partition for each item, as far as they reach ``least``: item, doc_id, score.

    ``counts`` comes from ``term_counts``; ``mean`` is the number of documents and of all their terms.
    """
    shared = counts.sparkSession.sparkContext.broadcast((items, weights, least))
    size = max(16, CELLS // max(1, len(weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weights, least = shared.value
        found = Search(own, weights, most, least)
        for batch in (b.slice(a, size) for b in batches for a in range(0, len(b), size)):
            n, tf = batch["n"].to_numpy().astype(object), batch["tf"].flatten().to_numpy().astype(np.int64)
            lengths = np.array([100 - 50 + 50 * x * mean[0] // mean[1] for x in n], np.int64)
            row = np.repeat(np.arange(len(batch)), batch["tf"].value_lengths().to_numpy())
            # Below a million, so exact in 32 bits.
            impacts = np.zeros((len(batch), len(weights)), np.float32)
            impacts[row, batch["places"].flatten().to_numpy()] = 1_000_000_000 * tf // (1000 * tf + 20 * lengths[row])
            found.add(batch["doc_id"].to_numpy(), impacts)
        item = np.repeat(np.arange(len(own.ids)), [len(s) for s in found.scores])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(np.concatenate(found.documents)),
                                          pa.array(np.concatenate(found.scores))], ["item", "doc_id", "score"])

    rows = counts.mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def search_block(docs: DataFrame, items: Items, most: int) -> DataFrame:
    """The best documents for the items of one block."""
    counts = stored_table(term_counts(docs, items.hashes), "term-counts")
    documents, terms = counts.agg(F.count("*"), F.sum("n")).first()
    have = np.zeros(len(items.hashes), np.int64)
    for place, df in counts.select(F.explode("places").alias("place")).groupBy("place").count().toLocalIterator():
        have[place] = df
    weights, mean = term_weights(documents, have), (documents, terms or 1)
    # The best scores in a small part are a lower limit for those in the whole.
    first = counts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0)
    least = np.ones(len(items.ids), np.int64)
    for row in best_documents(first, items, weights, mean, most, least).filter(F.col("rank") == most).collect():
        least[row["item"]] = row["score"]
    best = best_documents(counts, items, weights, mean, most, least)
    ids = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")
    return best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def rank(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents for each item: item_id, rank from 1, doc_id, score.

    ``docs`` needs doc_id and text, ``items`` item_id and text. Rare terms weigh more,
    repeats count less and less, and long documents need more of them. Equal scores
    are ranked by doc_id. Documents that share no term with an item aren't returned
    for it; null and empty texts have no terms. Rows that repeat are ranked each time, and
    rows without doc_id take no part.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    found = [stored_table(search_block(docs, block, most), "ranked") for block in blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionAll(more)
    return ranked


def search_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return rank(documents(spark, base_dir, "doc_id", "text"), items)
