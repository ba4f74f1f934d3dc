"""Balanced shards of whole groups by best-fit-decreasing bin packing.

Documents with equal texts form a group, and a group never splits. Groups enter
in order of size the bin whose remaining capacity fits them most tightly, found
in a balanced tree. Only large groups are packed one by one: small ones are
first bundled by hash into a fixed number of bundles of graded sizes, so the
number of packed items, and what the driver holds, doesn't grow with the corpus.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, stored
from feedlake.operators.ranking import rank_within


class Bins:
    """A balanced search tree (treap) of bins, ordered by remaining capacity."""

    def __init__(self) -> None:
        self.root, self.chance = None, random.Random(1)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[2], right = self._split(node[2], key)
            return node, right
        left, node[1] = self._split(node[1], key)
        return left, node

    def _join(self, left, right):
        if left is None or right is None:
            return left or right
        if left[3] > right[3]:
            left[2] = self._join(left[2], right)
            return left
        right[1] = self._join(left, right[1])
        return right

    def add(self, remaining: int, bin_id: int) -> None:
        left, right = self._split(self.root, (remaining, bin_id))
        self.root = self._join(self._join(left, [(remaining, bin_id), None, None, self.chance.random()]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least capacity that holds ``size``."""
        small, fitting = self._split(self.root, (size, -1))
        if fitting is None:
            self.root = small
            return None
        least = fitting
        while least[1] is not None:
            least = least[1]
        _, rest = self._split(fitting, (least[0][0], least[0][1] + 1))
        self.root = self._join(small, rest)
        return least[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item, with as few bins of ``capacity`` as the heuristic finds. ``sizes`` must descend."""
    tree, used, place = Bins(), 0, []
    for size in sizes:
        remaining, bin_id = tree.take_tightest(size) or (capacity, used)
        used = max(used, bin_id + 1)
        tree.add(remaining - size, bin_id)
        place.append(bin_id)
    return place


def balanced_bins(sizes: list[int], n_bins: int) -> list[int]:
    """The bin of each item: best fit at the least capacity for which ``n_bins`` suffice.

    An item of at least an equal share of what is left gets a bin of its own first.
    ``sizes`` must descend.
    """
    alone, left = 0, sum(sizes)
    while alone < min(n_bins - 1, len(sizes)) and sizes[alone] * (n_bins - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, bins = sizes[alone:], n_bins - alone
    if not rest:
        return list(range(alone))
    low = max(rest[0], -(-left // bins))
    high = -(-left // bins) + rest[0]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if max(best_fit_decreasing(rest, middle)) < bins else (middle + 1, high)
    return list(range(alone)) + [alone + b for b in best_fit_decreasing(rest, low)]


def assign_shards(rows: DataFrame, n_shards: int, bundles_per_shard: int = 128) -> DataFrame:
    """Add ``shard`` to stored ``rows`` with a string ``group`` and a long ``size``; a group stays together.

    Shard sizes are near equal unless a single group exceeds an equal share.
    """
    spark, n_bundles = rows.sparkSession, n_shards * bundles_per_shard
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Graded sizes: small bundles come last and even out the bins.
    hashed = F.pmod(F.xxhash64("group"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    bundle = F.floor(F.sqrt(hashed) * n_bundles).cast("string")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    # Fewer than n_bundles groups can hold more than total / n_bundles each.
    large = F.col("size") * n_bundles > F.lit(total)
    items = [(r[0], True, r[1]) for r in groups.filter(large).collect()]
    items += [(r[0], False, r[1]) for r in
              groups.filter(~large).groupBy(bundle.alias("bundle")).agg(F.sum("size")).collect()]
    items.sort(key=lambda x: (-x[2], x[0]))
    placed = list(zip(items, balanced_bins([x[2] for x in items], n_shards)))
    of_group = spark.createDataFrame([(x[0], s) for x, s in placed if x[1]], "group string, _own int")
    of_bundle = spark.createDataFrame([(x[0], s) for x, s in placed if not x[1]], "_bundle string, _shared int")
    joined = rows.join(F.broadcast(of_group), "group", "left").withColumn("_bundle", bundle)
    return (joined.join(F.broadcast(of_bundle), "_bundle", "left")
            .withColumn("shard", F.coalesce("_own", "_shared")).drop("_bundle", "_own", "_shared"))


def shard_documents(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """Each document's shard and its slot there: doc_id, size, text_crc32, shard, slot.

    Size is the text's UTF-8 bytes plus 16. A null text has no bytes and is a
    group of its own; empty texts are equal texts. Slots count from 0 without
    gaps in order of id. Rows that repeat wholly take a slot each.
    """
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(docs.select(
        "doc_id", (F.octet_length(binary) + F.lit(16)).cast("long").alias("size"), F.crc32(binary).alias("text_crc32"),
        F.coalesce(F.md5(F.col("text").cast("binary")), F.concat(F.lit("row "), F.col("doc_id").cast("string")), F.lit("row")).alias("group")))
    placed = assign_shards(rows, n_shards).drop("group")
    ranked = rank_within(placed, "shard", [F.col("doc_id").asc_nulls_last(), F.col("text_crc32"), F.col("size")], "slot")
    return ranked.withColumn("slot", (F.col("slot") - 1).cast("long"))


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal size, equal texts together."""
    placed = shard_documents(documents(spark, base_dir, "doc_id", "text"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
