"""Near-duplicate texts by an exact Jaccard join of word shingles with vertical partitioning.

The global order of all shingles (by hash) is cut into fragments, so each text is
a row of segments. Texts that differ in at most d shingles agree entirely in all
but d of their segments. Equal segments, found by grouping, therefore lead to
every pair that can reach the threshold, and texts that share too few segments
with any other are done. What is left falls into small clusters. There, overlaps
are counted fragment by fragment and summed for each pair, in blocks of bounded
size; each block passes on links that span its groups, never all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.common import documents, row_id, set_apart, small_side, stored, stored_table
from feedlake.llm.graph import components
from feedlake.llm.text import mix64, shingle_hashes, text_slices, word_hashes

BLOCK_TEXTS, BLOCK_SHINGLES, FRAGMENT_COLUMNS = 1024, 500_000, 4096


def may_differ(n: int, percent: int) -> int:
    """The most shingles in which a set of ``n`` differs from one as large or larger that shares ``percent`` of their union."""
    return n * (100 - percent) // percent


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, without words none."""
    hashes, bounds = word_hashes(texts)
    shingles = shingle_hashes(hashes, size)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            yield np.unique(shingles[a:b - size + 1])
        else:
            yield shingle_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def set_node(shingles: np.ndarray) -> int:
    """A 64-bit name of the set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def fragments_for(differ: int) -> int:
    """Fragments for sets that may differ in ``differ`` shingles: a power of two well above that."""
    return 1 << (5 * differ // 4 + 1).bit_length()


def segment_signatures(shingles: np.ndarray, fragments: int, differ: int) -> tuple[int, np.ndarray]:
    """A signature of each segment, and how many must be found in another text for a link.

    Empty segments agree in many texts and are left out, unless so many are empty
    that a link could rest on them alone.
    """
    at = (shingles >> np.uint64(65 - fragments.bit_length())).astype(np.int64)
    counts = np.bincount(at, minlength=fragments)
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix64(shingles), out=total[1:])
    ends = counts.cumsum()
    names = mix64(total[ends] - total[ends - counts] + mix64(np.arange(fragments, 2 * fragments, dtype=np.uint64)))
    needed, empty = fragments - differ, int((counts == 0).sum())
    return (1, names) if empty >= needed else (needed - empty, names[counts > 0])


def set_segments(shingles: np.ndarray, percent: int) -> list[tuple[int, int, np.ndarray]]:
    """Up to two ways to cut the set into segments: the binary logarithm of their number, how many must be found again, and names.

    A partner may be larger by as much as may differ, so a set near the next number
    of fragments also takes part with that. Names have 48 bits, the lowest five for
    the logarithm: short rows save disk, and a chance match only adds a comparison.
    """
    n = len(shingles)
    differ, found = may_differ(n, percent), []
    for fragments in sorted({fragments_for(differ), fragments_for(may_differ(n + differ, percent))}) if differ else []:
        need, names = segment_signatures(shingles, fragments, differ)
        scale = fragments.bit_length() - 1
        found.append((scale, need, (names >> np.uint64(21) << np.uint64(5) | np.uint64(scale)).view(np.int64)))
    return found


def describe(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """For each text: its row, set size, set name, and how many segments must be found in another text, of either number."""
    for batch in (part for b in batches for part in text_slices(b)):
        sizes, nodes, needs = [], [], []
        for shingles in shingle_sets(batch["text"], size):
            sizes.append(len(shingles))
            nodes.append(set_node(shingles) if len(shingles) else None)
            cuts = [(scale, need) for scale, need, _ in set_segments(shingles, percent)] + 2 * [(0, 0)]
            needs.append((*cuts[0], cuts[1][1]))
        columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), *(pa.array(c, pa.int32()) for c in zip(*needs))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], *columns],
                                         ["doc_id", "row", "n_shingles", "node", "scale", "need", "need2"])


def name_segments(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """A row for each segment of each text: set name and segment name."""
    for batch in (part for b in batches for part in text_slices(b, most=1 << 20)):
        nodes, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for shingles in shingle_sets(batch["text"], size):
            for _, _, found in set_segments(shingles, percent):
                nodes.append(np.full(len(found), set_node(shingles)))
                names.append(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(names))], ["node", "name"])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the place of the first set that it is linked with, directly or through others."""
    sizes, group = np.array([len(s) for s in sets]), np.arange(len(sets))
    owner, (_, column) = np.repeat(group, sizes), np.unique(np.concatenate(sets), return_inverse=True)
    while True:  # only shingles of two or more sets count, and only sets that have enough of them
        common = np.bincount(column, minlength=1)[column] > 1
        enough = 100 * np.bincount(owner[common], minlength=len(sets)) >= percent * sizes
        keep = common & enough[owner]
        if keep.all():
            break
        owner, column = owner[keep], column[keep]
    if not len(owner):
        return group
    rows, row = np.unique(owner, return_inverse=True)
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column, overlap = row[order], column[order], np.zeros((len(rows), len(rows)), np.float32)
    for first in range(0, int(column[-1]) + 1, FRAGMENT_COLUMNS):
        a, b = np.searchsorted(column, [first, first + FRAGMENT_COLUMNS])
        own, place = np.unique(row[a:b], return_inverse=True)
        segment = np.zeros((len(own), FRAGMENT_COLUMNS), np.float32)
        segment[place, column[a:b] - first] = 1
        overlap[np.ix_(own, own)] += segment @ segment.T
    n = sizes[rows]
    linked = 100 * overlap >= percent * (n[:, None] + n[None, :] - overlap)
    label = np.arange(len(rows))
    while True:
        least = np.where(linked, label[None, :], len(rows)).min(1)
        least = np.minimum(least, label)[np.minimum(least, label)]
        if (least == label).all():
            break
        label = least
    group[rows] = rows[label]
    return group


def link_clusters(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that span the groups within each cluster of the table."""
    cluster = table["cluster"].to_numpy()
    order = np.argsort(cluster, kind="stable")
    nodes, sets = table["node"].to_numpy(), table["shingles"]
    a, b = [], []
    for places in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        group = linked_groups([np.frombuffer(sets[int(i)].as_py(), np.uint64) for i in places], percent)
        moved = np.flatnonzero(group != np.arange(len(group)))
        a.append(nodes[places[moved]])
        b.append(nodes[places[group[moved]]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def sets_again(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the texts, for the rows whose set is the one that is asked for."""
    for batch in (part for b in batches for part in text_slices(b)):
        sets = [s.tobytes() if set_node(s) == node else None
                for s, node in zip(shingle_sets(batch["text"], size), batch["node"].to_pylist())]
        found = pa.array([s is not None for s in sets])
        yield pa.RecordBatch.from_arrays([batch["task"], batch["cluster"], batch["node"], pa.array(sets, pa.binary())],
                                         ["task", "cluster", "node", "shingles"]).filter(found)


def cluster_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between texts of the same cluster: a, b.

    ``members`` has node, id, n and cluster. Clusters above a block's size are cut
    into blocks by hash, and each pair of blocks is compared on its own; small
    clusters share tasks.
    """
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("shingles")).filter("texts > 1")
    sizes = stored(sizes.withColumn("blocks", F.ceil(F.greatest(
        F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")))
    tasks = (sizes.agg(F.sum("shingles")).first()[0] or 0) // BLOCK_SHINGLES + 1
    placed = members.join(small_side(sizes), "cluster").withColumn("own", F.pmod(F.hash("node"), F.col("blocks")))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64("cluster", F.least("own", "with"), F.greatest("own", "with"))
    task = F.when(F.col("blocks") > 1, pair).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(tasks)))
    placed = stored(placed.select(F.col("id").alias("doc_id"), "node", "cluster", task.alias("task")))
    sets = docs.select("doc_id", "text").join(small_side(placed, 2_000_000), "doc_id").mapInArrow(
        lambda batches: sets_again(batches, size), "task long, cluster long, node long, shingles binary")
    return sets.groupBy("task").applyInArrow(lambda table: link_clusters(table, percent), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """The groups of near-duplicate texts: doc_id, row, n_shingles, component_id, first.

    ``docs`` needs doc_id and text. Texts are linked when they share
    ``percent`` or more of all distinct shingles of both, which are runs of ``size``
    words, A-Z counting as a-z. component_id is
    the smallest doc_id that links lead to. Texts without words, null among them,
    are linked with nothing. ``row`` is the row_id of doc_id and text, and
    ``first`` marks the rows that stand for their component; rows that repeat
    wholly are marked alike.
    """
    docs = docs.select("doc_id", "text", row_id(F.col("doc_id"), F.col("text")).alias("row"))
    rows = stored_table(docs.mapInArrow(lambda batches: describe(batches, size, percent), """doc_id long, row long, n_shingles long, node long,
        scale int, need int, need2 int"""), "shingle-sets")

    # Each distinct set once, so that exact copies cost nothing from here on.
    nodes = rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("row").alias("kept"), F.max("row").alias("last"), *(F.first(c).alias(c) for c in ("scale", "need", "need2")))
    repeated = stored(nodes.filter("kept < last").select("node", "kept"))
    copies = stored(rows.join(small_side(repeated), "node").filter("row > kept").select("row").distinct())
    single = docs.join(small_side(copies, 2_000_000), "row", "left_anti")
    # Segments are made from the texts again, as a table of them would take more disk than the texts.
    segments = single.select("text").mapInArrow(lambda batches: name_segments(batches, size, percent), "node long, name long")
    equal = Window.partitionBy("name")
    shared = segments.withColumns({"hub": F.min("node").over(equal), "other": F.max("node").over(equal)})
    shared = stored(shared.filter("hub < other").groupBy("node", (F.col("name") % 32).cast("int").alias("cut"), "hub").agg(
        F.count(F.lit(1)).alias("n_equal")))
    needed = F.when(F.col("cut") == F.col("scale"), F.col("need")).otherwise(F.col("need2"))
    able = (shared.groupBy("node", "cut").agg(F.sum("n_equal").alias("n_equal")).join(nodes, "node")
            .filter(F.col("n_equal") >= needed).select("node").distinct())
    able = stored(able)
    edges = shared.select("node", "hub").distinct().join(able, "node", "left_semi").toDF("a", "b")
    clusters = components(edges).toDF("node", "cluster")
    known = rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"))
    members = stored(able.join(clusters, "node").join(known, "node"))
    links = components(cluster_links(docs, members, size, percent)).toDF("node", "component")

    firsts = rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("id")).join(links, "node", "left")
    firsts = stored(firsts.withColumn("component", F.coalesce("component", "node")))
    heads = firsts.groupBy("component").agg(F.min(F.struct("id", "node")).alias("head"))
    named = firsts.join(heads, "component").select(
        F.col("node").alias("_node"), F.col("head.id").alias("component_id"), (F.col("head.node") == F.col("node")).alias("leads"))
    joined = rows.join(named, F.col("node") == F.col("_node"), "left")
    first = F.col("node").isNull() | (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("component_id")))
    return joined.select("doc_id", "row", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                         first.alias("first"))


def overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shingle count and the smallest id among its near duplicates."""
    return near_duplicates(documents(spark, base_dir, "doc_id", "text"), 3, 90).select("doc_id", "n_shingles", "component_id")


def distinct_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """One document of each group of near duplicates, and all texts without words; columns as given.

    ``size`` and ``percent`` are those of near_duplicates. Of rows that repeat
    wholly in id and text, one stays.
    """
    # Only the rows that go, and the few that repeat, are looked up: they are far fewer than those that stay.
    marked = near_duplicates(docs, size, percent).groupBy("row").agg(F.first("first").alias("stays"), F.count(F.lit(1)).alias("times"))
    marked = stored(marked.filter("NOT stays OR times > 1").select("row", "stays"))
    docs, restored = set_apart(docs)
    kept = docs.withColumn("row", row_id(F.col("in_doc_id"), F.col("in_text"))).join(small_side(marked, 2_000_000), "row", "left")
    return kept.filter("stays IS NULL").union(kept.filter("stays").dropDuplicates(["row"])).select(*restored)
