"""Approximate nearest neighbours by inner product, with learned partitions.

A bounded sample of the vectors gives a graph of near neighbours. The graph is cut
into parts of equal size that keep neighbours together, and a small classifier
learns to tell from a vector in which parts its neighbours are. It then places every
vector in a part, and sends each query to its most probable parts, where exact
inner products decide. How many parts a query visits follows from the recall
measured on the sample.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import stored
from feedlake.operators.ranking import top_k_per

SAMPLE, GRAPH_DEGREE, PARTS = 8192, 20, 32
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 4_000


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """For each vector the places of the ``degree`` others with the largest inner product."""
    found = []
    for a in range(0, len(vectors), 1024):
        products = vectors[a:a + 1024] @ vectors.T
        products[np.arange(len(products)), np.arange(a, a + len(products))] = -np.inf
        found.append(np.argpartition(-products, degree - 1, axis=1)[:, :degree])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each vertex: few edges between parts, and near equal sizes.

    Halving along the widest direction gives a start. Then, again and again, every
    vertex asks for the part where most of its neighbours are, and the parts admit
    those with most to gain first.
    """
    part, size = np.zeros(len(vectors), int), 1
    while size < parts:
        for p in range(size):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(along, kind="stable")[len(own) // 2:]]] += size
        size *= 2
    room, everyone = int(len(vectors) / parts * 1.05) + 1, np.arange(len(vectors))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(everyone, graph.shape[1]), part[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        votes[everyone, part] += 0.5
        choice, free = np.full(len(vectors), -1), np.full(parts, room)
        while (choice < 0).any():
            left = np.flatnonzero(choice < 0)
            wish = np.where(free > 0, votes[left], -1)
            best = wish.argmax(1)
            order = np.lexsort((-wish.max(1), best))
            starts = np.searchsorted(best[order], np.arange(parts))
            admitted = np.arange(len(left)) - starts[best[order]] < free[best[order]]
            choice[left[order[admitted]]] = best[order[admitted]]
            free -= np.bincount(best[order[admitted]], minlength=parts)
        part = choice
    return part


def train_router(vectors: np.ndarray, shares: np.ndarray, epochs: int = 30, hidden: int = 128) -> list[np.ndarray]:
    """A network with one hidden layer that predicts, from a vector, the shares of its neighbours by part."""
    random, n = np.random.default_rng(3), len(vectors)
    layers = [random.standard_normal((vectors.shape[1], hidden)) / np.sqrt(vectors.shape[1]), np.zeros(hidden),
              random.standard_normal((hidden, shares.shape[1])) * 0.01, np.zeros(shares.shape[1])]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(n), max(1, n // 128)):
            x = vectors[rows]
            inner = np.maximum(x @ layers[0] + layers[1], 0)
            error = (softmax(inner @ layers[2] + layers[3]) - shares[rows]) / len(rows)
            back = (error @ layers[2].T) * (inner > 0)
            step += 1
            for i, g in enumerate((x.T @ back, back.sum(0), inner.T @ error, error.sum(0))):
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.001 * (g * g - second[i])
                rate = 0.004 * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                layers[i] -= rate * first[i] / (np.sqrt(second[i]) + 1e-8)
    return layers


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def route(vectors: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    """All parts for each vector, the most probable first."""
    scores = np.maximum(vectors @ layers[0] + layers[1], 0) @ layers[2] + layers[3]
    return np.argsort(-scores, axis=1, kind="stable")


def learn(sample: np.ndarray, recall: float) -> tuple[list[np.ndarray], int]:
    """The router for a sample, and how many parts a query must visit for ``recall`` within the sample."""
    degree = min(GRAPH_DEGREE, len(sample) - 1)
    parts = min(PARTS, 1 << max(0, (len(sample) // 64).bit_length() - 1))
    if parts < 2:
        return [np.zeros((sample.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1
    scale = np.sqrt((sample ** 2).mean())
    graph = neighbour_graph(sample, degree)
    part = balanced_parts(sample, graph, parts)
    # Every eighth vector stays out of training and stands for the queries.
    shares = np.eye(parts)[part[graph]].mean(1)
    asks = np.arange(len(sample)) % 8 == 0
    layers = train_router(sample[~asks] / scale, shares[~asks])
    layers[0] = layers[0] / scale
    order = route(sample, layers)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(parts)[None, :].repeat(len(order), 0), 1)
    needed = np.sort(np.take_along_axis(place[asks], order[graph[asks], 0], 1).ravel())
    return layers, int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long lists as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_in_block(k: int):
    """The ``k`` best candidates of a block for each of its queries."""

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(candidates) and len(queries):
            ids, vectors = candidates["vec_id"].to_numpy(), matrix(candidates["embedding"])
            query_ids, asked = queries["vec_id"].to_numpy(), matrix(queries["embedding"])
            for a in range(0, len(asked), 256):
                scores = asked[a:a + 256] @ vectors.T
                scores[query_ids[a:a + 256, None] == ids[None, :]] = -np.inf
                best = min(k, len(ids)) - 1
                # Rounding may part equal vectors: all that are as good as the last enter, and are measured alike.
                least = -np.partition(-scores, best, axis=1)[:, best]
                row, column = np.nonzero((scores >= (least - 1e-9 * np.abs(least))[:, None]) & (scores > -np.inf))
                exact = (asked[a + row] * vectors[column]).sum(1)
                order = np.lexsort((ids[column], -exact, row))
                row, column, exact = row[order], column[order], exact[order]
                head = np.arange(len(row)) - np.searchsorted(row, row) < k
                for values, more in zip(out, (query_ids[a + row[head]], ids[column[head]], exact[head])):
                    values.append(more)
        return pa.table({n: np.concatenate(v) for n, v in zip(("query_id", "vec_id", "score"), out)})

    return search


def nearest(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.94) -> DataFrame:
    """The ``k`` nearest others of each query found: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding. Nearest is the largest inner product, then
    the smaller vec_id. Vectors that are null, empty, zero, of unusual length, or hold
    null or non-finite components take no part. Of rows with one vec_id, one counts.
    The router is trained on the 8192 vectors whose ids have the smallest hashes;
    ``recall`` is aimed at within them.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    widths = np.array(pc.list_value_length(sample["embedding"]).to_numpy(), int)
    width = int(np.bincount(widths).argmax()) if len(widths) else 0
    usable = usable.filter(F.size("embedding") == width).dropDuplicates(["vec_id"])
    layers, visits = learn(matrix(sample["embedding"].filter(pa.array(widths == width))), recall) if width else ([], 1)

    def places(embeddings: pa.Array) -> pa.Array:
        order = route(matrix(embeddings), layers)[:, :visits].astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(0, order.size + 1, order.shape[1], dtype=np.int32), order.ravel())

    placed = stored(usable.withColumn("parts", F.arrow_udf(places, "array<int>")("embedding")))
    asked = placed.filter(is_query)
    sizes = placed.groupBy(F.get("parts", F.lit(0)).alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()
    # Parts above a block's size are cut by hash; a row for each of at most 32 parts.
    cuts = F.create_map(*map(F.lit, (-1, 1, *(x for r in sizes for x in (r["part"], r["n"] // BLOCK_VECTORS + 1)))))
    query_blocks = asked.count() // BLOCK_QUERIES + 1
    part = F.get("parts", F.lit(0))
    candidates = placed.select("vec_id", "embedding", part.alias("part"), F.pmod(F.xxhash64("vec_id"), cuts[part]).alias("block"),
                               F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("asks"))
    queries = asked.select("vec_id", "embedding", F.explode("parts").alias("part"),
                           F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int").alias("asks"))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(cuts[F.col("part")], F.lit(1)).cast("long") - 1)))
    keys = ["part", "block", "asks"]
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        lambda c, q: nearest_in_block(k)(c, q), "query_id long, vec_id long, score double")
    return top_k_per(found, "query_id", [F.col("score").desc(), F.col("vec_id").asc()], k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest others of each embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(os.path.join(base_dir, "embeddings.parquet"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
