"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from feedlake.llm import lexical_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_ranks(docs, items, most):
    counts = {d: Counter(plain_terms(t)) for d, t in docs if plain_terms(t)}
    total, length = len(counts), sum(sum(c.values()) for c in counts.values())
    have = Counter(w for c in counts.values() for w in c)
    for item, text in items:
        scores = []
        for d, c in counts.items():
            m = 50 + 50 * sum(c.values()) * total // length
            weight = {w: math.floor(1000 * math.log((2 * total + 2) / (2 * have[w] + 1))) for w in set(plain_terms(text))}
            scores.append((-sum(v * (10 ** 9 * c[w] // (1000 * c[w] + 20 * m)) for w, v in weight.items()), d))
        yield from ((item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:most]))


def test_ranks_equal_scoring_all_pairs(spark, monkeypatch):
    chance = random.Random(5)
    monkeypatch.setattr(lexical_search, "ITEMS", 7)
    monkeypatch.setattr(lexical_search, "CELLS", 1 << 14)

    def invented(n, topic):
        return " ".join(f"{chance.choice('wWé')}{topic}{int(chance.paretovariate(0.8)) % 60}" for _ in range(n))

    texts = [invented(chance.randint(1, 80), chance.randrange(4)) for _ in range(500)]
    texts += [None, "", " ., ", "e\x00f_g`h 12٣ É é", "w01 " * 50_000] + texts[:40] + [texts[3]] * 60
    docs = list(enumerate(texts))
    items = [(i, invented(12, i % 4)) for i in range(17)] + [(17, None), (18, "?"), (19, "e f E"), (20, "unknown"), (21, texts[3])]
    found = lexical_search.rank(spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int"),
                                spark.createDataFrame(items, "item_id long, text string"), most=9)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranks(docs, items, 9))
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.rank(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical_search.rank(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_bounds_leave_out_documents_of_other_topics():
    """Once an item has good documents, batches on other topics are pruned as a whole."""
    random = np.random.default_rng(3)
    items = lexical_search.Items(list(range(8)), np.arange(80, dtype=np.uint64), [np.arange(5) + 10 * i for i in range(8)])
    search = lexical_search.Search(items, np.full(80, 100), 5, np.ones(8, np.int64))
    topics = np.repeat(np.arange(8), 40)
    impacts = np.zeros((320, 80), np.float32)
    for row, topic in zip(impacts, topics):
        row[random.choice(10, 4, replace=False) + 10 * topic] = random.integers(100, 1000, 4)
    search.add(np.arange(320), impacts)
    live = search.live_leaves(lexical_search.Hierarchy.over(impacts, 16))
    assert live.mean() < 0.5
    assert not search.live_leaves(lexical_search.Hierarchy.over(impacts / 100, 16)).any()
