"""Quality trees: splits against trying them all, statistics of single texts, and accuracy on held-out documents."""

import os

import numpy as np
import pyarrow as pa

from feedlake.llm import quality_model


def test_first_split_is_the_best_of_all():
    random = np.random.default_rng(1)
    rows = random.integers(0, 9, (300, 4)).astype(float)
    labels = (rows[:, 2] + random.normal(0, 2, 300) > 5).astype(int)
    trees = quality_model.fit(rows, labels)
    mean = (labels.sum() + 0.5) / (len(labels) + 1)

    def gain(left):
        return sum((mean - labels[side]).sum() ** 2 / (mean * (1 - mean) * side.sum() + 1) for side in (left, ~left))

    best = max(gain(rows[:, f] <= x) for f in range(4) for x in range(8))
    assert np.isclose(gain(rows[:, trees.features[0, 0]] <= trees.limits[0, 0]), best)


def test_flat_trees_equal_a_walk_from_node_to_node():
    random = np.random.default_rng(2)
    rows = random.normal(size=(400, 3))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(int)
    trees = quality_model.fit(rows[:300], labels[:300])

    def walk(tree, row):
        node = 0
        while node < trees.features.shape[1]:
            node = 2 * node + 1 + (row[trees.features[tree, node]] > trees.limits[tree, node])
        return trees.leaves[tree, node - trees.features.shape[1]]

    plain = [1 / (1 + np.exp(-trees.start - sum(walk(t, r) for t in range(len(trees.leaves))))) for r in rows]
    assert np.allclose(trees.probabilities(rows), plain)
    assert ((trees.probabilities(rows[300:]) > 0.5) == labels[300:]).mean() > 0.85


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = [None, "", "\n \n", "one", "a b a b a b", "No no\nNo no\n\n#5 %", "é" * 9, "x y z " * 100_000, "A\tb"]
    together = quality_model.statistics(pa.array(texts))
    assert np.isfinite(together).all()
    assert np.allclose(together, np.concatenate([quality_model.statistics(pa.array([t], pa.string())) for t in texts]))
    shares = dict(zip(["lines", "words", "triples", "next"], together[5][-4:]))
    assert shares == {"lines": 1 / 3, "words": 3 / 6, "triples": 2 / 6, "next": 3 / 6}


def test_held_out_documents_are_told_apart(spark):
    found = quality_model.quality_score_report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet")).select("doc_id", "quality")
    rows = found.filter("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.97
    assert rows[rows.quality == 1].predicted.mean() > 0.98 and rows[rows.quality == 0].predicted.mean() < 0.1


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 3.0), (None, "x", 1.0), (1, "x", 0.0), (2, "", 0.0)], "doc_id long, text string, label double")
    for labels in ([], [(1, 1)], [(1, 1), (1, 0), (2, None), (3, 1), (None, 0)]):
        trees = quality_model.train(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        scores = [r[0] for r in docs.select(quality_model.quality_of(spark, trees)(docs["text"])).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
