"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from feedlake.llm import spelling


def plain_distance_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [x for x in counts if plain_distance_one(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None


@pytest.mark.parametrize("letters", ["ab", "abcdeéÿ", "abcdefghijklmnopqrstuvwxyz"])
def test_variants_equal_comparing_all_pairs(spark, letters):
    chance = random.Random(len(letters))
    # Made-up words, most of them one or two random changes away from another.
    words = {"".join(chance.choice(letters) for _ in range(chance.randint(5, 9))) for _ in range(60)}
    for w in [*words, *words]:
        at = chance.randrange(len(w))
        words.add(w[:at] + chance.choice(["", chance.choice(letters), w[at] + chance.choice(letters)]) + w[at + 1:])
    counts = {w: int(chance.paretovariate(0.5)) % 100_000 + 1 for w in words if len(w) >= 5}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_variants(counts))


def test_words_are_runs_of_letters(spark):
    texts = [None, "", "...", "Éclair eclair ÉCLAIR", "don't_stop1now×over÷Ÿĳabcde", "Straße " * 3, "x" * 300_000, "퟿abcdé😀fghij\n"]
    docs = spark.createDataFrame([(i if i else None, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 5)
    rows = spelling.vocabulary(spelling.letter_runs(docs), least_count=1).collect()
    assert {r["word"]: r["n"] for r in rows} == plain
    assert [r["word"] for r in spelling.vocabulary(spelling.letter_runs(docs)).collect()] == ["straße"]


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
