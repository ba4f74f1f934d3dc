"""Mixing, line removal, quality rules and sharding over small tables made up for the tests."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.llm import boilerplate, mixing, quality, sharding

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, target int"


def table(spark, rows):
    """Documents (doc_id, text, source) with more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), -1, "mine", 7) for i, t, s in rows], COLUMNS)


def words(n, name):
    return " ".join(f"{name}{i}" for i in range(n))


ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t", None), (None, "x y z", None), (5, "same text", "b"), (5, "same text", "b"),
       (6, "same text", None), (7, "é ü " * 3000, "c")]


def test_mix_reaches_targets_and_repeats_the_draw(spark):
    rows = [(i, words(1 + i % 9, f"w{i}_"), "abcd"[min(3, i % 7)]) for i in range(800)]
    docs = table(spark, rows)
    drawn = mixing.draw(docs, lambda t: F.size(mixing.words(t)), mixing.symbol_quality, [5.0, 2.0, 1.0])
    assert drawn.columns == [*docs.columns, "_mix"]
    mixed = drawn.select("doc_id", "source", "_mix.*").toPandas()
    again = drawn.select("doc_id", "source", "_mix.*").toPandas()
    assert mixed.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    by = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby("source").agg(
        own=("size", "sum"), said=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by.own == by.said).all() and abs(by.target.sum() - 1.5 * by.own.sum()) < 1e-6
    assert ((by.taken - by.target).abs() <= 5).all() and (by.target <= 2 * by.own + 1e-9).all()
    # a to d weigh 5, 2, 1, 5: sources below twice their size have the same words per weight.
    free = by[by.target < 2 * by.own - 1e-6]
    per_weight = free.target / [dict(zip("abcd", (5, 2, 1, 5)))[s] for s in free.index]
    assert per_weight.max() - per_weight.min() < 1e-6


def test_mix_prefers_quality(spark):
    weights = {"clean text here": 1.0, "a#": 0.25, "####": 0.05}
    got = spark.createDataFrame([(t,) for t in weights], "text string").select("text", mixing.symbol_quality(F.col("text"))).collect()
    assert {r[0]: round(r[1], 6) for r in got} == weights


def test_native_operators_take_odd_rows_and_empty_tables(spark):
    docs = table(spark, ODD)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs).filter("doc_id = 7").count() in (1, 2)
    assert boilerplate.cleaned_documents(docs).select(docs.columns).count() == len(ODD)
    judged = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(judged) == 7 and judged[1].n_words == judged[2].n_words == judged[3].n_words == 0
    assert judged[7].n_words == 3000 and judged[7].word_chars == 9000 and judged[7].base_failed
    placed = sharding.shard_documents(docs, 3).collect()
    assert len(placed) == len(ODD)
    assert len({r.shard for r in placed if r.doc_id in (5, 6)}) == 1
    empty = table(spark, [])
    for frame in (mixing.mixed_documents(empty), boilerplate.cleaned_documents(empty), quality.judge(empty), sharding.shard_documents(empty)):
        assert frame.count() == 0


def test_lines_on_many_sites_go_and_copies_stay_whole(spark):
    notice, own = "All  rights reserved.", lambda i: f"text {i} one\n\ntext {i} two"
    rows = [(i, f"{own(i)}\n{notice.upper() if i % 2 else notice}", f"s{i % 8}") for i in range(40)]
    rows += [(100 + i, "a copied page\nof two lines", f"s{i}") for i in range(8)]
    rows += [(200 + i, f"{own(200 + i)}\nnear the limit", f"s{i % 4}") for i in range(20)]
    licence = "\n".join(words(30, f"licence{k}_") for k in range(9))
    rows += [(300 + i, f"{licence}\n\nown {i}", f"s{i}") for i in range(8)]
    got = {r.doc_id: (r.text, r._removed) for r in boilerplate.remove_boilerplate(table(spark, rows), min_sites=5).collect()}
    assert all(got[i] == (own(i), 1) for i in range(40))
    assert all(got[100 + i] == ("a copied page\nof two lines", 0) for i in range(8))
    assert all(got[200 + i][1] == 0 for i in range(20))
    assert all(got[300 + i] == (f"\nown {i}", 9) for i in range(8))


def test_quality_measures_match_a_plain_count_and_repeated_pages_go(spark):
    menu = "\n".join(words(20, f"menu{k}_") for k in range(4))
    texts = [words(60, "a"), words(30, "b") + " " + words(30, "b"), "x y x y x y z\n\nsame\nsame\n# $", "one two three one two three"]
    rows = [(i, t, "h") for i, t in enumerate(texts)] + [(100 + i, f"{menu}\nown{i}", "h") for i in range(30)]
    rows += [(200 + i, f"{menu}\nown{i}", "other") for i in range(5)]
    got = {r.doc_id: r for r in quality.judge(table(spark, rows)).collect()}
    for i, text in enumerate(texts):
        w = text.split()
        counts, covered = Counter(zip(w, w[1:], w[2:])), set()
        for k, gram in enumerate(zip(w, w[1:], w[2:])):
            covered |= {k, k + 1, k + 2} if counts[gram] > 1 else set()
        lines = [x for x in text.split("\n") if x.strip()]
        assert tuple(got[i])[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    assert got[0].kept and got[1].base_failed
    assert not any(got[100 + i].kept for i in range(30)) and all(got[200 + i].kept for i in range(5))


def test_repeated_lines_leave_the_text_and_what_remains_is_judged(spark):
    menu = words(20, "menu")
    rows = [(i, f"{menu}\n\n{words(45 + i, f'own{i}_')}", "h") for i in range(12)] + [(100, menu, "other"), (101, None, "h")]
    got = {r.doc_id: r for r in quality.judge(table(spark, rows)).collect()}
    for i in range(12):
        assert got[i].text == "\n" + words(45 + i, f"own{i}_") and got[i].n_words == 65 + i
        assert not got[i].base_failed and got[i].kept == (i >= 5)
    assert got[100].text == menu and got[101].text is None


@pytest.mark.parametrize("sizes,capacity", [([7, 5, 4, 3, 1], 10), ([10, 10], 10), ([6, 6, 6, 4, 4, 4], 10)])
def test_best_fit_fills_bins_tightly(sizes, capacity):
    place = sharding.best_fit_decreasing(sizes, capacity)
    loads = Counter()
    for size, bin_id in zip(sizes, place):
        loads[bin_id] += size
    assert max(loads.values()) <= capacity and len(loads) == -(-sum(sizes) // capacity)


def test_bins_match_a_plain_search():
    import random

    chance = random.Random(0)
    sizes = sorted((chance.randint(1, 50) for _ in range(300)), reverse=True)
    free, plain = [], []
    for size in sizes:
        fits = [(f, b) for b, f in enumerate(free) if f >= size]
        if not fits:
            free.append(100)
        bin_id = min(fits)[1] if fits else len(free) - 1
        free[bin_id] -= size
        plain.append(bin_id)
    assert sharding.best_fit_decreasing(sizes, 100) == plain


def test_shards_are_near_equal_and_keep_equal_texts_together(spark):
    rows = [(i, words(1 + i * 7 % 40, f"t{i}_"), "a") for i in range(3000)] + [(5000 + i, "copied " * 20, "a") for i in range(200)]
    placed = sharding.shard_documents(table(spark, rows), 10).toPandas()
    loads = placed.groupby("shard")["size"].sum()
    assert len(loads) == 10 and loads.max() - loads.min() < 0.02 * loads.mean()
    assert placed[placed.doc_id >= 5000].shard.nunique() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard").slot)
