"""Packing, near duplicates, language model, neighbours, toxicity and languages against plain computations."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from feedlake.llm import common, graph, language_model, languages, neighbours, overlap_join, packing, text, toxicity

ODD = [None, "", " \n\t", "One", "one two", "Don't  stop now \x1c 12.5%\n\n", "é" * 500, "a b c a b c"]


def documents(spark, texts, **more):
    names = list(more)
    rows = [(i, t, *(more[n][i] for n in names)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))


def invented(chance, n, vocabulary=400):
    return " ".join(f"w{int(chance.paretovariate(0.7)) % vocabulary}" for _ in range(n))


def plain_words(t):
    return re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))


def test_word_hashes_tell_words_apart():
    texts = ODD + ["Word " * 70000, "x" * 600000 + " y"]
    hashes, bounds = text.word_hashes(pa.array(texts))
    words = [w for t in texts for w in plain_words(t)]
    assert list(np.diff(bounds)) == [len(plain_words(t)) for t in texts]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    sliced = pa.array(texts).slice(3, 3)
    assert text.word_hashes(sliced)[0].tolist() == hashes[bounds[3]:bounds[6]].tolist()


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packed_pieces_give_back_every_token(spark):
    from tokenizers import Tokenizer

    folder, chance = os.environ["TOKENIZER_DIR"], random.Random(1)
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ODD + [invented(chance, chance.randint(1, 900)) for _ in range(60)]
    # Made-up texts that hold the end-of-text marker.
    texts += ["<|endoftext|>", "one  <|endoftext|> two<|endoftext|><|endoftext|>\n\n three <|endoftext", "<|ENDOFTEXT|>"]
    texts += [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b"]
    pieces = packing.pack(documents(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), 256, ranges=3).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(own.ids) == ids.tobytes() and (own.doc_tokens == len(ids)).all()
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    assert pieces.doc_id.nunique() == len(texts)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes)
    assert packing.pack(documents(spark, []), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_components_of_random_edges(spark):
    chance = random.Random(2)
    edges = [(chance.randrange(300), chance.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(60)]
    parent = {v: v for e in edges for v in e}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {v: root(v) for v in parent}


def edited(chance, words, n):
    words = list(words)
    for _ in range(n):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10 ** 9)}"
    return " ".join(words)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, size, percent):
    chance, texts = random.Random(3), list(ODD)
    for length in (8, 9, 12, 30, 60, 150, 400, 1500):
        for _ in range(6):
            base = [f"w{chance.randrange(10 ** 6)}" for _ in range(length)]
            texts += [" ".join(base).upper(), " ".join(base)]
            texts += [edited(chance, base, chance.randint(1, max(1, length // 25))) for _ in range(5)]
            texts += [" ".join(base + [f"more{k}" for k in range(length // 10)])]
            texts += [" ".join(base + [f"more{k}" for k in range(length // 5)])]
    passage = [f"p{i}" for i in range(60)]
    texts += [" ".join(passage + [f"own{i}_{k}" for k in range(12)]) for i in range(80)]
    chance.shuffle(texts)
    sets = []
    for t in texts:
        w = plain_words(t)
        sets.append(set(zip(*(w[k:] for k in range(size)))) if len(w) >= size else {tuple(w)} if w else set())
    least = list(range(len(texts)))

    def root(v):
        while least[v] != v:
            v = least[v]
        return v

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                least[y] = x
    expected = [(i, len(s), root(i)) for i, s in enumerate(sets)]
    docs = documents(spark, texts)
    near = lambda: sorted(tuple(r) for r in overlap_join.near_duplicates(docs, size, percent).select("doc_id", "n_shingles", "component_id").collect())
    assert near() == expected
    # The same in blocks of a few texts.
    monkeypatch.setattr(overlap_join, "BLOCK_TEXTS", 4)
    assert near() == expected
    kept = sorted(r.doc_id for r in overlap_join.distinct_documents(docs.union(docs), size, percent).collect())
    assert kept == sorted(i for i, _, c in expected if i == c)
    assert overlap_join.near_duplicates(documents(spark, []), size, percent).count() == 0


def test_near_duplicates_store_less_than_the_texts(spark, tmp_path, monkeypatch):
    chance = random.Random(8)
    texts = [" ".join(f"w{chance.randrange(10 ** 6)}" for _ in range(300)) for _ in range(300)]
    monkeypatch.setattr(common, "scratch_path", lambda _, name: str(tmp_path / name))
    assert overlap_join.distinct_documents(documents(spark, texts + texts[:9]), 5, 80).count() == 300
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts)) / 10


def test_curve_keys_take_little_memory_beside_the_texts():
    texts = pa.array([f"{i} " * 50_000 for i in range(100, 400)])
    tracemalloc.start()
    packing.curve_keys(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < texts.nbytes / 2


def test_language_model_matches_a_plain_one(spark):
    chance = random.Random(4)
    texts = ODD + [invented(chance, chance.randint(1, 300)) for _ in range(150)]
    tokens = [[*plain_words(t), "</s>"] for t in texts]
    learned = tokens[:120]
    counts = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip(["</s>", *t], t))
    leaders, after = Counter(w for _, w in pairs), defaultdict(Counter)
    for (v, _), n in pairs.items():
        after[v][min(n, 3)] += 1
    high = [0, *language_model.discounts([Counter(pairs.values())[k] for k in (1, 2, 3, 4)])]
    low = [0, *language_model.discounts([Counter(leaders.values())[k] for k in (1, 2, 3, 4)])]
    spared = sum(low[min(n, 3)] for n in leaders.values()) / len(pairs)

    def probability(v, w):
        single = (leaders[w] - low[min(leaders[w], 3)]) / len(pairs) + spared / (len(counts) + 1)
        left = sum(high[k] * n for k, n in after[v].items()) / counts[v] if counts[v] else 1
        return (pairs[v, w] - high[min(pairs[v, w], 3)]) / max(1, counts[v]) + left * single

    assert math.isclose(sum(probability("w1", w) for w in [*counts, "unseen"]), 1)
    docs = documents(spark, texts)
    model = language_model.train(docs.filter("doc_id < 120"))
    assert (model.n_tokens, model.n_words) == (sum(counts.values()), len(counts))
    for r in language_model.score(docs, model).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        base = sum(math.log10((counts[w] + 1) / (model.n_tokens + model.n_words + 1)) for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(probability(v, w)) for v, w in zip(["</s>", *own], own)), rel_tol=1e-9)
    nothing = language_model.train(docs.filter("doc_id < 0"))
    assert [math.isfinite(r.score) for r in language_model.score(docs, nothing).collect()] == [True] * len(texts)


def test_neighbours_reach_recall_and_break_ties_by_id(spark):
    random_state = np.random.default_rng(5)
    centres = random_state.standard_normal((12, 16))
    vectors = centres[random_state.integers(0, 12, 3000)] + random_state.standard_normal((3000, 16)) * 0.7
    vectors[100:160] = vectors[100]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, []), (9040, [0.0] * 16), (9060, [float("nan")] * 16), (9080, [None] + [1.0] * 15), (9100, [1.0] * 5), rows[40]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).toPandas()
    exact, hits = vectors.astype(np.float32).astype(float), 0
    for q in range(0, 3000, 20):
        scores = exact @ exact[q]
        truth = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != q][:10]
        own = found[found.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, scores[own.vec_id])
        assert list(zip(-own.score, own.vec_id)) == sorted(zip(-own.score, own.vec_id))
        hits += len(set(truth) & set(own.vec_id))
    assert found.query_id.nunique() == 150 and hits >= 0.9 * 1500
    few = neighbours.nearest(spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]
    assert neighbours.nearest(table.filter("false"), F.lit(True)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    chance = random.Random(6)
    # Words that stand for insults in this made-up language.
    bad, texts, labels = ["grumf", "snarg", "blorp"], [], []
    for i in range(1200):
        words = invented(chance, chance.randint(5, 200), 5000).split()
        labels.append(int(i % 5 == 0))
        for _ in range(2 * labels[-1]):
            words.insert(chance.randrange(len(words)), chance.choice(bad))
        texts.append(" ".join(words))
    docs = documents(spark, texts, lang=["xx"] * len(texts)).withColumn("label", F.element_at(F.array(*map(F.lit, labels)), F.col("doc_id").cast("int") + 1))
    of_text = toxicity.toxicity_of(spark, toxicity.train(docs, docs.filter("doc_id < 800")))
    scores = [r[0] for r in docs.orderBy("doc_id").select(of_text(F.col("text"))).collect()]
    right = [(s >= 0.5) == bool(y) for s, y in zip(scores[800:], labels[800:])]
    assert sum(right) >= 0.95 * len(right)
    odd = [r[0] for r in documents(spark, ODD).select(of_text(F.col("text"))).collect()]
    assert all(0 <= s < 0.5 for s in odd)
    assert toxicity.train(docs, docs.filter("label = 0")) is None


def test_toxicity_learns_from_every_labelled_text(spark):
    # One made-up insult for each group of 40 texts: a word that no other group can teach.
    texts = [f"calm{i % 7} words{i % 11} here" + (f" insult{i // 40}" if i % 2 else "") for i in range(12_000)]
    docs = documents(spark, texts, lang=["xx"] * len(texts)).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    of_text = toxicity.toxicity_of(spark, toxicity.train(docs, docs))
    found = documents(spark, [f"calm1 words1 here insult{k}" for k in range(300)] + ["calm1 words1 here"]).select(of_text(F.col("text")))
    scores = [r[0] for r in found.collect()]
    assert min(scores[:300]) >= 0.5 > scores[300]


def test_languages_on_held_out_texts(spark):
    chance, texts, names = random.Random(7), [], []
    syllables = {"aa": ["ka", "lo", "mi", "ré"], "bb": ["st", "er", "un", "ö"], "cc": ["что", "не", "да", "ка"]}
    for i in range(600):
        names.append(list(syllables)[i % 3])
        texts.append(" ".join("".join(chance.choices(syllables[names[-1]], k=3)) for _ in range(chance.randint(2, 50))))
    classifier = languages.train(documents(spark, texts[:400], lang=names[:400]))
    got = [r.guess for r in languages.identify(documents(spark, texts[400:]), classifier).orderBy("doc_id").collect()]
    assert sum(g.lang_pred == n for g, n in zip(got, names[400:])) >= 195 and all(0 <= g.score <= 1 for g in got)
    odd = [r.guess.lang_pred for r in languages.identify(documents(spark, [None, "", "12 !", "ka"]), classifier).orderBy("doc_id").collect()]
    assert odd[:3] == ["und"] * 3 and odd[3] in syllables
    assert languages.train(documents(spark, texts[:5], lang=[None] * 5)) is None


def test_language_sample_takes_equal_shares_and_each_text_once(spark):
    texts = [f"text {i}" for i in range(6000)] + ["copy"] * 3000 + ["rare one", "rare two"]
    names = ["aa"] * 4000 + ["bb"] * 5000 + ["cc"] * 2
    rows = languages.labelled_sample(documents(spark, texts, lang=names).select("text", "lang"), 900).collect()
    counts = Counter(r.lang for r in rows)
    assert len({(r.lang, r.text) for r in rows}) == len(rows) and counts["cc"] == 2
    assert 240 <= counts["aa"] <= 360 and 70 <= counts["bb"] <= 180
