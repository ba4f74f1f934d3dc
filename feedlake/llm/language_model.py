"""Perplexity under an interpolated modified Kneser-Ney bigram model of the corpus.

Tasks count words and pairs of words as arrays of hashes; Spark deals these out
by hash range and sums them. Each range becomes a file of sorted hashes with
counts in the shared folder. Workers that score texts map the files into memory
and look up the sorted hashes of a whole batch at once, so that a model larger
than a worker's memory does no harm.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, in_fold, stored_table
from feedlake.llm.text import text_slices, word_hashes
from feedlake.session import scratch_path

# The token after each text, and before each first word.
END = np.uint64(0x5BD1E995_9E3779B9)
TASK_TOKENS, BATCH_BYTES = 4 << 20, 8 << 20
WORDS, PAIRS, FOLLOWERS, LEADERS = range(4)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and where each text's tokens begin and the last's end."""
    hashes, bounds = word_hashes(texts)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def pair_keys(hashes: np.ndarray) -> np.ndarray:
    """A key of each token with the one before it: 32 bits of either hash.

    The second word's first three bits lead, so that the pairs of a very common
    first word are dealt out to eight places in the order of keys.
    """
    word = hashes >> np.uint64(32)
    before = np.concatenate([[END >> np.uint64(32)], word[:-1]]).astype(np.uint64)
    return (word >> np.uint64(29)) << np.uint64(61) | before << np.uint64(29) | word & np.uint64((1 << 29) - 1)


def first_word(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(29) & np.uint64(0xFFFFFFFF)


def second_word(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(61)) << np.uint64(29) | keys & np.uint64((1 << 29) - 1)


def sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, and the sum of each array of values for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(keys) else v for v in values)


def planes(values: np.ndarray) -> bytes:
    """Bytes of the values by significance, which Spark's compression shrinks well when they are sorted."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


TABLES = "kind int, part int, keys binary, a binary, b binary, c binary"


def table_rows(kind: int, keys: np.ndarray, values: tuple[np.ndarray, ...], parts: int, bits: int) -> list[tuple]:
    """Sorted keys with up to three values each, as a row for each part of the key range."""
    edges = np.searchsorted(keys >> np.uint64(bits - parts.bit_length() + 1), np.arange(parts + 1))
    return [(kind, p, planes(keys[a:b]), *(planes(v[a:b].astype(np.int64)) for v in values), *[None] * (3 - len(values)))
            for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["kind", "part", "keys", "a", "b", "c"])


def count_tokens(parts: int):
    """Counts of words and pairs of words in the texts of a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        slices = (part for b in batches for part in text_slices(b))
        for part in chain(slices, [None]):
            if part is not None:
                held.append(tokens(part["text"])[0])
            if held and (part is None or sum(map(len, held)) >= TASK_TOKENS):
                hashes = np.concatenate(held)
                for kind, keys in ((WORDS, hashes), (PAIRS, pair_keys(hashes))):
                    distinct, n = np.unique(keys, return_counts=True)
                    yield as_batch(table_rows(kind, distinct, (n,), parts, 64))
                held = []

    return count


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write to a name of its own and rename, so that a repeated task does no harm."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    own = f"{path}/{name}-{os.urandom(6).hex()}"
    with files.open_output_stream(own) as out:
        out.write(np.ascontiguousarray(values))
    files.move(own, f"{path}/{name}")


def map_array(folder: str, name: str, kind: type) -> np.ndarray:
    """The array in memory-mapped form; from remote storage through a local file without a name."""
    files, path = fs.FileSystem.from_uri(folder)
    size = files.get_file_info(f"{path}/{name}").size
    if not size:
        return np.zeros(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with files.open_input_stream(f"{path}/{name}") as source, tempfile.TemporaryFile() as copy:
        while chunk := source.read(8 << 20):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, kind, "r")


def merge_counts(folder: str, parts: int):
    """Sum one range of words or pairs. Pairs go to a file, and what they say of each word goes on."""

    def merge(table: pa.Table) -> pa.Table:
        kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
        read = lambda c, t: np.concatenate([from_planes(x.as_py(), t) for x in table[c]])
        keys, n = sums(read("keys", np.uint64), read("a", np.int64))
        if kind == WORDS:
            return pa.Table.from_batches([as_batch(table_rows(WORDS, keys, (n,), parts, 64))])
        many = np.flatnonzero(n >= 255)
        write_array(folder, f"pairs-{part}.keys", keys)
        write_array(folder, f"pairs-{part}.counts", np.minimum(n, 255).astype(np.uint8))
        write_array(folder, f"pairs-{part}.many", np.stack([many, n[many]]))
        followers = sums(first_word(keys), *(x.astype(np.int64) for x in (n == 1, n == 2, n > 2)))
        leaders = sums(second_word(keys), np.ones(len(keys), np.int64))
        rows = table_rows(FOLLOWERS, followers[0], followers[1:], parts, 32) + table_rows(LEADERS, leaders[0], leaders[1:], parts, 32)
        # How many pairs occur once, twice, three and four times.
        rows.append((PAIRS, part, None, *(planes(np.array([x], np.int64)) for x in ((n == 1).sum(), (n == 2).sum())),
                     planes(np.array([(n == 3).sum(), (n == 4).sum()], np.int64))))
        return pa.Table.from_batches([as_batch(rows)])

    return merge


def write_words(folder: str):
    """Write one range of words: hash, count, count of its short hash, words before it, words after it by count."""

    def write(table: pa.Table) -> pa.Table:
        kinds, part = np.array(table["kind"]), table["part"][0].as_py()
        read = lambda kind, c, t: np.concatenate(
            [np.zeros(0, t), *(from_planes(table[c][int(i)].as_py(), t) for i in np.flatnonzero(kinds == kind))])
        keys, n = read(WORDS, "keys", np.uint64), read(WORDS, "a", np.int64)
        short, total = sums(keys >> np.uint64(32), n)
        place = np.searchsorted(short, keys >> np.uint64(32))
        columns = [n, total[place]]
        leaders = sums(read(LEADERS, "keys", np.uint64), read(LEADERS, "a", np.int64))
        followers = sums(read(FOLLOWERS, "keys", np.uint64), *(read(FOLLOWERS, c, np.int64) for c in "abc"))
        for ids, *values in (leaders, followers):
            at = np.minimum(np.searchsorted(ids, keys >> np.uint64(32)), max(0, len(ids) - 1))
            columns += [v[at] for v in values]
        write_array(folder, f"words-{part}.keys", keys)
        write_array(folder, f"words-{part}.values", np.stack(columns, 1).astype(np.int64))
        by_count = [int((leaders[1] == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table({k: [v] for k, v in zip(("n", "v", "l", "d1", "d2", "d3", "d4"),
                                                (int(n.sum()), len(keys), int(leaders[1].sum()), *by_count))})

    return write


def discounts(n: list[int]) -> list[float]:
    """What is taken from counts of 1, 2, and 3 or more, given how many things occur 1 to 4 times."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    raw = [k + 1 - (k + 2) * y * n[k + 1] / n[k] if n[k] else (k + 1) / 2 for k in range(3)]
    return [min(max(d, 0.05), k + 0.95) for k, d in enumerate(raw)]


@dataclass(frozen=True)
class Model:
    """Where the counts of a trained model are, and its totals."""

    folder: str
    parts: int
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: list[float]
    word_discounts: list[float]
    left_for_unseen: float


def train(docs: DataFrame) -> Model:
    """Count the words and pairs of all texts of ``docs`` and store the model in the shared folder."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "ngrams")
    parts = 1 << max(3, (2 * docs.rdd.getNumPartitions()).bit_length())
    counted = docs.select("text").mapInArrow(count_tokens(parts), TABLES)
    merged = stored_table(counted.groupBy("kind", "part").applyInArrow(merge_counts(folder, parts), TABLES), "ngram-counts")
    pairs = merged.filter(F.col("kind") == PAIRS).select("a", "b", "c").toArrow().to_pylist()
    of_pairs = np.sum([[*np.frombuffer(r["a"], np.int64), *np.frombuffer(r["b"], np.int64), *from_planes(r["c"], np.int64)]
                       for r in pairs] or [[0] * 4], axis=0)
    names = ("n", "v", "l", "d1", "d2", "d3", "d4")
    words = merged.filter(F.col("kind") != PAIRS).groupBy("part").applyInArrow(
        write_words(folder), ", ".join(f"{c} long" for c in names))
    n, v, leaders, *of_words = (x or 0 for x in words.agg(*(F.sum(c) for c in names)).first())
    low = discounts(of_words)
    spared = low[0] * of_words[0] + low[1] * of_words[1] + low[2] * (v - of_words[0] - of_words[1])
    return Model(folder, parts, n, v, leaders, discounts([int(x) for x in of_pairs]), low, spared / leaders if leaders else 1.0)


class Lookup:
    """The memory-mapped counts of a model."""

    def __init__(self, model: Model) -> None:
        self.model, self.files = model, {}

    def _part(self, kind: str, part: int) -> tuple[np.ndarray, ...]:
        if (kind, part) not in self.files:
            try:
                keys = map_array(self.model.folder, f"{kind}-{part}.keys", np.uint64)
            except FileNotFoundError:
                keys = np.zeros(0, np.uint64)
            rest = () if not len(keys) else (map_array(self.model.folder, f"{kind}-{part}.values", np.int64).reshape(-1, 6),) \
                if kind == "words" else (map_array(self.model.folder, f"{kind}-{part}.counts", np.uint8),
                                         np.array(map_array(self.model.folder, f"{kind}-{part}.many", np.int64)).reshape(2, -1))
            self.files[kind, part] = (keys, *rest)
        return self.files[kind, part]

    def find(self, kind: str, wanted: np.ndarray) -> np.ndarray:
        """The values of sorted distinct keys; 0 where a key is unknown."""
        found = np.zeros((len(wanted), 6) if kind == "words" else len(wanted), np.int64)
        shift = np.uint64(65 - self.model.parts.bit_length())
        edges = np.searchsorted(wanted >> shift, np.arange(self.model.parts + 1))
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            keys, *values = self._part(kind, part) if a < b else (wanted[:0],)
            if not len(keys):
                continue
            at = np.minimum(np.searchsorted(keys, wanted[a:b]), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == wanted[a:b])
            got = values[0][at[hit]].astype(np.int64)
            if kind == "pairs":
                many = got == 255
                got[many] = values[1][1][np.searchsorted(values[1][0], at[hit][many])]
            found[a + hit] = got
        return found

    def log_probabilities(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For tokens that begin after an END: log10 probability of each, and its count in training."""
        m = self.model
        distinct, place = np.unique(np.append(hashes, END), return_inverse=True)
        count, total, leaders, once, twice, more = self.find("words", distinct).T
        taken = np.array([0.0, *m.word_discounts])
        low = (leaders - taken[np.minimum(leaders, 3)]) / max(1, m.n_pairs) + m.left_for_unseen / (m.n_words + 1)
        high = np.array([0.0, *m.pair_discounts])
        left = np.where(total > 0, (high[1] * once + high[2] * twice + high[3] * more) / np.maximum(total, 1), 1.0)
        word, before = place[:-1], np.concatenate([place[-1:], place[:-2]])
        pairs, pair = np.unique(pair_keys(hashes), return_inverse=True)
        n = self.find("pairs", pairs)
        seen = (n - high[np.minimum(n, 3)])[pair] / np.maximum(total[before], 1)
        return np.log10(seen + left[before] * low[word]), count[word]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Each text's log10 probabilities: doc_id, n_tokens, n_known, base_score, score.

    The end of a text is a token. ``base_score`` is that of single words with one
    added to each count. Null and empty texts are an end alone. Rows that repeat
    are scored each time.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(model)
        for batch in (part for b in batches for part in text_slices(b, most=BATCH_BYTES)):
            hashes, bounds = tokens(batch["text"])
            logs, count = lookup.log_probabilities(hashes)
            base = np.log10(count + 1) - math.log10(model.n_tokens + model.n_words + 1)
            of_text = lambda x: np.add.reduceat(x, bounds[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(of_text((count > 0).astype(np.int64))),
                 pa.array(of_text(base)), pa.array(of_text(logs))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def perplexity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them; the rest is held out by id."""
    docs = documents(spark, base_dir, "doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model = train(docs.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
