"""Packing documents into fixed-length token sequences along a space-filling curve.

A document's byte pairs are hashed into a count vector, which a fixed random
projection brings down to a few dimensions. The Hilbert curve through that space
gives a sort key under which similar documents are neighbours. Spark sorts the
documents by range of that key, and every task lays the tokens of its range end
to end and cuts them into sequences, so that a sequence holds related texts.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents
from feedlake.llm.text import text_bytes, text_slices

DIMENSIONS, BITS, BUCKETS = 4, 15, 1024
# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of points with integer coordinates below 2^bits.

    ``points`` has a row for each point; bits times dimensions is at most 63.
    From the highest bit down, each quadrant reflects or exchanges the axes below
    it, and the Gray code of the bits of all axes is the position.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        high, low = np.int64(1 << level), np.int64((1 << level) - 1)
        for i in range(len(axes)):
            upper = (axes[i] & high) != 0
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ flip) >> level) & 1)
    return keys


def curve_keys(texts: pa.Array) -> pa.Array:
    """The Hilbert key of each text's projected vector of byte pairs; null and one-byte texts share one key."""
    random = np.random.default_rng(5)
    bucket, directions = random.integers(0, BUCKETS, 1 << 16), random.standard_normal((BUCKETS, DIMENSIONS))
    place, i = np.zeros((len(texts), DIMENSIONS)), 0
    for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        data, offsets = text_bytes(part["text"])
        pairs = np.ndarray(max(0, len(data) - 1), "<u2", data.tobytes(), strides=(1,))
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a > 1:
                counts = np.bincount(bucket[pairs[a:b - 1]], minlength=BUCKETS).astype(float)
                place[i] = counts @ directions / np.sqrt(counts @ counts)
            i += 1
    cells = np.clip((place + 4) / 8, 0, 1) * ((1 << BITS) - 1)
    return pa.array(hilbert_keys(cells.astype(np.int64)))


def byte_bpe(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids in a byte-level BPE vocabulary, a file of base64 tokens and ranks.

    The JSON file of the same name beside it lists the added tokens, such as the
    end-of-text marker. It also serves for texts that have about a million white-space
    characters in a row, which the split pattern can't get through: the ids are the
    same, but take several times as long.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    described = os.path.splitext(path)[0] + ".json"
    with open(described, encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    quick = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> np.ndarray:
        try:
            return quick.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:
            return np.array(Tokenizer.from_file(described).encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def cut_points(begin: int, end: int, length: int) -> list[int]:
    """Where a run of tokens from ``begin`` to ``end`` is cut at multiples of ``length``, ends included."""
    return [begin, *range((begin // length + 1) * length, end, length), end]


def pack(docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 0, ranges: int | None = None) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens, with the tokens.

    ``docs`` needs doc_id and text. Each document is its text's ids and then
    ``end_id``; a null or empty text is that id alone. An added token's text in a
    document is that token. Returns for each piece:
    doc_id, start, length, ids (little-endian, 32 bits), doc_tokens, sequence_id,
    offset. Rows that repeat are packed each time. What is left at the end of a
    range of the curve is cut into sequences of a power of two, so that nothing
    is padded.

    ``vocabulary`` is the path of a token and rank file that each executor can read,
    as well as the JSON file beside it.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stop = byte_bpe(vocabulary), np.array([end_id], "<u4").tobytes()
        base, at = TaskContext.get().partitionId() << 40, 0
        # The pieces of a sequence wait until it is full: its tail may have to be cut differently.
        waiting: list[tuple] = []
        rows: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        parts = (part for b in batches for part in text_slices(b))
        for doc_id, text in ((d, t) for p in parts for d, t in zip(p["doc_id"].to_pylist(), p["text"].to_pylist())):
            ids = encode(text or "").tobytes() + stop
            n = len(ids) // 4
            cuts = cut_points(at, at + n, length)
            for a, b in zip(cuts[:-1], cuts[1:]):
                waiting.append((doc_id, a - at, b - a, ids[4 * (a - at):4 * (b - at)], n, base + a // length, a % length))
                if b % length == 0:
                    rows += waiting
                    waiting = []
            at, held = at + n, held + len(ids)
            if held > 8 << 20 and rows:
                yield batch()
                rows, held = [], 0
        # The tail: its binary digits are the lengths of its sequences.
        tail, begin, sequence = at % length, 0, base + at // length
        for size in (1 << k for k in reversed(range(length.bit_length())) if tail >> k & 1):
            for doc_id, start, n, ids, tokens, _, offset in waiting:
                a, b = max(offset, begin), min(offset + n, begin + size)
                if a < b:
                    rows.append((doc_id, start + a - offset, b - a, ids[4 * (a - offset):4 * (b - offset)], tokens,
                                 sequence, a - begin))
            begin, sequence = begin + size, sequence + 1
        if rows:
            yield batch()

    key = F.arrow_udf(curve_keys, "long")
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    along = docs.select("doc_id", "text", key(F.col("text")).alias("key"))
    along = along.repartitionByRange(ranges, "key", "doc_id").sortWithinPartitions("key", "doc_id", "text")
    return along.select("doc_id", "text").mapInArrow(
        lay, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The pieces of ``docs`` in sequences of 1024 tokens, with a checksum in place of the tokens."""
    pieces = pack(docs, vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens of the byte-level vocabulary that TOKENIZER_DIR holds."""
    return packed_pieces(documents(spark, base_dir, "doc_id", "text"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
