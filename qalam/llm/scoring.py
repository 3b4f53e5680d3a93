"""Language-model scores of documents by stupid backoff over one, two and three words.

Three words in a row that occur at least MIN_COUNT times in the corpus score
count(three words) / count(first two).  Rarer ones back off to the last two
words, count(pair) / count(first word as a first word), and those to the last
word's share of all words; each step back multiplies the score by BACKOFF.

Counts are tables partitioned by the n-gram's hash, joined to the n-grams of
the documents and summed per document.  A row per n-gram of every document
would take several times the corpus on disk, so n-grams travel packed:
documents are dealt into blocks, a block sends each of its distinct n-grams
once, in arrays by hash range, and gets their corpus counts back in the same
order.  A very common n-gram so costs one entry per block.  Hashes are sent as
the gaps between them, cut to KEPT_BITS bits below their range.  There are as many
ranges as blocks, so at any corpus size about one n-gram in 400,000 shares its
hash with another.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalam.llm.common import read_documents

BACKOFF = 0.4
MIN_COUNT = 2
BLOCK_CHARS = 1 << 22
KEPT_BITS = 40

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_START, _SINGLE, _TRIPLE = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F), np.uint64(0x2545F4914F6CDD1D)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers compressed with equal places of all numbers side by side, so that small ones take little room."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``pack`` compressed."""
    places = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(places.T).view("<u8").ravel()


class BlockGrams:
    """The distinct n-grams of a block of documents, in the order of their hashes.

    ``pair``, ``start`` and ``single`` find the n-grams of each word: it and the
    word before, the word before as a first word, and the word itself.
    ``triple`` finds those of three words, for each word but a document's first
    (``later``); a document begins with an empty word.  Hash zero, the first, stands
    for all words.
    """

    def __init__(self, docs: pa.Table):
        chunks = docs["words"].chunks
        self.n_words = np.concatenate([np.zeros(0, np.int64), *[np.diff(c.offsets.to_numpy()) for c in chunks]]).astype(np.int64)
        words = np.concatenate([np.zeros(0, np.int64), *[c.flatten().to_numpy(zero_copy_only=False) for c in chunks]]).astype(np.int64).view(np.uint64)
        first = np.zeros(len(words), bool)
        first[(np.cumsum(self.n_words) - self.n_words)[self.n_words > 0]] = True
        before = np.where(first, np.uint64(0), np.roll(words, 1))
        self.later = np.flatnonzero(~first)
        pairs = _mix(_mix(before) * _FACTOR + words)
        triples = _mix((pairs[self.later - 1] ^ _TRIPLE) * _FACTOR + words[self.later])
        keys = np.concatenate([np.zeros(1, np.uint64), pairs, _mix(before ^ _START), _mix(words ^ _SINGLE), triples])
        self.hashes, places, self.counts = np.unique(keys, return_inverse=True, return_counts=True)
        self.counts[0] = len(words)
        n = len(words)
        self.pair, self.start, self.single, self.triple = np.split(places[1:], [n, 2 * n, 3 * n])


def send_grams(ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Function giving a block's distinct n-grams and their counts, packed for each range of hashes."""
    cut = np.uint64(max(0, 64 - KEPT_BITS - ranges.bit_length()))

    def run(docs: pa.Table) -> pa.Table:
        grams = BlockGrams(docs)
        place = ((grams.hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        starts = np.flatnonzero(np.insert(place[1:] != place[:-1], 0, True))
        hashes = grams.hashes >> cut
        gaps = np.diff(hashes, prepend=np.uint64(0))
        gaps[starts] = hashes[starts]
        parts = list(zip(starts, np.append(starts[1:], len(place)), strict=True))
        return pa.table({
            "block": pa.array(np.full(len(starts), docs["block"][0].as_py()), pa.int64()),
            "range": pa.array(place[starts].astype(np.int64)),
            "size": pa.array([b - a for a, b in parts], pa.int32()),
            "gaps": pa.array([pack(gaps[a:b]) for a, b in parts], pa.binary()),
            "counts": pa.array([pack(grams.counts[a:b]) for a, b in parts], pa.binary()),
        })
    return run


def count_range(sent: pa.Table) -> pa.Table:
    """Corpus counts of a range of hashes, in the order in which each block sent them."""
    sizes = sent["size"].to_pylist()
    hashes = np.concatenate([np.cumsum(unpack(g, n), dtype=np.uint64) for g, n in zip(sent["gaps"].to_pylist(), sizes, strict=True)])
    counts = np.concatenate([unpack(c, n) for c, n in zip(sent["counts"].to_pylist(), sizes, strict=True)])
    _, places = np.unique(hashes, return_inverse=True)
    totals = np.bincount(places, counts).astype(np.int64)[places]
    packed = [pack(part) for part in np.split(totals, np.cumsum(sizes)[:-1])]
    return pa.table({"block": sent["block"], "range": sent["range"], "size": sent["size"], "totals": pa.array(packed, pa.binary())})


def score_block(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Mean log score of each document of a block, from the corpus counts of its n-grams."""
    grams = BlockGrams(docs)
    known = known.sort_by("range")
    totals = np.concatenate([unpack(t, n) for t, n in zip(known["totals"].to_pylist(), known["size"].to_pylist(), strict=True)]).astype(np.float64)
    pair, triple = totals[grams.pair], totals[grams.triple]
    scores = np.where(pair >= MIN_COUNT, pair / totals[grams.start], BACKOFF * totals[grams.single] / totals[0])
    scores[grams.later] = np.where(triple >= MIN_COUNT, triple / pair[grams.later - 1], BACKOFF * scores[grams.later])
    sums = np.bincount(np.repeat(np.arange(len(grams.n_words)), grams.n_words), np.log(scores), len(grams.n_words))
    none = grams.n_words == 0
    return pa.table({"id": docs["id"], "n_words": pa.array(grams.n_words), "score": pa.array(sums / np.maximum(grams.n_words, 1), mask=none)})


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, score): the mean log score of a document's words.

    Null texts and texts without words have no words and a null score.
    Repeated rows are scored each.
    """
    chars = docs.agg(F.sum(F.length(text_col).cast("long"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    block = F.pmod(F.xxhash64(id_col), F.lit(blocks))
    hashed = "transform(regexp_extract_all(lower(coalesce(text, '')), '[\\\\p{L}\\\\p{N}]+', 0), w -> xxhash64(w))"
    placed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), block.alias("block")).repartition("block") \
        .select("id", "block", F.expr(hashed).alias("words"))
    sent = placed.groupBy("block").applyInArrow(send_grams(blocks), "block long, range long, size int, gaps binary, counts binary")
    known = sent.groupBy("range").applyInArrow(count_range, "block long, range long, size int, totals binary")
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()), T.StructField("score", T.DoubleType())])
    return placed.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score_block, schema).withColumnRenamed("id", id_col)


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backoff score of every document against counts over all documents."""
    return backoff_scores(read_documents(spark, base_dir))
