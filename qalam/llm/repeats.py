"""Exact removal of repeated passages, by bucket-pointer refinement of suffixes.

A byte goes if a WINDOW-byte string that covers it also starts earlier: in a
document with a smaller id, or further up in the same one.  Sorting every
suffix of a large corpus would move far more data than the text itself, so
suffixes are refined from coarse to fine, and only unsettled ones go on:

1. Every window of WINDOW bytes is filed under its least GRAM-byte gram
   (by hash), which equal windows share.  Neighbouring windows with the same
   gram form a span.  Spans are put into buckets by their gram; a bucket with
   one span is settled.
2. Each bucket is sorted by the identifiers of the grams at later offsets of
   its spans.  All but the first of equal spans are repeats as a whole.
   Only spans whose bucket also holds different spans stay open.
3. Open spans are opened up into their windows.  A window's identifier is again
   made of the gram identifiers at its later offsets, and every window but
   the first of equal ones is a repeat.

Tasks settle what they can among their own documents first and send on only
the first of equal spans or windows, so a passage that a third of all
documents share costs one row per task.  Identifiers are 64-bit hashes, in step
2 two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.llm.common import read_documents, stored

WINDOW = 100
GRAM = 32
LATER = (32, 64, WINDOW - GRAM)
BLOCK = 1 << 18
PLACE = np.uint64((1 << 20) - 1)
FLUSH = 500_000
SINGLE, SEVERAL, OPEN, REPEAT = range(4)

_rng = np.random.default_rng(99)
_BYTES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full((1 << 20) + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

Piece = tuple[int, int, bytes]


def _mix(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Block:
    """Some pieces of documents laid end to end, with the identifier of the gram at each byte."""

    def __init__(self, pieces: list[Piece]):
        data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
        sizes = np.array([len(p[2]) for p in pieces])
        ends = np.cumsum(sizes)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _POWERS[:len(data)], dtype=np.uint64)])
        self.grams = _mix((sums[GRAM:] - sums[:-GRAM]) * _INVERSES[:len(data) - GRAM + 1])
        self.first = ends - sizes
        self.ids = np.array([p[0] for p in pieces], np.int64)
        self.offsets = np.array([p[1] for p in pieces], np.int64)
        inside = np.ones(len(data), bool)
        for end in ends:
            inside[end - WINDOW + 1:end] = False
        self.inside = inside[:len(data) - WINDOW + 1]

    def window_ids(self, at: np.ndarray) -> np.ndarray:
        """Identifiers of the windows at these bytes, from the grams at their later offsets."""
        found = self.grams[at]
        for later in LATER:
            found = _mix(found * np.uint64(_BASE) + self.grams[at + later])
        return found

    def places(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document ids and byte offsets in the document."""
        piece = np.searchsorted(self.first, at, "right") - 1
        return self.ids[piece], self.offsets[piece] + at - self.first[piece]

    def spans(self) -> np.ndarray:
        """Rows (gram, span identifier, document, offset, windows) of all spans."""
        least = (self.grams & ~PLACE) | np.arange(len(self.grams), dtype=np.uint64)
        width = 1
        while 2 * width <= WINDOW - GRAM + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = WINDOW - GRAM + 1 - width
        anchor = (np.minimum(least[:len(least) - rest], least[rest:]) & PLACE).astype(np.int64)
        begins = self.inside.copy()
        begins[1:] &= (anchor[1:] != anchor[:-1]) | ~self.inside[:-1]
        at = np.flatnonzero(begins)
        inside = np.flatnonzero(self.inside)
        windows = np.diff(np.append(np.searchsorted(inside, at), len(inside)))
        shape = (windows * WINDOW + anchor[at] - at).astype(np.uint64)
        span = _mix(_mix(self.window_ids(at) * np.uint64(_BASE) + self.window_ids(at + windows - 1)) + shape)
        ids, offsets = self.places(at)
        return np.stack([self.grams[anchor[at]].view(np.int64), span.view(np.int64), ids, offsets, windows])

    def windows(self) -> np.ndarray:
        """Rows (window identifier, 0, document, offset, 1) of all windows."""
        at = np.flatnonzero(self.inside)
        ids, offsets = self.places(at)
        return np.stack([self.window_ids(at).view(np.int64), np.zeros(len(at), np.int64), ids, offsets, np.ones(len(at), np.int64)])


def _blocks(pieces: Iterator[Piece]) -> Iterator[Block]:
    held, size = [], 0
    for piece in pieces:
        if len(piece[2]) >= WINDOW:
            held.append(piece)
            size += len(piece[2])
            if size >= BLOCK:
                yield Block(held)
                held, size = [], 0
    if held:
        yield Block(held)


def whole_texts(batch: pd.DataFrame) -> Iterator[Piece]:
    """The documents of a batch, long ones in pieces that overlap by a window less one byte."""
    for doc, text in zip(batch["id"], batch["text"], strict=True):
        for start in range(0, len(text or b""), BLOCK):
            yield doc, start, text[start:start + BLOCK + WINDOW - 1]


def open_spans(batch: pd.DataFrame) -> Iterator[Piece]:
    """The bytes of the open spans of a batch."""
    for doc, text, starts, counts in zip(batch["id"], batch["text"], batch["starts"], batch["counts"], strict=True):
        if starts is not None:
            for start, count in zip(starts.tolist(), counts.tolist(), strict=True):
                yield doc, start, text[start:start + count + WINDOW - 1]


def settle(rows: np.ndarray) -> np.ndarray:
    """Add to each row what is known of it among these rows alone.

    Later ones of equal (bucket, identifier) are REPEAT.  Of a bucket with
    different identifiers one row is SEVERAL, to tell other tasks, and the rest OPEN.
    """
    state = np.full(rows.shape[1], SINGLE)
    order = np.argsort(rows[0], kind="stable")
    same = rows[0][order][1:] == rows[0][order][:-1]
    shared = order[np.append(same, False) | np.insert(same, 0, False)]
    bucket, identifier, ids, offsets = rows[:4, shared]
    order = np.lexsort((offsets, ids, identifier, bucket))
    shared, bucket, identifier = shared[order], bucket[order], identifier[order]
    old_bucket = np.insert(bucket[1:] == bucket[:-1], 0, False)[:len(bucket)]
    repeat = old_bucket & np.insert(identifier[1:] == identifier[:-1], 0, False)[:len(bucket)]
    state[shared[repeat]] = REPEAT
    other = old_bucket & ~repeat
    state[shared[other]] = OPEN
    several = np.isin(bucket, bucket[other]) & ~old_bucket
    state[shared[several]] = SEVERAL
    return np.vstack([rows, state])


def settled_rows(pieces: Callable[[pd.DataFrame], Iterator[Piece]], rows_of: Callable[[Block], np.ndarray]) -> Callable:
    """Partition function that files all pieces and settles them FLUSH rows at a time."""
    names = ["bucket", "identifier", "id", "offset", "windows", "state"]

    def frame(held: list[np.ndarray]) -> pd.DataFrame:
        rows = settle(np.concatenate(held, axis=1))
        known = rows[5] >= OPEN
        rows[0, known] = _mix(rows[2, known].view(np.uint64) * np.uint64(_BASE) + rows[3, known].view(np.uint64)).view(np.int64)
        rows[1, known] = 0
        return pd.DataFrame(dict(zip(names, rows, strict=True)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for block in _blocks(pieces(batch)):
                held.append(rows_of(block))
                size += held[-1].shape[1]
                if size >= FLUSH:
                    yield frame(held)
                    held, size = [], 0
        if held:
            yield frame(held)

    return run


SETTLED = "bucket long, identifier long, id long, offset long, windows int, state int"


def refine(settled: DataFrame) -> DataFrame:
    """Spans or windows that are repeats or still open: id, offset, windows, state.

    Buckets meet here with at most one row per task and identifier.
    """
    bucket = Window.partitionBy("bucket")
    known = settled.withColumn("before", F.lag("identifier").over(bucket.orderBy("identifier", "id", "offset"))) \
        .withColumn("several", (F.min("identifier").over(bucket) != F.max("identifier").over(bucket)) | (F.max("state").over(bucket) == SEVERAL))
    state = F.when(F.col("state") >= OPEN, F.col("state")).when(F.col("before") == F.col("identifier"), REPEAT).when(F.col("several"), OPEN)
    return known.select("id", "offset", "windows", state.alias("state")).where("state is not null")


def _by_document(spans: DataFrame) -> DataFrame:
    lists = spans.groupBy("id").agg(F.collect_list(F.struct("offset", "windows")).alias("spans"))
    return lists.select("id", F.col("spans.offset").alias("starts"), F.col("spans.windows").alias("counts"))


def cut(text: bytes, starts: np.ndarray | None, counts: np.ndarray | None) -> tuple[bytes, int, int]:
    """What is left of a text without its repeated windows, the bytes removed, and the runs they form."""
    if starts is None or not len(starts):
        return text, 0, 0
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + counts + WINDOW - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def repeated_windows(docs: DataFrame, *carried: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as (id, text, starts, counts): its bytes, and its runs of repeated windows.

    A null text is empty.  Ids must be unique whole numbers.  ``carried`` columns
    come along, so that texts are shuffled once and need no join afterwards.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"), *carried)
    spans = stored(refine(texts.select("id", "text").mapInPandas(settled_rows(whole_texts, Block.spans), SETTLED)), "repeats")
    placed = texts.repartition("id")
    opened = placed.join(_by_document(spans.where(F.col("state") == OPEN)), "id", "left")
    windows = refine(opened.mapInPandas(settled_rows(open_spans, Block.windows), SETTLED))
    repeats = spans.union(windows).where(F.col("state") == REPEAT)
    return placed.join(_by_document(repeats), "id", "left")


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest of every document without its repeated passages.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the bytes that are left.
    """
    def digest(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at, windows in zip(texts, starts, counts, strict=True):
            kept, removed, runs = cut(text, at, windows)
            rows.append((len(text), removed, runs, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = F.pandas_udf(digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    cuts = repeated_windows(read_documents(spark, base_dir))
    return cuts.select(F.col("id").alias("doc_id"), found("text", "starts", "counts").alias("cut")).select("doc_id", "cut.*")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their texts.

    Where a cut splits a character, its remaining bytes go too.  ``n_chars`` is
    brought up to date if the table has it.  A null text stays null.
    """
    def shorten(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([cut(*row)[0].decode("utf-8", "ignore") for row in zip(texts, starts, counts, strict=True)], dtype=object)

    rest = F.struct(F.col("text").isNotNull().alias("_known"), *[F.col(c) for c in docs.columns if c != "text"])
    cuts = repeated_windows(docs, rest.alias("rest"))
    text = F.pandas_udf(shorten, "string")("text", "starts", "counts")
    kept = cuts.select("rest", text.alias("kept")).withColumn("kept", F.when(F.col("rest._known"), F.col("kept")))
    columns = {c: F.col("rest").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("kept")}
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.length("kept"), F.lit(0)).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[columns[c].alias(c) for c in docs.columns])
