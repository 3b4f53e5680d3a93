"""SentencePiece encoding and decoding by a parallel max-plus scan.

A text is cut into the vocabulary pieces with the highest total score; of equal
ones, the way whose last piece is longest, then the one before it, and so on.
Giant texts are worked on in chunks, which spread over many tasks.  A
piece may cross a chunk's border, so each chunk first yields a matrix: the best
score from every way to enter it to every way to leave it, counted in characters
taken by the crossing piece.  Matrices combine associatively under (max, +).
The combined scores fix where the best path crosses each border, and then
every chunk traces its own part of the path.  Where chunks begin makes no
difference to the result.

No piece reaches across two characters that stand together in no piece, such as
the end of a word and the space after it.  There all paths meet, so the
stretches between such places are solved one by one, and short ones only once.
Scores are whole steps, which makes sums exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from qalam.llm.common import read_documents

CHUNK = 1 << 14
CHUNKS_IN_A_TASK = 16
CHARS_AT_ONCE = 1 << 20
SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNKNOWN_PENALTY = 10.0
STEPS = 1 << 16
NEVER = -(1 << 61)
REMEMBERED, REMEMBERED_LENGTH, SOLVED_AT_ONCE = 500_000, 40, 10_000


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA77)) >> np.uint32(12)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _step(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings from those without their last characters."""
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes + np.uint64(1)


@dataclass
class Vocabulary:
    """A model's pieces with ids and scores, and with id -1 the beginnings of pieces that are none themselves.

    ``joined`` marks the hashes of characters that stand together in some piece.
    ``hashes``, in order, ``numbers`` and ``scores`` are the pieces again for
    looking up many at once, and ``marked`` tells which hashes are worth a look.
    """

    pieces: dict[str, tuple[int, int]]
    written: list[bytes]
    unknown: int
    unknown_id: int
    longest: int
    first_byte: int
    joined: np.ndarray
    hashes: np.ndarray
    numbers: np.ndarray
    scores: np.ndarray
    marked: np.ndarray
    solved: dict[str, list[int]] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        known = {p.piece: (i, round(p.score * STEPS)) for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
        names = [p.piece for p in model.pieces]
        written = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.piece in known else
                   " ⁇ ".encode() if p.type == UNKNOWN else b"" for p in model.pieces]
        joined = np.zeros(1 << 20, bool)
        for piece in known:
            codes = _codes(piece)
            joined[_pair(codes[:-1], codes[1:])] = True
        hashes = np.zeros(len(known), np.uint64)
        for at in range(max(map(len, known))):
            rows = [(i, ord(piece[at])) for i, piece in enumerate(known) if len(piece) > at]
            place, codes = np.array(rows, np.uint64).T
            hashes[place.astype(int)] = _step(hashes[place.astype(int)], codes)
        order = np.argsort(hashes)
        numbers, scores = np.array(list(known.values()), np.int64)[order].T
        marked = np.zeros(1 << 22, bool)
        marked[hashes >> np.uint64(42)] = True
        begun = {piece[:n]: (-1, NEVER) for piece in known for n in range(1, len(piece))}
        return cls(begun | known, written, min(score for _, score in known.values()) - round(UNKNOWN_PENALTY * STEPS),
                   next((i for i, p in enumerate(model.pieces) if p.type == UNKNOWN), 0),
                   max(map(len, known)), names.index("<0x00>") if "<0x00>" in names else -1, joined,
                   hashes[order], numbers, scores, marked)

    def steps(self, text: str, at: int) -> list[tuple[int, int, int]]:
        """(length, piece id, score) of the pieces that start at a character; id -1 is an unknown one."""
        found = [(n, *piece) for n in range(1, min(self.longest, len(text) - at) + 1) if (piece := self.pieces.get(text[at:at + n])) and piece[0] >= 0]
        return found if found and found[0][0] == 1 else [(1, -1, self.unknown), *found]

    def cuts(self, text: str) -> np.ndarray:
        """Places inside a text that no piece reaches across."""
        codes = _codes(text)
        return np.flatnonzero(~self.joined[_pair(codes[:-1], codes[1:])]) + 1

    def ids_of(self, char: str) -> list[int]:
        """Ids of a character that no piece holds: one for each of its bytes, or the unknown piece."""
        return [self.first_byte + b for b in char.encode("utf-8", "replace")] if self.first_byte >= 0 else [self.unknown_id]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space that every text begins with."""
        return b"".join([self.written[i] for i in ids]).decode("utf-8", "replace")[1:]


def best_path(vocabulary: Vocabulary, text: str) -> list[int]:
    """Piece ids of the best way to cut a stretch of text."""
    pieces, size = vocabulary.pieces, len(text)
    best, came, found = [0] + [NEVER] * size, [0] * (size + 1), [-1] * (size + 1)
    for at in range(size):
        reached = best[at]
        if pieces.get(text[at], (-1,))[0] < 0 and reached + vocabulary.unknown > best[at + 1]:
            best[at + 1], came[at + 1] = reached + vocabulary.unknown, at
        for end in range(at + 1, size + 1):
            piece = pieces.get(text[at:end])
            if piece is None:
                break
            score = reached + piece[1]
            if score > best[end]:
                best[end], came[end], found[end] = score, at, piece[0]
    path = []
    while size:
        path.append([found[size]] if found[size] >= 0 else vocabulary.ids_of(text[size - 1]))
        size = came[size]
    return [i for ids in reversed(path) for i in ids]


def solve(vocabulary: Vocabulary, stretches: list[str]) -> list[list[int]]:
    """``best_path`` of many short stretches, all of them a character at a time."""
    order = sorted(range(len(stretches)), key=lambda i: -len(stretches[i]))
    sizes = np.array([len(stretches[i]) for i in order])
    longer = [int(np.searchsorted(-sizes, -at)) for at in range(sizes[0] + 1)]
    codes = np.zeros((len(sizes), sizes[0]), np.uint64)
    codes[np.arange(sizes[0]) < sizes[:, None]] = _codes("".join(stretches[i] for i in order))
    best = np.full((len(sizes), sizes[0] + 1), NEVER)
    best[:, 0] = 0
    came, found = np.zeros(best.shape, np.int32), np.full(best.shape, -1, np.int32)
    for at in range(sizes[0]):
        hashes = np.zeros(longer[at], np.uint64)
        for end in range(at + 1, min(at + vocabulary.longest, int(sizes[0])) + 1):
            hashes = _step(hashes[:longer[end - 1]], codes[:longer[end - 1], end - 1])
            rows = np.flatnonzero(vocabulary.marked[hashes >> np.uint64(42)])
            place = np.searchsorted(vocabulary.hashes, hashes[rows])
            place[place == len(vocabulary.hashes)] = 0
            known = vocabulary.hashes[place] == hashes[rows]
            rows, place = rows[known], place[known]
            piece, score = vocabulary.numbers[place], vocabulary.scores[place]
            if end == at + 1:
                other = np.setdiff1d(np.arange(len(hashes)), rows, assume_unique=True)
                rows, piece = np.append(rows, other), np.append(piece, np.full(len(other), -1))
                score = np.append(score, np.full(len(other), vocabulary.unknown))
            total = best[rows, at] + score
            better = total > best[rows, end]
            rows = rows[better]
            best[rows, end], came[rows, end], found[rows, end] = total[better], at, piece[better]
    solved: list[list[int]] = [[]] * len(stretches)
    for i, before, pieces in zip(order, came.tolist(), found.tolist(), strict=True):
        path, at = [], len(stretches[i])
        while at:
            path += [pieces[at]] if pieces[at] >= 0 else vocabulary.ids_of(stretches[i][at - 1])[::-1]
            at = before[at]
        solved[i] = path[::-1]
    return solved


def trace(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    """Piece ids of texts between given crossings, stretch by stretch."""
    solved = vocabulary.solved
    if len(solved) > REMEMBERED:
        solved.clear()
    parts = []
    for text in texts:
        cuts = [0, *vocabulary.cuts(text).tolist(), len(text)]
        parts.append([text[start:end] for start, end in zip(cuts, cuts[1:], strict=False)])
    unsolved = list({part for own in parts for part in own if part and part not in solved and len(part) <= REMEMBERED_LENGTH})
    for start in range(0, len(unsolved), SOLVED_AT_ONCE):
        some = unsolved[start:start + SOLVED_AT_ONCE]
        solved.update(zip(some, solve(vocabulary, some), strict=True))
    return [[i for part in own for i in (solved.get(part) or best_path(vocabulary, part))] for own in parts]


def _all_ways(vocabulary: Vocabulary, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Best scores from entering after i characters to leaving j characters past ``size``, and which i goes first on a tie."""
    width = vocabulary.longest
    best = np.full((size + width, width), NEVER)
    best[range(width), range(width)] = 0
    order = np.full((size + width, width), -1)
    for at in range(size):
        rank = at * width + order[at].argsort().argsort()
        for length, _, score in vocabulary.steps(text, at):
            better = best[at] + score > best[at + length]
            best[at + length, better] = best[at, better] + score
            order[at + length, better] = rank[better]
    return best[size:].T, order[size:].T


def transfer_matrix(vocabulary: Vocabulary, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores of a chunk from each way to enter it to each way to leave it, and the ways' order on a tie.

    ``text`` is the chunk of ``size`` characters and what follows, as far as a
    piece can reach.  Where all paths meet inside the chunk, the part that they
    share is left out of the scores.
    """
    cuts = vocabulary.cuts(text[:size + 1])
    if not len(cuts):
        return _all_ways(vocabulary, text, size)
    head, order = _all_ways(vocabulary, text[:cuts[0]], int(cuts[0]))
    tail, _ = _all_ways(vocabulary, text[cuts[-1]:], size - int(cuts[-1]))
    return np.maximum(head[:, :1] + tail[:1], NEVER), np.repeat(order[:, :1], vocabulary.longest, axis=1)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Scores over two neighbouring parts: their product under (max, +)."""
    return np.maximum((first[:, :, None] + second[None, :, :]).max(axis=1), NEVER)


def crossings(matrices: list[tuple[np.ndarray, np.ndarray]]) -> list[int]:
    """Characters past each border, the text's start and end included, on the best path."""
    reached = [np.where(np.arange(len(matrices[0][0])) == 0, 0, NEVER)[None]]
    for scores, _ in matrices:
        reached.append(combine(reached[-1], scores))
    states = [0]
    for before, (scores, order) in zip(reached[-2::-1], reversed(matrices), strict=True):
        total = before[0] + scores[:, states[-1]]
        best = np.flatnonzero(total == total.max())
        states.append(int(best[order[best, states[-1]].argmin()]))
    return states[::-1]


def chunks_of(text: str, chunk: int, reach: int) -> Iterator[tuple[int, str, int]]:
    """(number, text, size) of a text's chunks, each with the characters that a piece can reach beyond it."""
    marked = SPACE + text.replace(" ", SPACE)
    for start in range(0, len(marked), chunk):
        yield start // chunk, marked[start:start + chunk + reach], min(chunk, len(marked) - start)


def _encode_long(rows: DataFrame, shared, chunk: int) -> DataFrame:
    """(key, pieces) of texts of several chunks; equal keys are encoded once."""
    width = shared.value.longest

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                found = [(key, n, *[part.tobytes() for part in transfer_matrix(shared.value, part, size)]) for n, part, size in chunks_of(text, chunk, width)]
                yield pd.DataFrame(found, columns=["key", "chunk", "scores", "ties"])

    def cross(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("chunk").sort_values("chunk")
        states = crossings([tuple(np.frombuffer(part, np.int64).reshape(width, width) for part in row) for row in zip(group["scores"], group["ties"], strict=True)])
        return pd.DataFrame({"key": group["key"], "chunk": group["chunk"], "enter": states[:-1], "leave": states[1:]})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                waiting = []
                for part in chunks_of(text, chunk, width):
                    waiting.append((key, *part))
                    if len(waiting) * chunk >= CHARS_AT_ONCE:
                        yield pd.DataFrame(waiting, columns=["key", "chunk", "text", "size"])
                        waiting = []
                yield pd.DataFrame(waiting, columns=["key", "chunk", "text", "size"])

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at_once = max(1, CHARS_AT_ONCE // chunk)
        for batch in batches:
            for start in range(0, len(batch), at_once):
                some = batch.iloc[start:start + at_once]
                found = trace(shared.value, [text[enter:size + leave] for text, size, enter, leave in zip(*[some[c] for c in ("text", "size", "enter", "leave")], strict=True)])
                yield pd.DataFrame({"key": some["key"], "chunk": some["chunk"], "pieces": found})

    texts = rows.select("key", "text")
    states = texts.mapInPandas(weigh, "key string, chunk int, scores binary, ties binary") \
        .groupBy("key").applyInPandas(cross, "key string, chunk int, enter int, leave int")
    parts = texts.mapInPandas(split, "key string, chunk int, text string, size int").join(states, ["key", "chunk"]) \
        .mapInPandas(follow, "key string, chunk int, pieces array<int>")
    whole = parts.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("chunk", "pieces"))).alias("parts"))
    return whole.select("key", F.flatten("parts.pieces").alias("pieces"))


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK,
           position_col: str | None = None) -> DataFrame:
    """Piece ids of every row: (id, n_pieces, pieces, exact), the last telling if they decode to the text.

    ``position_col`` names a column of whole numbers to pass on as the last one.
    A null or empty text has no pieces.  Rows that repeat an id are encoded
    each.  Texts of fewer than CHUNKS_IN_A_TASK chunks are encoded where they are
    read; only longer ones are worth sending their chunks to other tasks.  Results leave a task about a million characters at a time, so its
    memory does not grow with a batch.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    passed_on = ["position"] if position_col else []

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum(batch["text"].str.len().to_numpy(np.int64)) // CHARS_AT_ONCE
            for _, some in batch.groupby(part):
                found = trace(shared.value, [SPACE + text.replace(" ", SPACE) if text else "" for text in some["text"]])
                exact = [shared.value.decode(ids) == text for ids, text in zip(found, some["text"], strict=True)]
                yield pd.DataFrame({"id": some["id"], "n_pieces": [len(ids) for ids in found], "pieces": found, "exact": exact} | {c: some[c] for c in passed_on})

    @F.pandas_udf("string")
    def decoded(pieces: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode(ids.tolist()) for ids in pieces], dtype=object)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *[F.col(position_col).cast("long").alias(c) for c in passed_on])
    result = f"id {rows.schema['id'].dataType.simpleString()}, n_pieces int, pieces array<int>, exact boolean"
    result += "".join(f", {c} long" for c in passed_on)
    giant = F.length("text") >= CHUNKS_IN_A_TASK * chunk
    short = rows.where(~giant).mapInPandas(whole, result)
    long = rows.where(giant).withColumn("key", F.md5(F.concat_ws(" ", F.col("id").cast("string"), "text")))
    found = _encode_long(long, shared, chunk).withColumn("digest", F.md5(decoded("pieces")))
    named = long.select("id", "key", F.md5("text").alias("was"), *passed_on).join(found, "key") \
        .select("id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("digest") == F.col("was")).alias("exact"), *passed_on)
    return short.union(named).withColumnsRenamed({"id": id_col} | {c: position_col for c in passed_on})


def default_vocabulary() -> Vocabulary:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encode(read_documents(spark, base_dir), default_vocabulary())
