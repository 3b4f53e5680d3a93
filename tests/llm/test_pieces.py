"""SentencePiece encoding: round trips, and every chunk size against the best path over the whole text."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from qalam.llm import pieces


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.default_vocabulary()


def in_chunks(vocabulary, text, chunk):
    parts = list(pieces.chunks_of(text, chunk, vocabulary.longest))
    states = pieces.crossings([pieces.transfer_matrix(vocabulary, part, size) for _, part, size in parts])
    return [i for (_, part, size), enter, leave in zip(parts, states, states[1:], strict=False) for i in pieces.trace(vocabulary, [part[enter:size + leave]])[0]]


def made_up_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choices(alphabet, k=n)) for alphabet in ("then a theing 漢", "a", "ab", "the", "  \n") for n in (1, 41, 90, 333)]
    return texts + ["international nationalisation " * 9, "😀漢字 héllo" * 20]


def test_chunks_give_the_best_path_of_the_whole_text(vocabulary):
    for text in made_up_texts():
        whole = pieces.best_path(vocabulary, "▁" + text.replace(" ", "▁"))
        assert vocabulary.decode(whole) == text
        for chunk in (3, 7, 16, 40, 1000):
            assert in_chunks(vocabulary, text, chunk) == whole, (text, chunk)


def test_best_path_beats_every_other(vocabulary):
    """All ways to cut short words, compared one by one."""
    def ways(text):
        if not text:
            yield 0, ()
            return
        for length, piece, score in vocabulary.steps(text, 0):
            for rest, path in ways(text[length:]):
                yield score + rest, (piece, *path)

    scores = {i: score for i, score in vocabulary.pieces.values()}
    for word in ("▁the", "▁theing", "▁aaaaaa", "national"):
        assert sum(scores[i] for i in pieces.best_path(vocabulary, word)) == max(ways(word))[0]


def test_many_stretches_are_solved_at_once(vocabulary):
    rng = random.Random(4)
    words = ["".join(rng.choices("▁theing漢aé", k=rng.randint(1, 20))) for _ in range(500)]
    assert pieces.solve(vocabulary, words) == [pieces.best_path(vocabulary, word) for word in words]


def test_rows_of_all_lengths(spark, vocabulary):
    texts = ["", " ", "  two  spaces\n\n", "héllo wörld", "漢字 😀 x", None, "a" * 5000, "tab\tend ", "word " * 3000, *made_up_texts()]
    rows = [(i, text, -i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[8], (None, texts[8], 5)], "doc_id long, text string, key long")
    whole = {r.doc_id: r for r in pieces.encode(docs, vocabulary).collect()}
    parts = pieces.encode(docs, vocabulary, chunk=64, position_col="key").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(parts) == len(texts) + 2
    for row in parts:
        text = texts[row.doc_id if row.doc_id is not None else 8] or ""
        assert row.exact and row.pieces == whole[row.doc_id].pieces and row.n_pieces == len(row.pieces)
        assert library.decode(row.pieces) == text and row.key == (5 if row.doc_id is None else -row.doc_id)
    assert whole[0].n_pieces == whole[5].n_pieces == 0


def test_only_giant_texts_are_dealt_out_in_chunks(spark, vocabulary, monkeypatch):
    texts = ["word " * 10, "aé the " * 100, "international " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dealt, encode_long = [], pieces._encode_long
    monkeypatch.setattr(pieces, "_encode_long", lambda rows, *args: dealt.append(rows) or encode_long(rows, *args))
    found = {r.doc_id: r.pieces for r in pieces.encode(docs, vocabulary, chunk=64).collect()}
    assert [r.text for r in dealt[0].collect()] == texts[2:]
    for chunk in (4, 1 << 14):
        assert {r.doc_id: r.pieces for r in pieces.encode(docs, vocabulary, chunk=chunk).collect()} == found


def test_matrices_combine_associatively():
    a, b, c = np.random.default_rng(1).integers(-99, 0, size=(3, 5, 5))
    assert (pieces.combine(pieces.combine(a, b), c) == pieces.combine(a, pieces.combine(b, c))).all()


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode(docs, vocabulary).count() == 0
