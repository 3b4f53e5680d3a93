"""Repeated-passage removal against a brute-force version on small texts made up for the test."""

import hashlib
import random

import numpy as np

from qalam.llm import repeats


def brute_force(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_documents():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé漢", k=rng.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(n) for n in (15, 22, 40, 90)]
    docs = [(i * 3, " ".join(rng.choice(shared) if rng.random() < 0.4 else text(rng.randint(1, 40)) for _ in range(6)))
            for i in range(60)]
    docs += [(1000, None), (1001, ""), (1002, "a" * 99), (1003, "a" * 700), (1004, "xy" * 300), (1005, "Is " * 200)]
    docs += [(1006, docs[3][1]), (1007, docs[3][1]), (-5, docs[9][1][:150] + "!" + docs[9][1][151:]), (1008, "xy" * 250 + "z")]
    return docs


def digests(spark, docs, tmp_path):
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    return {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(spark, str(tmp_path)).collect()}


def test_matches_brute_force(spark, tmp_path):
    docs = made_up_documents()
    assert digests(spark, docs, tmp_path) == brute_force(docs)


def test_empty_table(spark, tmp_path):
    assert digests(spark, [], tmp_path) == {}


def test_kept_text_and_columns(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(2, text + " new", 5, "x"), (1, text, 5, None), (3, None, 5, "y")],
                                 "doc_id long, text string, n_chars long, state string")
    rows = {r.doc_id: r for r in repeats.drop_repeats(docs).collect()}
    assert rows[1].text == text and rows[2].text == " new" and rows[3].text is None
    assert rows[2].n_chars == 4 and rows[2].state == "x"
