"""The chained corpus job's last stages on documents made up for the test."""

import random
from functools import partial

import corpus_pipeline
from qalam.llm import mixing, pieces
from qalam.llm.common import stored


def test_encoded_documents_keep_their_position_in_the_mix(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "encode_texts", partial(pieces.encode, chunk=500))
    docs = spark.createDataFrame([(i, "word " * (200 if i % 50 == 0 else 3), "en", "ab"[i % 3 == 0]) for i in range(400)],
                                 "doc_id long, text string, lang string, source string")
    mixed = stored(corpus_pipeline.mix(spark, docs, ""), "test-mix")
    encoded = corpus_pipeline.encode(spark, mixed.repartition(5), "").select("doc_id", "mix_position").collect()
    want = [r.doc_id for r in mixing.order_by_mix(docs).select("doc_id").collect()]
    assert [r.doc_id for r in sorted(encoded, key=lambda r: r.mix_position)] == want


def test_all_stages_on_planted_rows(spark, tmp_path):
    """Texts and copies are made up for the test."""
    rng = random.Random(5)
    words = {"en": "the and of house river morning that with from where".split(), "de": "der und das haus fluss morgen nicht mit von wo".split()}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "er", "en"]) for _ in range(n))
    rows = [(i, text("en" if i % 2 else "de", 60), "en" if i % 2 else "de", "ab"[i % 3 == 0]) for i in range(80)]
    passage = text("en", 70)
    rows += [(100, rows[7][1], "en", "a"), (101, None, "en", "a"), (102, "12 34 !", None, "b"), (103, "", None, None)]
    rows += [(110, text("en", 90) + " " + passage, None, "a"), (111, text("en", 90) + " " + passage, "en", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [*range(80), 110, 111] and all(r.exact for r in found.values())
    decode = pieces.default_vocabulary().decode
    assert decode(found[7].pieces) == rows[7][1] and decode(found[110].pieces) == rows[-2][1]
    assert passage not in decode(found[111].pieces) and decode(found[111].pieces)[:200] == rows[-1][1][:200]
