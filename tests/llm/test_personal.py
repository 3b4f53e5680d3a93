"""Personal data against plain patterns on small texts; all addresses and numbers are made up for the test."""

import hashlib
import random
import re

import pytest

from qalam.llm import personal

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, holds) in PLAIN.items() for m in re.finditer(pattern, text) if holds(m[0])]


def test_base_kinds_match_the_plain_patterns():
    rng = random.Random(8)
    parts = ["a.b@c.de", "@", ".", "x@y", "@d.e", "10.0.0.1", "256.1", ".7", "4111 1111 1111 1111", "4111111111111111", "-", " ", "+1 (212) 555-0100",
             "+49", "()", "0", "漢", "é", "😀", "é.z@mail.example", "0001.02.3.4"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        base = [span[:3] for span in personal.personal_spans(text) if span[0] in PLAIN]
        assert base == plain_spans(text), text


def test_long_runs_are_read_once():
    for unit in ("a", "7", "+1", "@a", "1.", "AB12 ", "7 ", "(", "a@"):
        personal.personal_spans(unit * 200_000)


@pytest.mark.parametrize(("text", "kinds"), [
    ("IBAN DE89 3704 0044 0532 0130 00 THANKS", ["iban"]),
    ("IBAN DE88 3704 0044 0532 0130 00", []),
    ("tel. 030 1234567 please", ["local_phone"]),
    ("in 2019 1234567 people", []),
    ("amex card 378282246310005", ["short_card"]),
    ("number 378282246310005", []),
    ("call +1 212 555 0100", ["phone"]),
])
def test_checks_and_context_decide_on_added_kinds(text, kinds):
    assert [span[0] for span in personal.personal_spans(text)] == kinds


def test_nearby_words_raise_the_score():
    alone, named = (personal.personal_spans(text)[0][3] for text in ("at 10.0.0.1", "server 10.0.0.1"))
    assert named > alone >= personal.REPORTED


def test_documents_with_odd_rows(spark, tmp_path):
    texts = [None, "", "write to a@b.example or 😀 c@d.example", "write to a@b.example or 😀 c@d.example", "漢 10.1.2.3"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, found string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in personal.find_personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        spans = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text or ""))
        assert rows[i].spans == spans and rows[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (rows[2].n_email, rows[4].n_ip, rows[0].n_phone) == (2, 1, 0)
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(docs).collect()}
    assert masked[2] == "write to <email> or 😀 <email>" and masked[0] is None and masked[1] == ""
    (tmp_path / "none").mkdir()
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert personal.find_personal_data(spark, str(tmp_path / "none")).count() == 0
