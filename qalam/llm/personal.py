"""Personal data in texts: patterns propose spans, checks confirm them, nearby words weigh in.

A span's score starts at its kind's prior and rises when a word that goes with
the kind stands close by.  Spans that reach REPORTED count.  E-mail addresses,
IP addresses, payment cards and international phone numbers reach it by
pattern and check alone; account numbers in national notation, shorter card
numbers and bank accounts are added to these where they do not overlap them.

Every pattern reads a text once, whatever it holds: no run of letters or
digits is scanned again from each of its characters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalam.llm.common import read_documents

REPORTED = 0.5
CONTEXT_BONUS = 0.3
BEFORE, AFTER = 48, 24
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))

_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![\w+.,:/-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]{1,2}[0-9]{2,8}){1,4}(?![\w-])")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an international bank account number leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; the name is what leads up to the host, not reaching into an earlier address."""
    taken = seen = 0
    for host in _MAIL_HOST.finditer(text):
        room = text[max(taken, seen):host.start()]
        name = len(room) - len(room.rstrip(_MAIL_NAME))
        seen = host.start() + 1
        if name:
            taken = host.end()
            yield host.start() - name, taken


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in found[0].split("."))):
            yield found.span()


def _cards(low: int, high: int) -> Callable[[str], Iterator[tuple[int, int]]]:
    def find(text: str) -> Iterator[tuple[int, int]]:
        for found in _CARD.finditer(text):
            if found.end() - found.start() >= low:
                digits = _digits(found[0])
                if low <= len(digits) <= high and passes_luhn(digits):
                    yield found.span()
    return find


def _phones(pattern: re.Pattern, low: int, high: int) -> Callable[[str], Iterator[tuple[int, int]]]:
    def find(text: str) -> Iterator[tuple[int, int]]:
        for found in pattern.finditer(text):
            if low <= len(_digits(found[0])) <= high:
                yield found.span()
    return find


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts; words in capitals that follow one are cut off again, group by group."""
    for found in _IBAN.finditer(text):
        account = found[0]
        while account:
            bare = account.replace(" ", "")
            if 15 <= len(bare) <= 34 and passes_mod_97(bare):
                yield found.start(), found.start() + len(account)
                break
            account = account.rpartition(" ")[0]


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how to find it, what it scores alone, and the words that go with it."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    prior: float
    words: str


BASE_KINDS = (
    Kind("email", _emails, 0.7, "mail|e-mail|contact|write|correo|courriel|adresse|schreib"),
    Kind("ip", _ips, 0.5, "ip|host|server|address|client|login|servidor|serveur"),
    Kind("card", _cards(16, 19), 0.6, "card|visa|mastercard|credit|debit|tarjeta|carte|karte"),
    Kind("phone", _phones(_PHONE, 8, 15), 0.6, "phone|tel|mobile|call|fax|teléfono|telefon|téléphone|móvil|handy"),
)
ADDED_KINDS = (
    Kind("iban", _ibans, 0.7, "iban|account|bank|konto|cuenta|compte"),
    Kind("short_card", _cards(13, 15), 0.3, BASE_KINDS[2].words),
    Kind("local_phone", _phones(_LOCAL_PHONE, 7, 12), 0.3, BASE_KINDS[3].words),
)
_CONTEXT = {kind.name: re.compile(rf"(?<!\w)(?:{kind.words})(?!\w)") for kind in BASE_KINDS + ADDED_KINDS}


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of the personal data in a text, by kind and start, in code points, end exclusive."""
    found: list[tuple[str, int, int, float]] = []
    taken: list[tuple[int, int]] = []
    for kind in BASE_KINDS + ADDED_KINDS:
        own = []
        for start, end in kind.find(text):
            around = text[max(0, start - BEFORE):start] + " " + text[end:end + AFTER]
            score = kind.prior + CONTEXT_BONUS * bool(_CONTEXT[kind.name].search(around.lower()))
            if score >= REPORTED:
                own.append((kind.name, start, end, round(score, 2)))
        if kind in ADDED_KINDS and own:
            own = _clear_of(own, sorted(taken))
        taken += [span[1:3] for span in own]
        found += own
    return found


def _clear_of(spans: list[tuple[str, int, int, float]], taken: list[tuple[int, int]]) -> list[tuple[str, int, int, float]]:
    """The spans, in order, that touch none of the taken ones."""
    kept, at, reach = [], 0, 0
    for span in spans:
        while at < len(taken) and taken[at][0] < span[2]:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= span[1]:
            kept.append(span)
    return kept


@F.pandas_udf(SPANS)
def _found(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("kind", "start", "end", "score"), span, strict=True)) for span in personal_spans(text)]
                      for text in texts], dtype=object)


@F.pandas_udf(T.StringType())
def _masked(texts: pd.Series) -> pd.Series:
    def mask(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for kind, start, end, _ in sorted(personal_spans(text), key=lambda span: (span[1], -span[2])):
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]])
    return pd.Series([mask(text) for text in texts], dtype=object)


def spans_of(text: Column) -> Column:
    """Array of (kind, start, end, score) of a text column; null counts as the empty text, which has none."""
    return _found(F.coalesce(text, F.lit("")))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with each span replaced by its kind in angle brackets; null texts stay null."""
    return docs.withColumn(text_col, _masked(F.col(text_col)))


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those of the base kinds.

    Spans are written kind:start:end and joined by commas.  Rows that repeat a
    document are reported each.
    """
    docs = read_documents(spark, base_dir).select("doc_id", spans_of(F.col("text")).alias("found"))
    names = [kind.name for kind in BASE_KINDS]
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda name: F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return docs.select("doc_id", *map(count, names),
                       F.sha2(written(F.filter("found", lambda s: s["kind"].isin(names))), 256).alias("base_sha256"),
                       written(F.col("found")).alias("spans"))
