"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts trigrams per language on a bounded sample of labelled rows;
the log-probability matrix (buckets x languages) is broadcast, and numpy adds
up the matrix rows of each text's trigrams.  Whole texts are scored, in
pieces of a fixed size, so memory does not grow with a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.common import held_out, read_documents, sampled_per_group

BUCKETS = 1 << 15
PIECE = 1 << 18
UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 3000
LEAST_SCORE = 0.5


@dataclass
class LanguageModel:
    """Languages, and for each trigram bucket its log-probability under each of them."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def _slabs(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of the lower-cased texts with their text's index, about PIECE characters at a time."""
    owners, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text), PIECE):
            piece = text[start:start + PIECE + 2].lower()
            owners.append(i)
            pieces.append(piece)
            size += len(piece)
            if size >= PIECE:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


def _trigram_buckets(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each character (BUCKETS where a piece ends), and piece starts."""
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(p) for p in pieces])
    mixed = codes * np.uint32(0x9E3779B1)
    mixed[:-1] += codes[1:] * np.uint32(0x85EBCA77)
    mixed[:-2] += codes[2:] * np.uint32(0xC2B2AE3D)
    buckets = (mixed >> np.uint32(17)).astype(np.int64)
    buckets[ends - 1] = BUCKETS
    buckets[np.maximum(ends - 2, 0)] = BUCKETS
    return buckets, np.concatenate([[0], ends[:-1]])


def score_texts(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Log-likelihood of every text under every language, priors included."""
    totals = np.tile(model.prior, (len(texts), 1))
    for owners, pieces in _slabs(texts):
        buckets, starts = _trigram_buckets(pieces)
        np.add.at(totals, owners, np.add.reduceat(model.weights[buckets], starts, axis=0))
    return totals


def fit_language_model(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most about ``rows_per_language`` labelled rows of each language.

    Rows without text or language are ignored.  Without any labelled row, `und`
    is the only language.  Counts are added up on the executors; the driver
    receives a few matrices of fixed size.
    """
    labelled = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text is not null and lang is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                docs[lang] = docs.get(lang, 0) + len(group)
                for _, pieces in _slabs(group["text"].tolist()):
                    total += np.bincount(_trigram_buckets(pieces)[0], minlength=BUCKETS + 1)
        for lang, total in counts.items():
            yield pd.DataFrame({"lang": [lang], "docs": [docs[lang]], "counts": [total.tobytes()]})

    sample = sampled_per_group(labelled, "id", "lang", rows_per_language).repartition(6)
    parts = sample.mapInPandas(count, "lang string, docs long, counts binary").collect()
    languages = sorted({p.lang for p in parts}) or [UNDETERMINED]
    counts = np.ones((BUCKETS, len(languages)))
    docs = np.ones(len(languages))
    for part in parts:
        column = languages.index(part.lang)
        counts[:, column] += np.frombuffer(part.counts, np.int64)[:BUCKETS]
        docs[column] += part.docs
    weights = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    weights[:BUCKETS] = np.log(counts / counts.sum(axis=0))
    return LanguageModel(languages, weights, np.log(docs / docs.sum()))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) per text: the likeliest language and its posterior probability.

    A text that is null or has no letter gives (`und`, 0.0).
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        totals = score_texts(model, texts.fillna("").tolist())
        best = totals.argmax(axis=1)
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang": np.array(model.languages, object)[best], "score": posterior})

    # Otherwise a filter on the result would run the model a second time.
    predict = predict.asNondeterministic()
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """The language model of a documents table, learned outside its held-out third."""
    return fit_language_model(docs.where(~held_out(F.col("doc_id"))))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_documents(spark, base_dir)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_of(spark, fit_on_documents(docs), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", languages: Sequence[str] | None = None,
                    least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents in one of ``languages`` (by default any that ``lang_col`` names), as the model tells from their text.

    Removed are texts that are null or hold no letter, those in another language,
    and those whose language scores less than ``least_score``.  A missing
    language is filled in with the one found.
    """
    model = fit_on_documents(docs)
    allowed = [lang for lang in model.languages if lang != UNDETERMINED and (languages is None or lang in languages)]
    found = docs.select(F.struct("*").alias("row"), language_of(docs.sparkSession, model, F.col(text_col)).alias("found"))
    kept = found.where(F.col("found.lang").isin(allowed) & (F.col("found.score") >= least_score))
    return kept.select(*[F.coalesce(F.col("row")[c], F.col("found.lang")).alias(c) if c == lang_col else F.col("row")[c].alias(c) for c in docs.columns])
