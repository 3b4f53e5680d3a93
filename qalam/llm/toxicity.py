"""Toxicity scores from a convolutional text classifier written in numpy.

A word's embedding is the sum of the rows that its hash and the hashes of its
first four and five letters select, so inflected forms share what was learned
about their stem.  Filters of several widths run over the word sequence, max
pooling keeps each filter's strongest response anywhere in the text, and a
logistic layer turns the responses into a logit.  A threshold per predicted
language maps that logit to a score at which 0.7 separates the labels best.

The network is fitted on a bounded sample of labelled rows.  Whole texts are
scored, in pieces of a fixed number of characters, so memory stays bounded.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.common import held_out, read_documents, sampled_per_group
from qalam.llm.language import LanguageModel, fit_on_documents, score_texts
from qalam.sources.tables import table_path

BUCKETS = 1 << 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PIECE = 1 << 18
ROWS_PER_LABEL = 3000
LONGEST_LEARNED = 100_000
MIN_DOCUMENTS = 4
EPOCHS = 6
CUT = 0.7
WORD = re.compile(r"\w+")


def _word_rows(word: str) -> tuple[int, int, int]:
    return tuple(zlib.crc32(part.encode("utf-8", "surrogatepass")) % BUCKETS + 1
                 for part in (word, "4" + word[:4], "5" + word[:5]))


def word_rows(text: str, seen: dict[str, tuple[int, int, int]]) -> np.ndarray:
    """Embedding rows of each word, framed by two padding words (row 0) on either side."""
    if len(seen) > 500_000:
        seen.clear()
    rows = [(0, 0, 0)] * 2
    for word in WORD.findall(text.lower()):
        found = seen.get(word)
        if found is None:
            found = seen[word] = _word_rows(word)
        rows.append(found)
    rows += [(0, 0, 0)] * 2
    return np.array(rows, np.int32)


@dataclass
class ToxicityModel:
    """Parameters of the network, and the logit at which each language is cut."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    output: np.ndarray
    offset: float
    cuts: dict[str, float] = field(default_factory=dict)

    def responses(self, rows: np.ndarray) -> dict[int, np.ndarray]:
        """Filter responses at every window of a word sequence, by filter width."""
        words = self.embeddings[rows].sum(axis=1)
        return {width: sum(words[k:len(words) - width + 1 + k] @ kernel[k] for k in range(width)) + self.biases[width]
                for width, kernel in self.filters.items()}

    def pooled(self, text: str, seen: dict) -> np.ndarray:
        """Strongest response of every filter anywhere in the text."""
        best = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        for start in range(0, max(len(text), 1), PIECE):
            piece = text[start:start + PIECE + 64]
            found = self.responses(word_rows(piece, seen))
            best = np.maximum(best, np.concatenate([found[w].max(axis=0) for w in WIDTHS]))
        return best

    def logit(self, text: str, seen: dict) -> float:
        return float(self.pooled(text, seen) @ self.output + self.offset)

    def score(self, logit: float, language: str) -> float:
        shifted = logit - self.cuts.get(language, self.cuts.get("", 0.0)) + np.log(CUT / (1 - CUT))
        return float(1 / (1 + np.exp(-np.clip(shifted, -30, 30))))


def _initial_model(sequences: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Small random weights; the first dimension starts as each row's log-odds between the labels.

    Rows seen in fewer than MIN_DOCUMENTS texts stay zero, so that no text is learned by heart.
    """
    seen = np.zeros((2, BUCKETS + 1))
    for rows, label in zip(sequences, labels, strict=True):
        seen[int(label), np.unique(rows)] += 1
    share = (seen + 0.5) / (np.bincount(labels.astype(int), minlength=2)[:, None] + 1)
    embeddings = rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = np.clip(np.log(share[1] / share[0]), -3, 3) / 3
    embeddings[seen.sum(axis=0) < MIN_DOCUMENTS] = 0
    embeddings[0] = 0
    filters = {w: rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for kernel in filters.values():
        kernel[:, 0, :] = np.abs(kernel[:, 0, :]) + 0.3
    return ToxicityModel(embeddings, filters, {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
                         np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), -1.0)


def train(texts: list[str], labels: np.ndarray, seed: int = 7, epochs: int = EPOCHS, rate: float = 0.05) -> ToxicityModel:
    """Fit the network by Adagrad on the logistic loss, text by text in random order."""
    rng = np.random.default_rng(seed)
    seen: dict = {}
    sequences = [word_rows(text, seen) for text in texts]
    model = _initial_model(sequences, labels, rng)
    frozen = ~model.embeddings.any(axis=1)
    steps = {"e": np.full((BUCKETS + 1, 1), 1e-2, np.float32), "o": np.full_like(model.output, 1e-2), "c": 1e-2}
    steps |= {w: np.full_like(k, 1e-2) for w, k in model.filters.items()}
    for _ in range(epochs):
        for i in rng.permutation(len(sequences)):
            rows = sequences[i]
            found = model.responses(rows)
            at = {w: found[w].argmax(axis=0) for w in WIDTHS}
            best = np.concatenate([found[w][at[w], range(FILTERS)] for w in WIDTHS])
            pooled = np.maximum(best, 0)
            error = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.offset, -30, 30))) - labels[i]
            if abs(error) < 0.02:
                continue
            back = error * model.output * (best > 0)
            steps["o"] += (error * pooled) ** 2
            model.output -= rate * error * pooled / np.sqrt(steps["o"])
            steps["c"] += error ** 2
            model.offset -= rate * error / np.sqrt(steps["c"])
            for n, w in enumerate(WIDTHS):
                share = back[n * FILTERS:(n + 1) * FILTERS]
                windows = rows[at[w][:, None] + np.arange(w)]
                words = model.embeddings[windows].sum(axis=2)
                kernel_step = np.einsum("fwd,f->wdf", words, share)
                word_step = np.einsum("wdf,f->fwd", model.filters[w], share)
                steps[w] += kernel_step ** 2
                model.filters[w] -= rate * kernel_step / np.sqrt(steps[w])
                touched = windows.reshape(-1, 3)
                moves = np.repeat(word_step.reshape(-1, 1, DIMENSIONS), 3, axis=1)
                moves[frozen[touched]] = 0
                np.add.at(steps["e"], touched, (moves ** 2).mean(axis=2, keepdims=True))
                np.add.at(model.embeddings, touched, -rate * moves / np.sqrt(steps["e"][touched]))
    return model


def best_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """Middle of the gap between logits that gives the highest F1."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    ranked = np.append(logits[order], logits.min() - 1)
    f1[ranked[:-1] == ranked[1:]] = 0
    at = int(f1.argmax())
    return float((ranked[at] + ranked[at + 1]) / 2)


def calibrate(model: ToxicityModel, logits: np.ndarray, labels: np.ndarray, languages: np.ndarray) -> None:
    """Set the cut of every language with at least five rows of each label, and one for the rest."""
    if 0 < labels.sum() < len(labels):
        model.cuts[""] = best_cut(logits, labels)
    for language in np.unique(languages):
        own = languages == language
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= 5:
            model.cuts[language] = best_cut(logits[own], labels[own])


def predicted_languages(model: LanguageModel, texts: list[str]) -> np.ndarray:
    return np.array(model.languages, object)[score_texts(model, texts).argmax(axis=1)]


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, languages: LanguageModel,
                       rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Fit on about ``rows_per_label`` rows of each label; a quarter of them sets the thresholds.

    ``labels`` has doc_id and toxic (0 or 1).  Only the sampled ids are sent to
    the executors.  Rows without text or with one of over LONGEST_LEARNED
    characters are not learned from, which bounds what the driver holds; without
    any labelled row every text gets the same low score.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    sample = F.broadcast(sampled_per_group(known, "doc_id", "toxic", rows_per_label))
    rows = docs.select("doc_id", "text").where(F.length("text") <= LONGEST_LEARNED).join(sample, "doc_id").collect()
    rows.sort(key=lambda row: zlib.crc32(str(row.doc_id).encode()))
    texts, marks = [row.text for row in rows], np.array([row.toxic for row in rows], np.float64)
    quarter = len(rows) // 4
    model = train(texts[quarter:], marks[quarter:])
    seen: dict = {}
    if quarter:
        logits = np.array([model.logit(text, seen) for text in texts[:quarter]])
        calibrate(model, logits, marks[:quarter], predicted_languages(languages, texts[:quarter]))
    return model


def toxicity_of(spark: SparkSession, model: ToxicityModel, languages: LanguageModel, text: Column) -> Column:
    """Toxicity score (0 to 1) of each text; null counts as the empty text."""
    shared = spark.sparkContext.broadcast((model, languages))

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        model, languages = shared.value
        seen: dict = {}
        texts = texts.fillna("").tolist()
        return pd.Series([model.score(model.logit(text, seen), language)
                          for text, language in zip(texts, predicted_languages(languages, texts), strict=True)], dtype=float)

    return predict(text)


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.7)."""
    docs = read_documents(spark, base_dir)
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    languages = fit_on_documents(docs)
    model = fit_toxicity_model(docs, labels.where(~held_out(F.col("doc_id"))), languages)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_of(spark, model, languages, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
