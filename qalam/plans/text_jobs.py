"""Per-row text jobs: normalization steps, stop words, stemming, tokens, stylometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.operators import corpus as co
from qalam.operators.profile import with_style
from qalam.plans import sql_terms as q
from qalam.sources import tables

STRIP_DIACRITICS_SQL = f"SELECT row_id, {q.strip_diacritics('abstract_text')} AS text_plain FROM corpus_rows"
FOLD_LETTERS_SQL = f"SELECT row_id, {q.fold_letters('abstract_text')} AS text_folded FROM corpus_rows"
NORMALIZE_ARABIC_TEXT_SQL = f"SELECT row_id, {q.norm('abstract_text')} AS text_norm FROM corpus_rows"
REMOVE_STOPWORDS_SQL = f"""WITH w AS (
  SELECT row_id, unnest(string_split({q.norm('abstract_text')}, ' ')) AS word,
         generate_subscripts(string_split({q.norm('abstract_text')}, ' '), 1) AS pos FROM corpus_rows)
SELECT c.row_id, coalesce(string_agg(w.word, ' ' ORDER BY w.pos), '') AS text_nostop
FROM corpus_rows c LEFT JOIN w ON c.row_id = w.row_id
  AND w.word NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
GROUP BY c.row_id"""
STYLOMETRIC_FEATURES_SQL = f"""SELECT row_id, {q.chars('abstract_text')}::INTEGER AS chars,
  len(regexp_split_to_array(abstract_text, '[\\x{{09}}\\x{{0A}}\\x{{0B}}\\x{{0C}}\\x{{0D}} ]+'))::INTEGER AS pieces,
  {q.punct('abstract_text')}::INTEGER AS punct, {q.punct_ratio('abstract_text')} AS punct_ratio,
  {q.ttr('abstract_text')} AS ttr FROM corpus_rows"""


def strip_diacritics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corpus text with Arabic diacritics and Quranic marks deleted."""
    corpus = tables.corpus_rows(spark, base_dir)
    return corpus.select("row_id", tx.strip_diacritics("abstract_text").alias("text_plain"))


def fold_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corpus text with alef forms, alef maqsura and ta marbuta folded."""
    corpus = tables.corpus_rows(spark, base_dir)
    return corpus.select("row_id", tx.fold_letters("abstract_text").alias("text_folded"))


def normalize_arabic_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corpus text normalized: diacritics, folding, script filter, white space."""
    corpus = tables.corpus_rows(spark, base_dir)
    return corpus.select("row_id", tx.normalize_arabic("abstract_text").alias("text_norm"))


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every normalized corpus text without stop-list words, order and repeats kept."""
    corpus = tables.corpus_rows(spark, base_dir).select("row_id", "abstract_text")
    kept = co.with_clean_words(corpus, tables.stopwords(spark, base_dir), out_col="kept")
    return kept.select("row_id", F.array_join("kept", " ").alias("text_nostop"))


def stem_corpus(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Every corpus text normalized, stop-filtered, and each word replaced by its ISRI stem.

    Columns: row_id, text_nostop (the words before stemming), text_stem.
    ``partitions`` spreads a table of few, large row groups over more tasks.
    """
    corpus = co.spread(tables.corpus_rows(spark, base_dir).select("row_id", "abstract_text"), partitions)
    kept = co.with_clean_words(corpus, tables.stopwords(spark, base_dir), out_col="kept")
    nostop = kept.select("row_id", F.array_join("kept", " ").alias("text_nostop"))
    return nostop.withColumn("text_stem", co.stem_text("text_nostop"))


def preprocess_text(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Every corpus text through the full preprocessing, beside the raw text.

    Columns: row_id, label, abstract_text, abstract_text_clean.
    ``partitions`` is as in ``stem_corpus``.
    """
    corpus = co.spread(tables.corpus_rows(spark, base_dir).select("row_id", "label", "abstract_text"), partitions)
    return co.with_preprocessed(corpus, tables.stopwords(spark, base_dir))


def tokenize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw text lower-cased and split at each single ASCII white-space character."""
    corpus = tables.corpus_rows(spark, base_dir)
    return corpus.select("row_id", tx.ascii_tokenize("abstract_text").alias("tokens"))


def stylometric_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per corpus row: chars, white-space pieces, distinct punctuation, its ratio and TTR."""
    corpus = tables.corpus_rows(spark, base_dir).select("row_id", "abstract_text")
    styled = with_style(corpus).withColumns({
        "pieces": tx.whitespace_pieces("abstract_text"),
        "punct": tx.unique_punct_count("abstract_text"),
    })
    return styled.select("row_id", "chars", "pieces", "punct", "punct_ratio", "ttr")
