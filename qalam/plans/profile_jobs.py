"""Corpus profiling jobs: counts, shares, lengths, style, vocabulary and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.operators import corpus as co
from qalam.operators import profile as pr
from qalam.plans import sql_terms as q
from qalam.sources import tables

# -------------------------------------------------------------- simple counts

LABEL_COUNTS_SQL = """SELECT label, CASE WHEN label = 1 THEN 'Human' WHEN label = 0 THEN 'AI' END AS class_name,
  count(*) AS rows FROM corpus_rows GROUP BY label"""

CLASS_DISTRIBUTION_SQL = """SELECT label, generated_by, count(*) AS rows,
  round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage,
  row_number() OVER (ORDER BY label, generated_by)::INTEGER AS position
FROM corpus_rows GROUP BY label, generated_by"""

SOURCE_DISTRIBUTION_SQL = "SELECT source_split, count(*) AS rows FROM corpus_rows GROUP BY source_split"

NULL_PROFILE_SQL = """SELECT count(*) - count(row_id) AS row_id, count(*) - count(parent_id) AS parent_id,
  count(*) - count(abstract_text) AS abstract_text, count(*) - count(source_split) AS source_split,
  count(*) - count(generated_by) AS generated_by, count(*) - count(label) AS label FROM corpus_rows"""

DUPLICATE_COUNT_SQL = """SELECT count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT abstract_text FROM corpus_rows)) AS distinct_texts,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT abstract_text FROM corpus_rows)) AS duplicates
FROM corpus_rows"""

LENGTH_STATS_SQL = """SELECT label, round(avg(length(abstract_text)), 2) AS avg_chars,
  round(stddev_samp(length(abstract_text)), 2) AS std_chars,
  min(length(abstract_text))::INTEGER AS min_chars, max(length(abstract_text))::INTEGER AS max_chars,
  round(avg(len(regexp_split_to_array(abstract_text, '[\\x{09}\\x{0A}\\x{0B}\\x{0C}\\x{0D} ]+'))), 2) AS avg_words
FROM corpus_rows WHERE abstract_text IS NOT NULL GROUP BY label"""


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per label, named Human (1) or AI (0)."""
    return label_counts_of(tables.corpus_rows(spark, base_dir))


def label_counts_of(corpus: DataFrame) -> DataFrame:
    counts = pr.count_by(corpus.select("label"), "label")
    name = F.when(F.col("label") == 1, F.lit("Human")).when(F.col("label") == 0, F.lit("AI"))
    return counts.select("label", name.alias("class_name"), "rows")


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per label and generator with their percentage of all rows, in key order."""
    return class_distribution_of(tables.corpus_rows(spark, base_dir))


def class_distribution_of(corpus: DataFrame) -> DataFrame:
    counts = pr.count_by(corpus.select("label", "generated_by"), "label", "generated_by")
    shares = pr.with_share_of_total(counts, "rows", "percentage")
    position = F.row_number().over(Window.orderBy("label", "generated_by")).cast("int")
    return shares.select("label", "generated_by", "rows", "percentage", position.alias("position"))


def source_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per source split."""
    return source_distribution_of(tables.corpus_rows(spark, base_dir))


def source_distribution_of(corpus: DataFrame) -> DataFrame:
    return pr.count_by(corpus.select("source_split"), "source_split")


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column of the raw corpus, as one row."""
    return pr.null_profile(tables.corpus_rows(spark, base_dir))


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct texts (null as one value) and their difference."""
    return pr.duplicate_count(tables.corpus_rows(spark, base_dir).select("abstract_text"))


def length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label over non-null raw texts: character statistics and mean white-space pieces."""
    return pr.length_stats(tables.corpus_rows(spark, base_dir).select("label", "abstract_text"))


# ------------------------------------------------------------- style and TTR

TTR_BY_LABEL_SQL = f"""SELECT label, round(avg({q.ttr('abstract_text')}), 4) AS mean_ttr
FROM corpus_rows GROUP BY label"""

STYLE_BY_LABEL_SQL = f"""WITH {q.DOCS_CTE}
SELECT label, count(*) AS documents, avg({q.chars('abstract_text')}) AS mean_chars,
  avg({q.punct_ratio('abstract_text')}) AS mean_punct_ratio, avg({q.ttr('abstract_text')}) AS mean_ttr
FROM docs GROUP BY label"""

GENERATOR_STYLE_PROFILE_SQL = f"""WITH {q.DOCS_CTE}
SELECT source_split, generated_by, count(*) AS documents, avg({q.chars('abstract_text')}) AS mean_chars,
  avg({q.punct_ratio('abstract_text')}) AS mean_punct_ratio, avg({q.ttr('abstract_text')}) AS mean_ttr
FROM docs GROUP BY source_split, generated_by"""

TTR_HISTOGRAM_SQL = f"""WITH t AS (SELECT label, {q.ttr('abstract_text')} AS x FROM corpus_rows),
r AS (SELECT label, min(x) AS lo, max(x) AS hi FROM t GROUP BY label),
b AS (SELECT t.label, CASE WHEN r.hi = r.lo THEN 1
        ELSE least(floor(40 * (t.x - r.lo) / (r.hi - r.lo)) + 1, 40) END::INTEGER AS bin
      FROM t JOIN r USING (label)),
g AS (SELECT label, lo, hi, unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 41) END) AS bin FROM r)
SELECT g.label, g.bin::INTEGER AS bin,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 1) * (g.hi - g.lo) / 40 END AS bin_lo,
  CASE WHEN g.hi = g.lo THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / 40 END AS bin_hi,
  (SELECT count(*) FROM b WHERE b.label = g.label AND b.bin = g.bin) AS rows
FROM g"""


def ttr_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-row type-token ratio per label over the raw corpus, 4 decimals."""
    corpus = tables.corpus_rows(spark, base_dir)
    return (corpus.groupBy("label")
            .agg(F.round(F.avg(tx.type_token_ratio("abstract_text")), 4).alias("mean_ttr")))


def ttr_histogram(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    """Per label, per-row TTR counted in equal bins over the label's own range."""
    corpus = tables.corpus_rows(spark, base_dir)
    ttr = corpus.select("label", tx.type_token_ratio("abstract_text").alias("ttr"))
    return pr.equal_width_histogram(ttr, "label", "ttr", bins)


def style_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writing style of human and machine documents: count, mean chars, punctuation ratio, TTR."""
    docs = co.documents(tables.corpus_rows(spark, base_dir).select("row_id", "abstract_text", "label"))
    return pr.style_means(docs, ["label"])


def generator_style_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same style means per source split and generator."""
    cols = ["row_id", "abstract_text", "source_split", "generated_by"]
    docs = co.documents(tables.corpus_rows(spark, base_dir).select(*cols))
    return pr.style_means(docs, ["source_split", "generated_by"])


# ------------------------------------------------------- vocabulary and words

WORD_FREQUENCIES_SQL = f"""WITH {q.CLEAN_WORDS_CTE}
SELECT word, count(*) AS count FROM words WHERE word <> '' GROUP BY word"""

VOCABULARY_HAPAX_SQL = f"""WITH {q.CLEAN_WORDS_CTE},
f AS (SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word)
SELECT count(*) AS vocabulary, count_if(n = 1) AS hapax,
  round(100.0 * count_if(n = 1) / nullif(count(*), 0), 1) AS hapax_pct FROM f"""

TOP_WORDS_SQL = f"""WITH {q.CLEAN_WORDS_CTE},
d AS (SELECT row_id, count(*) FILTER (WHERE word <> '') AS n FROM words GROUP BY row_id),
all_words AS (SELECT word FROM words WHERE word <> ''
  UNION ALL SELECT '' FROM docs LEFT JOIN d USING (row_id) WHERE coalesce(d.n, 0) = 0),
f AS (SELECT word, count(*) AS count FROM all_words GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM f ORDER BY count DESC, word LIMIT 50"""

RANKED_VOCABULARY_SQL = f"""WITH {q.CLEAN_WORDS_CTE},
f AS (SELECT word, count(*) AS count FROM words WHERE word <> '' GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM f ORDER BY count DESC, word LIMIT 20"""

TOP_WORDS_BY_LABEL_SQL = f"""WITH {q.CLEAN_WORDS_CTE},
f AS (SELECT label, word, count(*) AS count FROM words WHERE word <> '' GROUP BY label, word),
r AS (SELECT label, row_number() OVER (PARTITION BY label ORDER BY count DESC, word)::INTEGER AS rank,
  word, count FROM f)
SELECT * FROM r WHERE rank <= 20"""

LENGTH_DISTRIBUTION_SQL = f"""WITH {q.CLEAN_WORDS_CTE},
d AS (SELECT docs.row_id, docs.label, greatest(count(words.word) FILTER (WHERE words.word <> ''), 1) AS wc
      FROM docs LEFT JOIN words USING (row_id) GROUP BY docs.row_id, docs.label)
SELECT label, wc::INTEGER AS word_count, count(*) AS documents FROM d GROUP BY label, wc"""


def clean_word_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with their clean words (normalized, stop-filtered, unstemmed; '' kept)."""
    docs = co.documents(tables.corpus_rows(spark, base_dir).select("row_id", "abstract_text", "label"))
    return co.with_clean_words(docs, tables.stopwords(spark, base_dir), out_col="words").select("row_id", "label", "words")


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every non-empty clean word over the documents."""
    return pr.word_counts(clean_word_docs(spark, base_dir), "words")


def vocabulary_hapax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary size, words seen once, and their percentage of the vocabulary."""
    return vocabulary_of(word_frequencies(spark, base_dir))


def vocabulary_of(freq: DataFrame) -> DataFrame:
    """Vocabulary, hapax and hapax percentage from (word, count) rows."""
    out = freq.agg(F.count(F.lit(1)).alias("vocabulary"), F.count_if(F.col("count") == 1).alias("hapax"))
    return out.select(F.col("vocabulary").cast("long"), F.col("hapax").cast("long"),
                      F.round(F.try_divide(100.0 * F.col("hapax"), F.col("vocabulary")), 1).alias("hapax_pct"))


def top_words(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent clean words; a document with no clean words contributes ''."""
    docs = clean_word_docs(spark, base_dir)
    nonempty = F.filter("words", lambda w: w != F.lit(""))
    words = docs.select(F.when(F.size(nonempty) == 0, F.array(F.lit(""))).otherwise(nonempty).alias("w"))
    counts = pr.word_counts(words, "w", keep_empty=True)
    return pr.top_k(counts, k, [F.desc("count"), F.asc("word")]).select("rank", "word", "count")


def ranked_vocabulary(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent non-empty clean words, ties by word."""
    counts = word_frequencies(spark, base_dir)
    return pr.top_k(counts, k, [F.desc("count"), F.asc("word")]).select("rank", "word", "count")


def top_words_by_label(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent non-empty clean words of each label."""
    return top_words_of(pr.word_counts(clean_word_docs(spark, base_dir), "words", ["label"]), k)


def top_words_of(label_words: DataFrame, k: int) -> DataFrame:
    """The k most frequent words per label from (label, word, count) rows."""
    ranked = pr.top_k(label_words, k, [F.desc("count"), F.asc("word")], ["label"])
    return ranked.select("label", "rank", "word", "count")


def length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per label and clean word count (a document without words counts 1)."""
    docs = clean_word_docs(spark, base_dir)
    wc = F.greatest(F.size(F.filter("words", lambda w: w != F.lit(""))), F.lit(1)).cast("int")
    return pr.count_by(docs.select("label", wc.alias("word_count")), "label", "word_count", name="documents")


def length_density(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of clean word counts per label on a ``points`` grid."""
    dist = length_distribution(spark, base_dir)
    return pr.gaussian_kde(dist, "label", "word_count", "documents", points)


def approx_vocabulary_size(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty clean words per label.

    The sketch keeps a fixed-size state per label, however large the vocabulary.
    """
    docs = clean_word_docs(spark, base_dir)
    words = docs.select("label", F.explode("words").alias("word")).where(F.col("word") != "")
    return words.groupBy("label").agg(F.approx_count_distinct("word", rsd).cast("double").alias("vocabulary"))


def approx_distinct_texts(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct non-null texts per source split.

    The sketch keeps a fixed-size state per split, so no text is shuffled.
    """
    corpus = tables.corpus_rows(spark, base_dir).select("source_split", "abstract_text")
    return corpus.groupBy("source_split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("abstract_text", rsd).cast("double").alias("distinct_texts"))
