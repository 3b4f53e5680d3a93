"""Model features: cleaning and stylometric transformers and the hashed TF-IDF pipeline.

The detector's features are two stylometric scalars of the raw text (its
code points and its unique-punctuation ratio) followed by the TF-IDF of the
stemmed clean text in ``NUM_BUCKETS`` hashed buckets.  The cleaning and
stylometric steps are ML ``Transformer`` stages, so a fitted pipeline goes
from raw ``abstract_text`` to a score and can be saved and loaded as one
model.  Hashing and IDF are Spark's ``HashingTF`` and ``IDF``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.functions.hashing import NUM_BUCKETS
from qalam.functions.isri import stem_text
from qalam.functions.stopwords import drop_listed

CHARS_COL = "f1_total_chars"
PUNCT_COL = "f24_unique_punct_ratio"
CLEAN_COL = "abstract_text_clean"
WORDS_COL = "clean_words"
TF_COL = "tf"
TFIDF_COL = "tfidf"
FEATURES_COL = "features"


class TextCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Raw text to clean text: normalize, drop stop words, ISRI-stem each word.

    Also adds ``wordsCol``, the clean text split on single spaces (a text
    with no words gives ``['']``).  When ``precleanedCol`` names a column of
    the input holding a non-empty clean text, that text is used as is.
    """

    stopWords = Param(Params._dummy(), "stopWords", "words dropped before stemming",
                      typeConverter=TypeConverters.toListString)
    wordsCol = Param(Params._dummy(), "wordsCol", "output column of clean words",
                     typeConverter=TypeConverters.toString)
    precleanedCol = Param(Params._dummy(), "precleanedCol", "optional input column of clean text",
                          typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "abstract_text", outputCol: str = CLEAN_COL,
                 stopWords: list[str] | None = None, wordsCol: str = WORDS_COL,
                 precleanedCol: str = CLEAN_COL):
        super().__init__()
        self._setDefault(inputCol="abstract_text", outputCol=CLEAN_COL, stopWords=[], wordsCol=WORDS_COL,
                         precleanedCol=CLEAN_COL)
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        text = self.getInputCol()
        words = tx.space_words(tx.normalize_arabic(text))
        kept = drop_listed(words, self.getOrDefault(self.stopWords))
        clean = stem_text(F.array_join(kept, " "))
        pre = self.getOrDefault(self.precleanedCol)
        if pre in df.columns:
            clean = F.when(F.coalesce(F.length(pre), F.lit(0)) > 0, F.col(pre)).otherwise(clean)
        out = df.withColumn(self.getOutputCol(), clean)
        return out.withColumn(self.getOrDefault(self.wordsCol), tx.space_words(self.getOutputCol()))


class StyleScalars(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the stylometric scalars of the raw text: code points and unique-punctuation ratio."""

    @keyword_only
    def __init__(self, inputCol: str = "abstract_text"):
        super().__init__()
        self._setDefault(inputCol="abstract_text")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        text = self.getInputCol()
        return df.withColumns({CHARS_COL: tx.char_count(text), PUNCT_COL: tx.unique_punct_ratio(text)})


def text_stages(stop_words: list[str], num_buckets: int = NUM_BUCKETS) -> list:
    """Cleaning, stylometric scalars and term hashing: the stages that need no fitting."""
    return [TextCleaner(stopWords=stop_words), StyleScalars(),
            HashingTF(inputCol=WORDS_COL, outputCol=TF_COL, numFeatures=num_buckets)]


def idf_stage() -> IDF:
    """IDF over the hashed term counts: ln((N + 1) / (df + 1)), N and df over the fitting rows."""
    return IDF(inputCol=TF_COL, outputCol=TFIDF_COL, minDocFreq=0)


def assembler() -> VectorAssembler:
    """The feature vector: characters, punctuation ratio, then the TF-IDF buckets.

    Rows with a null or NaN input are skipped rather than failing the job.
    """
    return VectorAssembler(inputCols=[CHARS_COL, PUNCT_COL, TFIDF_COL], outputCol=FEATURES_COL,
                           handleInvalid="skip")
