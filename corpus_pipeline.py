"""A corpus prepared for training in five stages.

Each stage takes the documents its predecessor kept.  ``run`` writes every
stage's result to the shared checkpoint folder, so that a lost executor costs
at most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalam.llm.common import read_documents, stored
from qalam.llm.language import keep_identified
from qalam.llm.mixing import order_by_mix
from qalam.llm.pieces import default_vocabulary
from qalam.llm.pieces import encode as encode_texts
from qalam.llm.repeats import drop_repeats
from qalam.llm.simhash import keep_one_per_group

POSITION = "mix_position"


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose language cannot be told from their text, and fill in missing languages."""
    return keep_identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or an earlier part, already holds."""
    return drop_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that interleaves the sources by their target weights."""
    return order_by_mix(docs, position_col=POSITION)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into SentencePiece ids, each with its position in the mix."""
    return encode_texts(docs, default_vocabulary(), position_col=POSITION)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
