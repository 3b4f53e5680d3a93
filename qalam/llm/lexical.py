"""Ranked lexical search: the documents that share the most telling words with each item.

The vocabulary of the items is split among term owners, the rarest terms first.
Documents are dealt into blocks.  For every block a bundle of items passes one
owner after the other, carrying a sparse list of document scores for each item.
An owner adds its terms' whole-number contributions from its postings of the
block, and then drops the documents that the remaining terms can no longer lift
into the block's first places.  That bound is safe, so results are exact.  After
the last owner the blocks' first places are merged.

Only words that occur in some item leave the scan of the texts, and they are
counted before they travel.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.llm.common import read_documents, stored
from qalam.sources.tables import table_path

PLACES = 10
BLOCK_DOCUMENTS = 4_096
BUNDLE_ITEMS = 1_000
# An owner holds the terms found in less than one of so many documents; the last one holds the rest.
RARER_THAN = (64, 8)
HIGHEST_SHARE = 1_000_000

_TERM, _BREAK = (rf"[{sign}\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]" for sign in ("^", ""))
# Texts are cut into pieces that end between terms, so that a long one is never held as one list of words.
_PIECES = f"regexp_extract_all(text, '(?s).{{0,65535}}{_BREAK}|{_TERM}+', 0)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWERED = f"if(octet_length(piece) = length(piece), lower(piece), translate(piece, '{_CAPITALS}', '{_CAPITALS.lower()}'))"
_ALL_TERMS = ""
_WHOLE = -1

_STATE = "bundle long, block long, item_id long, terms array<struct<term:long,weight:long,owner:int>>, docs array<long>, scores array<long>"
_TERMS = pa.list_(pa.struct({"term": pa.int64(), "weight": pa.int64(), "owner": pa.int32()}))


def terms_of(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, times): a row for each term of the texts, and one with the empty term and the number of terms per piece.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A to Z are lower-cased.
    """
    pieces = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null") \
        .select("id", F.explode(F.expr(_PIECES)).alias("piece"))
    words = pieces.select("id", F.expr(f"regexp_extract_all({_LOWERED}, '{_TERM}+', 0)").alias("words"))
    counted = words.select("id", F.size("words").cast("long").alias("n_words"), F.concat(F.array(F.lit(_ALL_TERMS)), "words").alias("words"))
    return counted.select("id", "n_words", F.explode("words").alias("term")) \
        .select("id", "term", F.when(F.col("term") == _ALL_TERMS, F.col("n_words")).otherwise(1).alias("times"))


def _weight(n_docs: int, found_in: Column) -> Column:
    return F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * found_in + 1)))


def _lists(table: pa.Table, name: str) -> list[np.ndarray]:
    column = table[name].combine_chunks()
    flat, offsets = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy() - column.offsets[0].as_py()
    return [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def add_contributions(owner: int, n_docs: int, n_terms: int, places: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function in which a term owner adds its contributions to the scores that a bundle of items carries."""
    def run(items: pa.Table, postings: pa.Table) -> pa.Table:
        items = items.set_column(items.column_names.index("terms"), "terms", items["terms"].cast(_TERMS))
        term, doc, times = (postings[c].to_numpy() for c in ("term", "doc", "times"))
        whole = term == _WHOLE
        order = np.argsort(doc[whole])
        docs, lengths = doc[whole][order], times[whole][order]
        spread = 10 + 90 * lengths * n_docs // n_terms
        order = np.flatnonzero(~whole)[np.argsort(term[~whole], kind="stable")]
        place = np.searchsorted(docs, doc[order])
        share = 1_000_000_000 * times[order] // (1000 * times[order] + 8 * spread[place])
        kept_docs, kept_scores = [], []
        for terms, carried, scores in zip(items["terms"].to_pylist(), _lists(items, "docs"), _lists(items, "scores"), strict=True):
            total = np.zeros(len(docs), np.int64)
            total[np.searchsorted(docs, carried)] = scores
            own = [(t["term"], t["weight"]) for t in terms if t["owner"] == owner]
            bounds = np.searchsorted(term[order], [[t, t + 1] for t, _ in own]).reshape(-1, 2)
            for (_, weight), (start, end) in zip(own, bounds, strict=True):
                total[place[start:end]] += weight * share[start:end]
            to_come = HIGHEST_SHARE * sum(t["weight"] for t in terms if t["owner"] > owner)
            least = np.partition(total, -places)[-places] if len(total) > places else 0
            keep = np.flatnonzero((total > 0) & (total + to_come >= least))
            kept_docs.append(docs[keep])
            kept_scores.append(total[keep])
        offsets = pa.array(np.append(0, np.cumsum([len(d) for d in kept_docs])), pa.int32())
        for name, kept in (("docs", kept_docs), ("scores", kept_scores)):
            column = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *kept])))
            items = items.set_column(items.column_names.index(name), name, column)
        return items
    return run


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", places: int = PLACES) -> DataFrame:
    """The ``places`` best documents for every item: item_id, rank (from 1), doc_id, score.

    A term counts the more, the fewer documents hold it, and less in long
    documents; each of an item's terms counts once.  Higher scores come first,
    ties go to the smaller doc_id, and documents that score nothing are left out.
    Ids are whole numbers.  Rows without id or text take no part; rows that
    repeat an id are one document, or one item, with all their texts.
    """
    asked = terms_of(items, item_id_col, item_text_col).where(F.col("term") != _ALL_TERMS).select(F.col("id").alias("item_id"), "term").distinct()
    asked = stored(asked, "lexical")
    numbers = asked.select("term").distinct().select("term", F.monotonically_increasing_id().alias("number"))
    numbers = stored(numbers.union(docs.sparkSession.createDataFrame([(_ALL_TERMS, _WHOLE)], "term string, number long")), "lexical")
    counted = terms_of(docs, id_col, text_col).join(numbers, "term").groupBy(F.col("id").alias("doc"), F.col("number").alias("term")) \
        .agg(F.sum("times").alias("times"))
    counted = stored(counted, "lexical")
    whole = counted.where(F.col("term") == _WHOLE)
    n_docs, n_terms = whole.agg(F.count_if(F.col("times") > 0), F.coalesce(F.sum("times"), F.lit(0))).first()
    blocks, bundles = -(-n_docs // BLOCK_DOCUMENTS) or 1, -(-asked.select("item_id").distinct().count() // BUNDLE_ITEMS) or 1

    found_in = counted.where(F.col("term") != _WHOLE).groupBy("term").agg(F.count("*").alias("found_in"))
    owner = F.lit(len(RARER_THAN))
    for place, rarity in reversed(list(enumerate(RARER_THAN))):
        owner = F.when(F.col("found_in") * rarity < n_docs, place).otherwise(owner)
    owned = stored(found_in.select("term", _weight(n_docs, F.col("found_in")).alias("weight"), owner.alias("owner")).where("weight > 0"), "lexical")

    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    described = asked.join(numbers, "term").select("item_id", F.col("number").alias("term")).join(owned, "term")
    none = F.array().cast("array<long>")
    state = described.groupBy("item_id").agg(F.collect_list(F.struct("term", "weight", "owner")).alias("terms")) \
        .select(F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle"), "item_id", "terms").withColumn("block", each(blocks)) \
        .select("bundle", "block", "item_id", "terms", none.alias("docs"), none.alias("scores"))
    place = [F.pmod(F.xxhash64("doc"), F.lit(blocks)).alias("block"), "doc", "term", "times"]
    postings = counted.join(owned, "term").select("owner", *place)
    for stage in range(len(RARER_THAN) + 1):
        held = postings.where(F.col("owner") == stage).drop("owner").union(whole.where("times > 0").select(*place)).withColumn("bundle", each(bundles))
        state = state.groupBy("bundle", "block").cogroup(held.groupBy("bundle", "block")) \
            .applyInArrow(add_contributions(stage, n_docs, n_terms, places), _STATE)
    found = state.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("hit")) \
        .select("item_id", F.col("hit.docs").alias("doc_id"), F.col("hit.scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= places).select("item_id", "rank", "doc_id", "score")


def rank_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return rank_documents(read_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))
