"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in at most two of 64 bits are linked, and linked
documents form groups.  Two such fingerprints agree in at least six of eight
bytes, so each distinct fingerprint is filed under its 28 choices of six
bytes.  Inside a file, a table holds every fingerprint's Hamming distance to
fixed reference fingerprints: the distances of a pair to any reference can
differ by no more than the pair's own distance, which discards most pairs
without comparing them.  Survivors are compared bit by bit.  Equal
fingerprints were merged before, so a file holds at most 65,536 of them.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.common import read_documents, stored
from qalam.llm.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PIECE = 1 << 22
SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIVOTS = np.random.default_rng(2024).integers(0, 1 << 64, 16, dtype=np.uint64)


def fingerprint(text: str) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes."""
    data = text.encode("utf-8", "surrogatepass").lower()
    bits, count, words, at = np.zeros(64, np.int64), 0, [], 0
    while at < len(data):
        gap = SPACE.search(data, at + PIECE)
        end = gap.end() if gap else len(data)
        words = words[1 - SHINGLE_WORDS:] + data[at:end].split()
        at = end
        if len(words) >= SHINGLE_WORDS or (at == len(data) and not count and words):
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            n = max(1, len(words) - SHINGLE_WORDS + 1)
            hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED)
                      for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)]
            octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
            bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
            count += n
    return int(np.packbits(2 * bits > count, bitorder="little").view("<i8")[0])


def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(text) for text in texts.fillna("")], dtype="int64")


def links_within(file: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one file which lie within ``max_bits`` of each other."""
    prints = np.unique(file)
    values = prints.view(np.uint64)
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    group = np.arange(len(prints))
    links = []
    for i in range(len(prints) - 1):
        near = i + 1 + np.flatnonzero(np.abs(table[i + 1:] - table[i]).max(axis=1) <= max_bits)
        near = near[np.bitwise_count(values[near] ^ values[i]) <= max_bits]
        for other in np.unique(group[near]):
            if other != group[i]:
                member = int(near[group[near] == other][0])
                links.append((int(prints[i]), int(prints[member])))
                group[group == other] = group[i]
    return links


def file_links(files: pd.Series) -> pd.Series:
    return pd.Series([[{"a": a, "b": b} for a, b in links_within(np.asarray(file, np.int64))] for file in files])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row as (id, print), its fingerprint as a signed number."""
    fingerprint_of = F.pandas_udf(fingerprints, "long")
    return stored(docs.select(F.col(id_col).alias("id"), fingerprint_of(F.col(text_col)).alias("print")), "simhash")


def grouped_fingerprints(prints: DataFrame) -> DataFrame:
    """Every distinct fingerprint with the smallest id that has it (first) and its group's smallest fingerprint (root)."""
    links_of = F.pandas_udf(file_links, "array<struct<a:long,b:long>>")
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"))
    masks = [sum(0xFF << 8 * byte for byte in kept) for kept in combinations(range(8), 8 - MAX_BITS)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filed = distinct.repartition(spread, "print").select("print", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    files = filed.groupBy("mask", F.col("print").bitwiseAND(F.col("mask")).alias("key")) \
        .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    links = files.select(F.explode(links_of("prints")).alias("link")).select("link.a", "link.b")
    roots = connected_components(links)
    return distinct.join(roots, distinct["print"] == roots["node"], "left") \
        .select("print", "first", F.coalesce("root", "print").alias("root"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every row: id, fingerprint (16 hex digits), component_id.

    component_id is the smallest id that can be reached over links, the row's
    own included.  A null text counts as empty; texts without words have
    fingerprint zero and are linked like any other.
    """
    prints = with_fingerprints(docs, id_col, text_col)
    grouped = grouped_fingerprints(prints)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = grouped.join(smallest, "root").select("print", "component_id")
    return prints.join(groups, "print").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_documents(spark, base_dir))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    grouped = grouped_fingerprints(with_fingerprints(docs, "doc_id", "text"))
    kept = grouped.groupBy("root").agg(F.min("first").alias("doc_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
