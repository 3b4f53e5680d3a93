"""Document fingerprints that tell how much two versions share.

A text's passages are hashed into an invertible Bloom lookup table: every
digest is added to three cells that keep a count, the XOR of the digests and
the XOR of their checksums.  Subtracting two tables cancels what the versions
share, and peeling cells that hold a single digest recovers the rest.  Longer
texts get several tables, each for a part of the digests.  Where peeling fails
a table was too small, and the comparison is repeated with four in its place.

A passage ends with its line, and within a line after words that their hash
picks, so an edit changes only the passages around it, however long the line.
The first words of a text are cut more finely, which gives short texts several
passages too.

A fingerprint is the text's first lookup table, written as JSON, so stored
fingerprints can be compared later without the texts (``fingerprint_likeness``).

Everything is SQL functions over arrays, inside the executors' JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.llm.common import read_documents, stored

ROUNDS = 8
SPLIT = 4
TABLE_DIGESTS = 24
FIRST_TABLES = 16

# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and ideographs.
_UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
_WORD = rf"(?:[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,24}})?[^\S\n]*\n?"
_ENDS = "filter(transform(words, (w, i) -> if(endswith(w, '\n') or xxhash64(w) & if(i < 32, 3L, 31L) = 0L, i + 1, 0)), e -> e > 0)"
_PASSAGES = f"""transform(array(regexp_extract_all(concat(coalesce(%s, ''), '\n'), r'{_WORD}', 0)), words ->
    transform(array({_ENDS}), ends -> array_distinct(transform(ends, (e, i) ->
        xxhash64(slice(words, coalesce(get(ends, i - 1), 0) + 1, e - coalesce(get(ends, i - 1), 0))))))[0])[0]"""

_CELLS = "array(%s)" % ", ".join(f"struct({15 << shift}L as bits, {slot << shift}L as slot)" for shift in (8, 12, 16) for slot in range(16))
_TABLE = f"""transform({_CELLS}, c -> aggregate(filter({{digests}}, d -> d & c.bits = c.slot), array(0L, 0L, 0L),
    (cell, d) -> array(cell[0] + 1L, cell[1] ^ d, cell[2] ^ xxhash64(d))))"""
_MINUS = "zip_with({a}, {b}, (x, y) -> array(x[0] - y[0], x[1] ^ y[1], x[2] ^ y[2]))"
_PURE = "array_distinct(transform(filter(state.cells, x -> abs(x[0]) = 1L and xxhash64(x[1]) = x[2]), x -> array(x[0], x[1])))"
_PEEL = """aggregate(sequence(1, %d), named_struct('cells', {cells}, 'found', 0L), (state, turn) ->
    aggregate(array(%s), state, (old, pure) -> if(size(pure) = 0, old, named_struct(
        'cells', zip_with(old.cells, %s, (cell, c) -> aggregate(filter(pure, p -> p[1] & c.bits = c.slot), cell,
            (x, p) -> array(x[0] - p[0], x[1] ^ p[1], x[2] ^ xxhash64(p[1])))),
        'found', old.found + size(pure)))))""" % (ROUNDS, _PURE, _CELLS)


def passage_digests(text: str) -> Column:
    """Distinct digests of the passages of a text column; a null text is the empty text."""
    return F.expr(_PASSAGES % text)


def lookup_table(digests: str) -> Column:
    """The 48 cells (count, digests, checksums) of a column of digests."""
    return F.expr(_TABLE.format(digests=digests))


def fingerprint(digests: str) -> Column:
    """The lookup table of a column of digests as text."""
    return F.to_json(lookup_table(digests))


def fingerprint_likeness(a: str, b: str) -> Column:
    """Share of passages, of both texts together, that two fingerprint columns have in common.

    Null where the texts differ in more passages than one table can tell apart.
    """
    left, right = (f"from_json({c}, 'array<array<bigint>>')" for c in (a, b))
    peeled = _PEEL.format(cells=_MINUS.format(a=left, b=right))
    # Every digest is in one of the first 16 cells.
    size = " + ".join(f"aggregate(slice({c}, 1, 16), 0L, (n, cell) -> n + cell[0])" for c in (left, right))
    return F.expr(f"""transform(array({peeled}), x -> if(forall(x.cells, c -> c[0] = 0L and c[1] = 0L),
        1 - x.found / ({size}), null))[0]""")


def _dealt(pairs: DataFrame, tables: Column) -> DataFrame:
    """The pairs with their digests dealt to a number of tables, a power of two, by their low bits."""
    parts = pairs.withColumn("last", tables - 1).withColumn("part", F.explode(F.sequence(F.lit(0), "last")))
    return parts.select("pair", *[F.expr(f"filter({c}, d -> (d & last) = part)").alias(c) for c in "ab"])


def differing_passages(pairs: DataFrame) -> DataFrame:
    """How many digests each pair does not share: (pair, differing).

    ``pairs`` has a unique struct or value ``pair`` and digest arrays ``a`` and ``b``.
    """
    settled, level = [], 0
    enough = [F.when(F.size("a") + F.size("b") <= n * TABLE_DIGESTS, n) for n in (1, 2, 4, 8)]
    pairs = _dealt(pairs, F.coalesce(*enough, F.lit(FIRST_TABLES)))
    while True:
        tables = pairs.withColumn("left", lookup_table("a")).withColumn("right", lookup_table("b"))
        peeled = tables.select("pair", "a", "b", F.expr(_PEEL.format(cells=_MINUS.format(a="left", b="right"))).alias("peeled"))
        clean = F.forall("peeled.cells", lambda cell: (cell[0] == 0) & (cell[1] == 0))
        level += 1
        tried = stored(peeled.select("pair", F.when(clean, F.col("peeled.found")).alias("found"),
                                     *[F.when(~clean, F.col(c)).alias(c) for c in "ab"]), "sketches")
        settled.append(tried.where("found is not null").select("pair", "found"))
        failed = tried.where("found is null")
        if failed.isEmpty():
            return reduce(DataFrame.union, settled).groupBy("pair").agg(F.sum("found").alias("differing"))
        again = [F.expr(f"transform({c}, d -> xxhash64(d, {level}))").alias(c) for c in "ab"]
        pairs = _dealt(failed.select("pair", *again), F.lit(SPLIT))


def following_ids(docs: DataFrame) -> DataFrame:
    """Each doc_id with the next smaller one; the smallest is followed by the largest."""
    ids = docs.select("doc_id").where("doc_id is not null")
    parts = max(1, ids.count() // 100_000 + 1)
    ranged = stored(ids.repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id()), "sketches")
    heads = ranged.groupBy("part").agg(F.max("doc_id").alias("head"))
    down = Window.orderBy(F.desc("part"))
    heads = heads.select("part", F.coalesce(F.lead("head").over(down), F.first("head").over(down)).alias("head"))
    after = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return ranged.withColumn("after", after).join(heads, "part").select("doc_id", F.coalesce("after", "head").alias("next_id"))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and their likeness.

    The edited version ends in the beginning of the next document in falling
    order of ids, in place of the last half.  Likeness is the share of
    passage digests, of both versions together, that the two have in common.
    """
    docs = read_documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    follow = following_ids(docs)
    sizes = docs.select("doc_id", F.length("text").alias("n_chars"))
    wanted = follow.join(sizes, "doc_id").select(F.col("doc_id").alias("before"), F.col("next_id").alias("doc_id"), F.expr("n_chars div 2").cast("int").alias("half"))
    ends = docs.join(wanted, "doc_id").select(F.col("before").alias("doc_id"), F.expr("substring(text, 1, half)").alias("ending"), "half",
                                              passage_digests("text").alias("next"))
    n_chars = F.length("text").cast("long")
    edited = docs.join(ends, "doc_id").withColumn("n_chars", n_chars) \
        .withColumn("edited", F.expr("concat(substring(text, 1, cast(n_chars as int) - half), ending)"))
    digests = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "next",
                            passage_digests("text").alias("own"), passage_digests("edited").alias("changed"))
    versions = stored(digests.select("*", *[F.size(c).alias(f"n_{c}") for c in ("own", "changed", "next")]), "sketches")
    against = F.explode(F.array(F.struct(F.lit("edited").alias("kind"), F.col("changed").alias("b")), F.struct(F.lit("next").alias("kind"), F.col("next").alias("b"))))
    pairs = versions.select("doc_id", F.col("own").alias("a"), against.alias("other"))
    differing = differing_passages(pairs.select(F.struct("doc_id", "other.kind").alias("pair"), "a", "other.b"))
    counts = differing.groupBy("pair.doc_id").agg(*[F.max(F.when(F.col("pair.kind") == kind, F.col("differing"))).alias(f"d_{kind}") for kind in ("edited", "next")])
    likeness = lambda gone, size: 1 - F.col(gone) / (F.col("n_own") + F.col(size))
    return versions.join(counts, "doc_id").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint("own").alias("fingerprint"), fingerprint("changed").alias("edited_fingerprint"),
        likeness("d_edited", "n_changed").alias("near_edited"), likeness("d_next", "n_next").alias("near_next"))
