"""Feature hashing of words into a fixed number of buckets, by MLlib's ``HashingTF``."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 10_000


def with_bucket_counts(df: DataFrame, words_col: str, out_col: str) -> DataFrame:
    """Add an array of (bucket, count) structs over a word array, buckets ascending."""
    hashed = HashingTF(inputCol=words_col, outputCol="__tf", numFeatures=NUM_BUCKETS).transform(df)
    hashed = hashed.withColumn("__tf", F.unwrap_udt("__tf"))
    pairs = F.expr("transform(arrays_zip(__tf.indices, __tf.values), "
                   "p -> named_struct('bucket', p.indices, 'count', cast(p.values as bigint)))")
    return hashed.withColumn(out_col, pairs).drop("__tf")
