"""Stop-word removal.

A stop list is a fixed table of function words.  Its distinct words are read
once and inlined as a literal set, which Catalyst turns into a hash-set lookup
inside the array ``filter`` lambda: no shuffle and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stop_word_list(stop_df: DataFrame, word_col: str = "word") -> list[str]:
    """The distinct stop words, sorted."""
    words = stop_df.where(F.col(word_col).isNotNull()).select(word_col).distinct().collect()
    return sorted(r[0] for r in words)


def drop_listed(words: Column, stop_words: list[str]) -> Column:
    """Keep the space-free words of an array that are not in ``stop_words``; order and repeats kept.

    Where nothing is left the result is [''], like that of a text without words.
    """
    kept = F.filter(words, lambda w: ~w.isin(*stop_words)) if stop_words else words
    return F.split(F.array_join(kept, " "), " ", -1)
