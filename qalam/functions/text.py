"""Column functions for Arabic text normalization and stylometry.

Every function maps ``Column -> Column`` with built-in Spark SQL expressions,
so the work stays in the JVM, inside whole-stage code generation where Spark
supports it, and runs the same way in batch and streaming plans.

Regular expressions are Java patterns.  ``(?U)`` turns ``\\w`` and ``\\s``
into their Unicode definitions: ``\\s`` is the White_Space property and
``\\w`` covers Alphabetic, the marks Mn/Mc/Me, decimal digits, connector
punctuation and the joiners U+200C/U+200D.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arabic diacritics (harakat, tanwin, shadda, sukun and further marks) and the
# small Quranic marks: U+064B-U+065F and U+0617-U+061A.
DIACRITICS_PATTERN = r"[\x{0617}-\x{061A}\x{064B}-\x{065F}]"
DIACRITICS = "".join(map(chr, (*range(0x0617, 0x061B), *range(0x064B, 0x0660))))

# Letter folding: alef with madda, alef with hamza above, alef with hamza below
# become bare alef; alef maqsura becomes ya; ta marbuta becomes ha.
FOLD_FROM = "آأإىة"
FOLD_TO = "ااايه"

# White space: the Unicode White_Space property plus the information
# separators U+001C-U+001F, which Python's str.split() also treats as space.
WHITESPACE_CLASS = r"\s\x{1C}-\x{1F}"

# Everything outside the Arabic block U+0600-U+06FF that is not white space.
NON_ARABIC_PATTERN = r"(?U)[^\x{0600}-\x{06FF}" + WHITESPACE_CLASS + "]"
NON_ARABIC_RUN_PATTERN = r"[^\x{0600}-\x{06FF}]+"
WHITESPACE_RUN_PATTERN = r"(?U)[" + WHITESPACE_CLASS + "]+"
TOKEN_PATTERN = r"(?U)[^" + WHITESPACE_CLASS + "]+"

# A "punctuation mark" is any character that is neither a word character nor
# white space in the Unicode sense: symbols and emoji count, underscore and
# combining marks do not.
PUNCT_PATTERN = r"(?U)[^\w\s]"

# ASCII white space: space, tab, LF, VT, FF, CR.
ASCII_SPACE_CLASS = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullsafe(c: Column | str) -> Column:
    """Null text becomes the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the text is null or empty after trimming U+0020 spaces only.

    Tabs, line breaks and no-break spaces alone do not make a text blank.
    """
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def strip_diacritics(c: Column | str) -> Column:
    """Delete Arabic diacritics and Quranic marks; null gives ''."""
    return F.regexp_replace(nullsafe(c), DIACRITICS_PATTERN, "")


def fold_letters(c: Column | str) -> Column:
    """Fold alef variants to alef, alef maqsura to ya, ta marbuta to ha; null gives ''."""
    return F.translate(nullsafe(c), FOLD_FROM, FOLD_TO)


def filter_script(c: Column | str) -> Column:
    """Replace each character outside the Arabic block and white space by a space."""
    return F.regexp_replace(_col(c), NON_ARABIC_PATTERN, " ")


def collapse_whitespace(c: Column | str) -> Column:
    """Collapse white-space runs to one space and strip both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN_PATTERN, " "))


def normalize_arabic(c: Column | str) -> Column:
    """Diacritics deleted, letters folded, script filtered, spaces collapsed.

    Never null; idempotent; the result holds only Arabic-block characters
    separated by single spaces.  The block holds no white space, so one pass
    filters and collapses; ``translate`` deletes letters that have no counterpart.
    """
    folded = F.translate(nullsafe(c), FOLD_FROM + DIACRITICS, FOLD_TO)
    return F.trim(F.regexp_replace(folded, NON_ARABIC_RUN_PATTERN, " "))


def space_words(c: Column | str) -> Column:
    """Split a normalized text on single spaces; '' gives ['']."""
    return F.split(_col(c), " ", -1)


def char_count(c: Column | str) -> Column:
    """Number of code points; null gives 0."""
    return F.coalesce(F.char_length(_col(c)), F.lit(0)).cast("int")


def whitespace_pieces(c: Column | str) -> Column:
    """Pieces after splitting at ASCII white-space runs, empty ends kept; null stays null."""
    return F.size(F.split(_col(c), ASCII_SPACE_CLASS + "+", -1)).cast("int")


def unique_punct_count(c: Column | str) -> Column:
    """Number of distinct punctuation characters (see PUNCT_PATTERN); null gives 0."""
    found = F.regexp_extract_all(_col(c), F.lit(PUNCT_PATTERN), 0)
    return F.coalesce(F.size(F.array_distinct(found)), F.lit(0)).cast("int")


def unique_punct_ratio(c: Column | str) -> Column:
    """Distinct punctuation characters over code points; 0.0 when null or empty."""
    return F.coalesce(F.try_divide(unique_punct_count(c), char_count(c)), F.lit(0.0)).cast("double")


def tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters (Unicode White_Space and U+001C-U+001F)."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def type_token_ratio(c: Column | str) -> Column:
    """Distinct tokens over tokens, case-sensitive; 0.0 without tokens or for null."""
    t = tokens(c)
    return F.coalesce(F.try_divide(F.size(F.array_distinct(t)), F.size(t)), F.lit(0.0)).cast("double")


def ascii_tokenize(c: Column | str) -> Column:
    """Lower-case, then split at every single ASCII white-space character.

    Empty tokens between adjacent separators and a leading empty token are
    kept; empty tokens at the end are dropped.  '' gives [''] and a text of
    separators only gives [].  Null counts as ''.
    """
    lowered = F.lower(nullsafe(c))
    stripped = F.regexp_replace(lowered, ASCII_SPACE_CLASS + r"+\z", "")
    return (F.when((stripped == F.lit("")) & (lowered != F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ASCII_SPACE_CLASS, -1)))


def md5_bucket(c: Column | str, seed: str = "42", buckets: int = 100) -> Column:
    """Deterministic bucket in [0, buckets): first 8 hex digits of MD5(seed ':' value), mod buckets.

    The value is rendered as a decimal string (for numbers) or used as stored
    (for strings) and hashed as UTF-8.  The bucket does not depend on
    partitioning, row order or reruns.
    """
    keyed = F.concat(F.lit(f"{seed}:"), _col(c).cast("string"))
    first32 = F.conv(F.substring(F.md5(keyed), 1, 8), 16, 10).cast("long")
    return F.pmod(first32, F.lit(buckets)).cast("int")


def split_name(bucket: Column, train_below: int = 70, validation_below: int = 85) -> Column:
    """'train', 'validation' or 'test' for an md5 bucket in [0, 100)."""
    return (F.when(bucket < train_below, F.lit("train"))
            .when(bucket < validation_below, F.lit("validation"))
            .otherwise(F.lit("test")))
