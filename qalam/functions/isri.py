"""ISRI Arabic root stemming, as a per-word helper and a vectorized Spark function.

The ISRI stemmer (Taghva, Elkhoury and Coombs, "Arabic Stemming Without a
Root Dictionary", ITCC 2005) needs no root dictionary.  For one word it

1. strips a three-letter prefix (words of six letters or more) or a
   two-letter one (five or more), then likewise a suffix;
2. drops the first of two initial waws and maps an initial hamza-alef to alef;
3. matches the word against the affix patterns of its length (4 to 7),
   keeping the root letters of the first pattern that fits;
4. falls back to stripping one-letter suffixes and prefixes, and tries the
   patterns of the shorter length again.

Words are expected with diacritics already removed; words of three letters or
fewer are returned unchanged.  The word list a text is cut into, the stop
list and everything else stay Spark expressions; only this per-word rule set
runs in Python, once for each distinct word of an Arrow batch and with a per-worker
cache of stemmed words, since a corpus repeats a bounded vocabulary.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Affixes of the ISRI stemmer, as published, in the order they are tried.
PREFIXES_3 = ("كال", "بال", "ولل", "وال")
PREFIXES_2 = ("ال", "لل")
PREFIXES_1 = ("ل", "ب", "ف", "س", "و", "ي", "ت", "ن", "ا")
SUFFIXES_3 = ("تمل", "همل", "تان", "تين", "كمل")
SUFFIXES_2 = ("ون", "ات", "ان", "ين", "تن", "كم", "هن", "نا", "يا", "ها", "تم", "كن", "ني",
              "وا", "ما", "هم")
SUFFIXES_1 = ("ة", "ه", "ي", "ك", "ت", "ا", "ن")

# Word patterns of the ISRI stemmer, by word length and in the order they are
# tried.  In a template "*" marks a root letter, "=" a letter that must equal
# another one (given by position pairs) and any other character must appear
# literally; the stem is the root letters in order.  The conventional
# pattern names (with fa-ain-lam standing for the root) follow each group.
PATTERNS_4 = (
    "م***",                      # مفعل
    "*ا**",                      # فاعل
    "**ا*", "**و*", "**ي*",      # فعال فعول فعيل
    "***ة",                      # فعلة
)
PATTERNS_5_TO_3 = (
    "ا*ت**", "ا*ا**",            # افتعل افاعل
    "م**ا*", "م**ي*", "م**و*",   # مفعال مفعيل مفعول
    "ا***ة", "ت***ة", "م***ة",   # افعلة تفعلة مفعلة
    "م*ت**", "ي*ت**", "ت*ت**",   # مفتعل يفتعل تفتعل
    "م*ا**", "ت*ا**",            # مفاعل تفاعل
    "**ا*ة", "**و*ة",            # فعالة فعولة
    "ان***", "من***",            # انفعل منفعل
    "ا**ا*",                     # افعال
    "***ان",                     # فعلان
    "ت**ي*",                     # تفعيل
    "*ا*و*",                     # فاعول
    "*وا**",                     # فواعل
    "**ائ*",                     # فعائل
    "*ا**ة",                     # فاعلة
    "**ا*ي",                     # فعالي
)
PATTERNS_5_TO_4 = (
    "ت****", "ا****", "م****",   # تفعلل افعلل مفعلل
    "****ة",                     # فعللة
    "**ا**",                     # فعالل
)
PATTERNS_6_TO_3 = (
    "است***", "مست***",          # استفعل مستفعل
    "م**ا*ة",                    # مفعالة
    "ا*ت*ا*",                    # افتعال
    ("ا*=و**", ((2, 4),)),       # افعوعل: "=" repeats the root letter at position 4
    "ت*ا*ي*",                    # تفاعيل
)
PATTERNS_6_TO_4 = (
    "ا***ا*",                    # افعلال
    "مت****",                    # متفعلل
)

_INITIAL_HAMZA = {"أ": "ا", "إ": "ا", "آ": "ا"}


def _compile(patterns):
    compiled = []
    for p in patterns:
        template, same = (p, ()) if isinstance(p, str) else p
        fixed = tuple((i, ch) for i, ch in enumerate(template) if ch not in "*=")
        roots = tuple(i for i, ch in enumerate(template) if ch == "*")
        compiled.append((len(template), fixed, roots, same))
    return tuple(compiled)


_P4 = _compile(PATTERNS_4)
_P53 = _compile(PATTERNS_5_TO_3)
_P54 = _compile(PATTERNS_5_TO_4)
_P63 = _compile(PATTERNS_6_TO_3)
_P64 = _compile(PATTERNS_6_TO_4)


def _match(word: str, patterns) -> str | None:
    """Root letters of the first pattern that fits ``word``, or None."""
    n = len(word)
    for length, fixed, roots, same in patterns:
        if length != n:
            continue
        if all(word[i] == ch for i, ch in fixed) and all(word[a] == word[b] for a, b in same):
            return "".join(word[i] for i in roots)
    return None


def _strip_prefix(word: str, prefixes, min_len: int) -> str:
    if len(word) >= min_len:
        for p in prefixes:
            if word.startswith(p):
                return word[len(p):]
    return word


def _strip_suffix(word: str, suffixes, min_len: int) -> str:
    if len(word) >= min_len:
        for s in suffixes:
            if word.endswith(s):
                return word[:-len(s)]
    return word


def _suffix1(word: str) -> str:
    return _strip_suffix(word, SUFFIXES_1, 0)


def _prefix1(word: str) -> str:
    return _strip_prefix(word, PREFIXES_1, 0)


def _length4(word: str) -> str:
    root = _match(word, _P4)
    if root is not None:
        return root
    word = _suffix1(word)
    return _prefix1(word) if len(word) == 4 else word


def _length5(word: str) -> str:
    root = _match(word, _P53)
    if root is None:
        word = _suffix1(word)
        if len(word) == 5:
            word = _prefix1(word)
    else:
        word = root
    if len(word) == 4:
        return _length4(word)
    if len(word) == 5:
        root = _match(word, _P54)
        return word if root is None else root
    return word


def _length6(word: str) -> str:
    root = _match(word, _P63)
    if root is None:
        word = _suffix1(word)
        if len(word) == 6:
            word = _prefix1(word)
    else:
        word = root
    if len(word) == 5:
        return _length5(word)
    if len(word) == 6:
        root = _match(word, _P64)
        return word if root is None else root
    return word


# Common words that the algorithm leaves whole.
WHOLE_WORDS = frozenset(
    "يكون وليس وكان كذلك التي وبين عليها مساء الذي وكانت ولكن والتي تكون اليوم اللذين عليه كانت لذلك أمام هناك "
    "منها مازال لازال لايزال مايزال اصبح أصبح أمسى امسى أضحى اضحى مابرح مافتئ ماانفك لاسيما ولايزال الحالي اليها "
    "الذين فانه والذي وهذا لهذا فكان ستكون اليه يمكن بهذا الذى".split())


@lru_cache(maxsize=200_000)
def isri_stem(word: str) -> str:
    """ISRI root stem of one diacritic-free Arabic word."""
    if word in WHOLE_WORDS:
        return word
    word = _strip_two_or_three(word, PREFIXES_3, PREFIXES_2, _strip_prefix)
    word = _strip_two_or_three(word, SUFFIXES_3, SUFFIXES_2, _strip_suffix)
    if len(word) >= 4 and word.startswith("وو"):
        word = word[1:]
    if word[:1] in _INITIAL_HAMZA:
        word = _INITIAL_HAMZA[word[0]] + word[1:]
    n = len(word)
    if n == 4:
        return _length4(word)
    if n == 5:
        return _length5(word)
    if n == 6:
        return _length6(word)
    if n == 7:
        word = _suffix1(word)
        if len(word) == 7:
            word = _prefix1(word)
        if len(word) == 6:
            return _length6(word)
    return word


def _strip_two_or_three(word: str, three, two, strip) -> str:
    """A three-letter affix from words of six letters or more, else a two-letter one from five."""
    shorter = strip(word, three, 6)
    return shorter if shorter != word else strip(word, two, 5)


def stem_words(text: str | None) -> str | None:
    """Stem every space-separated word of ``text``; spacing is kept as is."""
    if text is None:
        return None
    return " ".join(isri_stem(w) for w in text.split(" "))


@F.arrow_udf(T.StringType())
def _stem_text_udf(texts: pa.Array) -> pa.Array:
    # A word that a batch repeats is looked up once; cutting and joining are Arrow's.
    words = pc.split_pattern(texts.fill_null(""), " ")
    coded = words.values.dictionary_encode()
    stems = pa.array([isri_stem(w) for w in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)
    joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, stems), " ")
    return pc.if_else(texts.is_valid(), joined, pa.scalar(None, pa.string()))


def stem_text(c: Column | str) -> Column:
    """Replace each space-separated word of a normalized text by its ISRI stem."""
    from pyspark.sql import SparkSession

    from qalam.session import ship_package
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return _stem_text_udf(F.col(c) if isinstance(c, str) else c)
