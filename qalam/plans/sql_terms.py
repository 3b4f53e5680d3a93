"""DuckDB expressions shared by the reference SQL that tests compare jobs with.

The reference SQL of a job states in plain SQL, over the input tables
registered as views under their names, what the job must return.  DuckDB's
regular expressions are RE2, whose ``\\s`` and ``\\w`` are ASCII-only, so the
Unicode classes the Spark jobs use are spelled out here.
"""

# Unicode White_Space plus U+001C-U+001F, as an RE2 class body.
WS = (r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
      r"\x{205F}\x{3000}\x{1C}-\x{1F}")

# Characters that are not punctuation in the stylometric sense (letters, marks,
# digits, connector punctuation, joiners, white space), as an RE2 class body.
NOT_PUNCT = r"\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\p{Z}\x{09}-\x{0D}\x{85}\x{200C}\x{200D}"

DIACRITICS = r"[\x{0617}-\x{061A}\x{064B}-\x{065F}]"


def blank(t: str) -> str:
    return f"({t} IS NULL OR trim({t}, ' ') = '')"


def strip_diacritics(t: str) -> str:
    return f"regexp_replace(coalesce({t}, ''), '{DIACRITICS}', '', 'g')"


def fold_letters(t: str) -> str:
    return f"translate(coalesce({t}, ''), 'آأإىة', 'ااايه')"


def norm(t: str) -> str:
    folded = f"translate({strip_diacritics(t)}, 'آأإىة', 'ااايه')"
    filtered = f"regexp_replace({folded}, '[^\\x{{0600}}-\\x{{06FF}}{WS}]', ' ', 'g')"
    return f"trim(regexp_replace({filtered}, '[{WS}]+', ' ', 'g'), ' ')"


def chars(t: str) -> str:
    return f"coalesce(length({t}), 0)"


def punct(t: str) -> str:
    return f"coalesce(len(list_distinct(regexp_extract_all({t}, '[^{NOT_PUNCT}]'))), 0)"


def punct_ratio(t: str) -> str:
    return f"coalesce({punct(t)} / nullif({chars(t)}, 0), 0.0)"


def ttr(t: str) -> str:
    toks = f"regexp_extract_all(coalesce({t}, ''), '[^{WS}]+')"
    return f"coalesce(len(list_distinct({toks})) / nullif(len({toks}), 0), 0.0)"


def md5_bucket(expr: str) -> str:
    return f"(('0x' || substr(md5('42:' || CAST({expr} AS VARCHAR)), 1, 8))::BIGINT % 100)"


def split_name(expr: str) -> str:
    b = md5_bucket(expr)
    return f"(CASE WHEN {b} < 70 THEN 'train' WHEN {b} < 85 THEN 'validation' ELSE 'test' END)"


# Non-blank corpus rows, one per exact text, the lowest row_id kept.
DOCS_CTE = f"""docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY abstract_text ORDER BY row_id) AS rn
    FROM corpus_rows WHERE NOT {blank('abstract_text')}) WHERE rn = 1)"""

# Clean (normalized, stop-filtered, unstemmed) words of the documents, one row each.
CLEAN_WORDS_CTE = f"""{DOCS_CTE},
words AS (
  SELECT row_id, label, w.word FROM (
    SELECT row_id, label, unnest(string_split({norm('abstract_text')}, ' ')) AS word FROM docs) w
  WHERE w.word NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL))"""
