"""Text features of an item: cleaned text, keyword candidates, topic and entities.

Everything is a built-in Spark expression (regex, higher-order array
functions), so per-item work runs inside whole-stage codegen with no Python
worker and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stopwords removed from keyword candidates (the full list of 34; only those of
# three or more characters can matter after the length filter).
STOPWORDS = (
    "a an the and or for to of in on at with by from is are was were be been being "
    "this that these those as it its into over under about after before"
).split()

# Topic rules in priority order: the first rule with a substring hit in the
# lower-cased title wins; no hit gives "other".
TOPIC_RULES = (
    ("launch", ("launch", "rocket", "liftoff", "falcon", "starship", "booster")),
    ("science", ("telescope", "nasa", "esa", "james webb", "jwst", "mars", "moon")),
    ("business", ("funding", "acquisition", "ipo", "market", "revenue", "contract")),
    ("policy", ("regulation", "policy", "government", "congress", "law", "defense")),
)
DEFAULT_TOPIC = "other"

MIN_TOKEN_LENGTH = 3
KEYWORD_LIMIT = 10
ENTITY_LIMIT = 10

# White space as the tokenizer sees it: space, tab, LF, VT, FF, CR.
_WS = r"\t\n\x0B\f\r "
# A whole word (maximal run of Unicode letters, digits and underscore) that is
# an ASCII capital followed by two or more ASCII letters, or two ASCII capitals.
ENTITY_PATTERN = r"(?<![\p{L}\p{N}_])(?:[A-Z][A-Za-z]{2,}|[A-Z]{2})(?![\p{L}\p{N}_])"
_STOP_ALTERNATION = "|".join(w for w in STOPWORDS if len(w) >= MIN_TOKEN_LENGTH)
# a maximal run of a-z0-9, at least three long, that is not exactly a stopword
_CANDIDATE_PATTERN = (
    rf"(?<![a-z0-9])(?!(?:{_STOP_ALTERNATION})(?![a-z0-9]))[a-z0-9]{{{MIN_TOKEN_LENGTH},}}"
)


def normalize_text(col: Column) -> Column:
    """Lower-case, turn every code point outside a-z, 0-9 and white space into a space, trim."""
    cleaned = F.regexp_replace(F.lower(col), rf"[^a-z0-9{_WS}]", " ")
    return F.regexp_replace(cleaned, rf"^[{_WS}]+|[{_WS}]+$", "")


def concat_text(title_clean: Column, summary_clean: Column) -> Column:
    """Join two cleaned texts with one space, leaving out NULL parts; never NULL."""
    joined = F.concat_ws(" ", title_clean, summary_clean)
    return F.regexp_replace(joined, rf"^[{_WS}]+|[{_WS}]+$", "")


def split_tokens(full_text: Column) -> Column:
    """Maximal runs of non-white-space characters, as an array (empty text gives [])."""
    return F.when(full_text == "", F.array().cast("array<string>")).otherwise(
        F.split(full_text, rf"[{_WS}]+")
    )


def keyword_candidates(title: Column, summary: Column) -> Column:
    """Array of keyword candidates of an item, in text order.

    Equal to cleaning, joining, splitting and dropping tokens shorter than three
    characters and stopwords: the maximal runs of a-z and 0-9 of length three or
    more in the lower-cased title and summary, minus stopwords. One regular
    expression does it all: a match starts only where a run starts, and a
    lookahead rejects a run that is exactly a stopword.
    """
    text = F.concat_ws(" ", F.lower(title), F.lower(summary))
    return F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)


def with_token_counts(df: DataFrame, title: str = "title", summary: str = "summary",
                      out: str = "_token_counts") -> DataFrame:
    """Add ``out``: the token counts of the keyword candidates of title and summary.

    Same result as ``token_counts``, with each intermediate array in its own
    projected column. Every stage reads the previous one several times, so the
    optimizer keeps the stages apart and each array is computed once per row
    (array lambdas get no common-subexpression reuse).
    """
    s, z, st = f"{out}_s", f"{out}_z", f"{out}_st"
    df = df.withColumn(s, F.sort_array(keyword_candidates(F.col(title), F.col(summary))))
    sc = F.col(s)
    n = F.size(sc)
    prev = F.concat(F.array(F.lit(None).cast("string")), F.slice(sc, 1, F.greatest(n - 1, F.lit(0))))
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    df = df.withColumn(z, F.when(n > 0, F.arrays_zip(sc.alias("tok"), prev.alias("prev"), idx.alias("idx"))))
    df = df.withColumn(st, F.filter(F.col(z), lambda e: e["prev"].isNull() | (e["tok"] != e["prev"])))
    stc = F.col(st)
    m = F.size(stc)
    nxt = F.concat(F.slice(F.transform(stc, lambda e: e["idx"]), 2, F.greatest(m - 1, F.lit(0))), F.array(n))
    counted = F.transform(
        F.arrays_zip(stc.alias("start"), nxt.alias("next")),
        lambda e: F.struct(
            e["start"]["tok"].alias("token"), (e["next"] - e["start"]["idx"]).cast("bigint").alias("cnt")
        ),
    )
    empty = F.array().cast("array<struct<token:string,cnt:bigint>>")
    return df.withColumn(out, F.when(m > 0, counted).otherwise(empty)).drop(s, z, st)


def ranked_tokens(counts: Column, k: int = KEYWORD_LIMIT) -> Column:
    """Top k of the token counts by cnt descending, then token ascending (code point)."""
    keyed = F.transform(
        counts, lambda c: F.struct((-c["cnt"]).alias("neg"), c["token"].alias("token"), c["cnt"].alias("cnt"))
    )
    top = F.slice(F.sort_array(keyed), 1, k)
    return F.transform(top, lambda c: F.struct(c["token"].alias("token"), c["cnt"].alias("cnt")))


def with_keyword_list(df: DataFrame, title: str = "title", summary: str = "summary",
                      out: str = "keyword_list", k: int = KEYWORD_LIMIT) -> DataFrame:
    """Add the top-k keyword array in rank order; NULL (never empty) when there is no token."""
    tmp = f"{out}_counts"
    df = with_token_counts(df, title, summary, tmp)
    top = ranked_tokens(F.col(tmp), k)
    kw = F.transform(top, lambda c: c["token"])
    return df.withColumn(out, F.when(F.size(F.col(tmp)) > 0, kw)).drop(tmp)


def whole_word(word: str) -> str:
    """Pattern of a word that touches no other letter, digit or underscore."""
    return rf"(?<![\p{{L}}\p{{N}}_]){word}(?![\p{{L}}\p{{N}}_])"


def topic(title: Column, whole_words: bool = False) -> Column:
    """Topic of the first rule of which a word occurs in the title, whatever its case; else other.

    Words count inside longer ones too, as in relaunched, unless ``whole_words`` is set.
    """
    pattern = whole_word if whole_words else str
    named = [F.when(F.lower(title).rlike("|".join(map(pattern, words))), name) for name, words in TOPIC_RULES]
    return F.coalesce(*named, F.lit(DEFAULT_TOPIC))


def entities(title: Column, limit: int = ENTITY_LIMIT) -> Column:
    """Distinct capitalised words and acronyms of a title in first-seen order, at most limit."""
    found = F.regexp_extract_all(F.coalesce(title, F.lit("")), F.lit(ENTITY_PATTERN), 0)
    return F.slice(F.array_distinct(found), 1, limit)


# DuckDB SQL stating the rule-based topic of every landed row.
TOPIC_CLASSIFY_SQL = """
SELECT id, endpoint, ingestion_date, title,
  CASE
    WHEN regexp_matches(lower(title), 'launch|rocket|liftoff|falcon|starship|booster') THEN 'launch'
    WHEN regexp_matches(lower(title), 'telescope|nasa|esa|james webb|jwst|mars|moon') THEN 'science'
    WHEN regexp_matches(lower(title), 'funding|acquisition|ipo|market|revenue|contract') THEN 'business'
    WHEN regexp_matches(lower(title), 'regulation|policy|government|congress|law|defense') THEN 'policy'
    ELSE 'other'
  END AS topic
FROM content_items
"""
