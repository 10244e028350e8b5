"""Quality rules for documents: lines are cleaned first, then documents judged.

A line fails if it is mostly marks, a row of menu entries, a short heading or
mostly known notices. A document fails by its own counts, or if failing lines hold
too large a part of its words. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightscore.llm.common import SPACES, free_name

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
WINDOW = 5
# Largest share of words, in percent, in windows of words that occur twice or more.
MAX_REPEATED = 20
# Largest share of a document's words that failing lines may hold.
MAX_LOST = 0.3
# Largest share of a line's words that may be, or end in, runs of marks; and that may be separators.
MAX_MARKS = 0.1
MIN_LINE_WORDS = 5

WORD = r"[^\x20\x09-\x0D]+"
MARKS = r"[!?]{2,}|[#*$%&<>=~_^]{2,}"
SEPARATORS = r"(?:^|[\x20\x09])[|·»›>•](?=[\x20\x09]|$)"
CLOSED = r"[.!?:;\"'’”»)…。！？।॥؟۔][\x20\x09\x0D]*$"
# Two characters of a script without spaces between words (Thai to Tibetan, Burmese, Khmer, kana, Chinese), about a word.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]{2}"
# Share of a line's words that notices must hold for it to fail.
MIN_NOTICE = 0.4
# Notices that sites put on every page. Most run to the end of their sentence. Those that prose has
# in its sentences, too ("powered by steam"), only count where a sentence begins.
NOTICES = (
    r"(?i)(?:(?:copyright|©|\(c\))[^\n]{0,100}?)?all rights reserved|"
    r"(?:by (?:using|visiting|continuing|clicking|signing)[^.!?]{0,100})?\b(?:terms of (?:use|service)|privacy policy|cookie (?:policy|notice|settings|preferences))\b|"
    r"\b(?:(?:we|(?:this|our) (?:web ?)?(?:site|page|blog|shop|store)) uses? cookies|accept (?:all |our )?cookies|(?:please |you (?:must|need to) )?enable javascript)\b[^.!?]*|"
    r"(?:^|[.!?|:©]\s{1,9})\s{0,9}(?:please )?(?:sign up for|subscribe to|click here|powered by)\b[^.!?]*"
)


def _with_words(lines: Column) -> Column:
    """Each line with its number of words, which the rules need often."""
    return F.transform(lines, lambda x: F.struct(x.alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words")))


def line_fails(line: Column, spaced: Column | None = None) -> Column:
    """Whether a line holds no prose: marks, menus, notices, or a few words without an end.

    ``spaced`` is its number of words, where that is known.
    """
    spaced = F.regexp_count(line, F.lit(WORD)) if spaced is None else spaced
    # Only a line with few spaces can be of such a script.
    words = F.when(spaced < MIN_LINE_WORDS, spaced + F.regexp_count(line, F.lit(UNSPACED))).otherwise(spaced)
    marks = F.regexp_count(line, F.lit(MARKS)) > MAX_MARKS * words
    menu = F.regexp_count(line, F.lit(SEPARATORS)) > MAX_MARKS * words
    heading = (words < MIN_LINE_WORDS) & ~line.rlike(CLOSED)
    in_notices = F.regexp_count(F.array_join(F.regexp_extract_all(line, F.lit(NOTICES), F.lit(0)), " "), F.lit(WORD))
    notice = line.rlike(NOTICES) & (in_notices >= MIN_NOTICE * words)
    return (words > 0) & (heading | marks | menu | notice)


def _empty(kind: str) -> Column:
    return F.expr(f"cast(array() as array<{kind}>)")


def measured(docs: DataFrame, text: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name`` of counts and verdicts.

    Fields: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in windows of five that occur twice or more in
    the text), ``n_lost_words`` (words in failing lines), ``base_failed`` and
    ``kept``. A null text counts as empty, so it isn't kept. An existing column
    ``name`` is replaced.
    """
    docs = docs.drop(name)
    body, words, lines, windows, twice = (free_name(docs, c) for c in ("body", "words", "lines", "windows", "twice"))
    w, h = F.col(words), F.col(windows)
    df = docs.withColumn(body, F.coalesce(F.col(text), F.lit("")))
    df = df.withColumn(words, F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), ""))
    df = df.withColumn(lines, F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD)))
    window = lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WINDOW)))
    df = df.withColumn(
        windows, F.when(F.size(w) >= WINDOW, F.transform(F.slice(w, 1, F.size(w) - (WINDOW - 1)), window)).otherwise(_empty("bigint"))
    )
    # Where repeated windows start, in order. Most texts have none, which their number of distinct windows tells.
    ranked, starts = free_name(docs, "ranked"), free_name(docs, "starts")
    some = F.size(F.array_distinct(h)) < F.size(h)
    pair = lambda x, i: F.struct(x.alias("h"), i.alias("i"))
    df = df.withColumn(ranked, F.when(some, F.sort_array(F.transform(h, pair))).otherwise(_empty("struct<h:bigint,i:int>")))
    r = F.col(ranked)
    equal = lambda x, i: (x["h"] == F.get(r, i - 1)["h"]) | (x["h"] == F.get(r, i + 1)["h"])
    df = df.withColumn(starts, F.sort_array(F.transform(F.filter(r, lambda x, i: F.coalesce(equal(x, i), F.lit(False))), lambda x: x["i"])))
    s = F.col(starts)
    covered = F.aggregate(
        F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    failing = F.filter(_with_words(F.col(lines)), lambda x: line_fails(x["line"], x["words"]))
    lost = F.aggregate(failing, F.lit(0).cast("long"), lambda total, x: total + x["words"])
    without = lambda characters: F.length(F.translate(body, characters, ""))
    counts = {
        "n_words": F.size(w),
        "word_chars": without(SPACES),
        "n_symbols": F.length(body) - without(SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": covered,
        "n_lost_words": lost,
    }
    df = df.select(*docs.columns, F.struct(*(c.cast("long").alias(k) for k, c in counts.items())).alias(name))
    q = F.col(name)
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED * q["n_words"])
    kept = ~failed & (q["n_lost_words"] <= MAX_LOST * q["n_words"])
    return df.withColumn(name, q.withField("base_failed", failed).withField("kept", kept))


def cleaned_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` that pass the rules, without their failing lines."""
    name, place = free_name(docs, "quality"), free_name(docs, "place")
    prose = F.array_join(F.filter(_with_words(F.split(text, "\n")), lambda x: ~line_fails(x["line"], x["words"]))["line"], "\n")
    # A filter on a row's place stays above the counts; moved below, it would compute each of them again for every use.
    judged = measured(docs, text, name).withColumn(place, F.monotonically_increasing_id())
    passed = judged.filter(F.col(name)["kept"] & (F.col(place) >= 0))
    return passed.withColumn(text, F.when(F.col(name)["n_lost_words"] > 0, prose).otherwise(F.col(text))).drop(name, place)
