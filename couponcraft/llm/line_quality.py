"""Line-first cleaning: judge lines, drop the bad ones, then judge the document.

Web text mixes sentences with menus, tables, symbol noise and legal notices.
Each line is held against three kinds of rules; the lines that fail are removed
and a document that loses too much of its text is rejected as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcraft.llm.text import indexes, let, words

SYMBOLS = "[#*$%&|<>]"
HAS_WORD = "[^ \\x09-\\x0D]"
# Two or more marks in a row, as in "word!!" or "word$$$".
MARK_RUN = "[^\\p{L}\\p{N}\\s]{2,}"
# Marks that separate the entries of menus, breadcrumbs and tables.
SEPARATORS = "|»›·•>"
# Whole lines that are controls of a web page.
CONTROLS = (
    "(?i)^\\s*(home|menu|search|log ?in|sign (in|up|out)|register|next|previous|back to top|read more|"
    "share|contact us|about us|skip to (main )?content)\\s*$"
)
# Phrases of legal notices and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules and of the document rules."""

    # A line fails with more runs of marks, or more separators, per 100 characters.
    mark_runs: int = 4
    separators: int = 4
    # A document fails if its failed lines hold more than this percentage of its characters.
    lost_text: int = 50
    min_words: int = 10
    # A document fails with more than this percentage of its words in repeated 5-word windows.
    repeated_words: int = 20


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def line_fails(line: Column, rules: LineRules) -> Column:
    """True for a line that breaks a punctuation, navigation or boilerplate rule."""
    size = F.length(line)
    marks = F.regexp_count(line, F.lit(MARK_RUN))
    punctuation = (marks >= 3) & (marks * 100 > size * rules.mark_runs)
    separators = F.regexp_count(line, F.lit(f"[{SEPARATORS}]"))
    navigation = any_of([line.contains(mark) for mark in SEPARATORS]) & (separators >= 2) & (
        separators * 100 > size * rules.separators
    )
    boilerplate = let(F.lower(line), lambda lower: any_of([lower.contains(phrase) for phrase in BOILERPLATE]))
    return navigation | line.rlike(CONTROLS) | punctuation | boilerplate


def words_covered(windows: Column) -> Column:
    """Words inside 5-word windows that occur twice or more, from the windows' hashes in order."""

    def covered(starts: Column) -> Column:
        spans = F.transform(starts, lambda s, i: F.least(F.lit(5), F.get(starts, i + 1) - s))
        return F.aggregate(spans, F.lit(0), lambda total, span: total + span)

    def repeated(ranked: Column) -> Column:
        same = F.filter(
            ranked,
            lambda p, i: F.coalesce(F.get(ranked, i - 1)["h"] == p["h"], F.lit(False))
            | F.coalesce(F.get(ranked, i + 1)["h"] == p["h"], F.lit(False)),
        )
        return let(F.sort_array(F.transform(same, lambda p: p["at"])), covered)

    return let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), repeated)


def judge_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Clean ``docs`` (any columns, with ``text``) line by line.

    Every input row comes back with its own columns and, in the struct column
    ``quality``: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``lost_chars``, ``kept`` and
    ``clean_text`` (the lines that passed). An input column called ``quality``
    is replaced.

    A null or empty text has no words, fails the length rule and gets an empty
    ``clean_text``. Repeated rows are judged alike, each on its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    q = F.col("quality")
    table = docs.withColumn("quality", F.struct(words(text).alias("words")))
    # A 5-word window is two overlapping 3-word ones. Few texts repeat even
    # three words, so most need no look at longer windows.
    three = F.transform(q["words"], lambda w, i: F.xxhash64(w, F.get(q["words"], i + 1), F.get(q["words"], i + 2)))
    table = table.withColumn(
        "quality",
        F.struct(
            F.size(q["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(q["words"], "")).cast("long").alias("word_chars"),
            three.alias("three"),
        ),
    )
    five = F.transform(
        indexes(F.size(q["three"]) - 4), lambda i: F.xxhash64(F.get(q["three"], i), F.get(q["three"], i + 2))
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))
    table = table.withColumn(
        "quality",
        F.struct(
            q["n_words"],
            q["word_chars"],
            F.when(F.size(F.array_distinct(q["three"])) < F.size(q["three"]), five).alias("five"),
            lines.alias("lines"),
        ),
    )
    repeats = F.size(F.array_distinct(q["five"])) < F.size(q["five"])
    judged = F.transform(q["lines"], lambda line: F.struct(line.alias("line"), line_fails(line, rules).alias("failed")))
    table = table.withColumn(
        "quality",
        F.struct(
            q["n_words"],
            q["word_chars"],
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS + "+", ""))).cast("long").alias("n_symbols"),
            (F.size(q["lines"]) - F.size(F.array_distinct(q["lines"]))).cast("long").alias("n_dup_lines"),
            F.when(repeats, words_covered(q["five"])).otherwise(0).cast("long").alias("n_repeat_words"),
            judged.alias("lines"),
        ),
    )
    failed = (q["n_words"] < rules.min_words) | (q["n_repeat_words"] * 100 > q["n_words"] * rules.repeated_words)
    lost = F.aggregate(
        q["lines"],
        F.lit(0).cast("long"),
        lambda total, x: total + F.when(x["failed"], F.length(x["line"])).otherwise(0),
    )
    clean = F.array_join(F.transform(F.filter(q["lines"], lambda x: ~x["failed"]), lambda x: x["line"]), "\n")
    known = [q[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    table = table.withColumn(
        "quality", F.struct(*known, failed.alias("base_failed"), lost.alias("lost_chars"), clean.alias("clean_text"))
    )
    kept = ~q["base_failed"] & (q["lost_chars"] * 100 <= F.length(text) * rules.lost_text)
    # A filter on the result stays above the explode. Pushed below, it would
    # compute all of the above again, several times over.
    return table.withColumn("quality", F.explode(F.array(q.withField("kept", kept))))
