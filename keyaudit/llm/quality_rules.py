"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every statistic is an expression over the row's own text, so the whole filter runs inside
the scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, Spanish and French.
STOP_WORDS = (
    "the of and to in a is that for it was on are as with be by at or from this "
    "der die das und den von zu mit für ist im dem nicht ein eine auf "
    "de la que el en y los se las por un para con una es al "
    "le les et des est une du pour qui dans par pas au"
).split()


class Rule(NamedTuple):
    """Keep a text of ``min_words`` words or more only if low <= part / whole <= high."""

    part: str
    whole: str
    low: float
    high: float
    min_words: int = 10


RULES = (
    Rule("word_chars", "n_words", 2.5, 12.0),
    Rule("n_symbols", "n_words", 0.0, 0.2),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
    Rule("n_stop_words", "n_words", 0.03, 1.0, 50),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of five words found at least twice."""
    runs = F.when(
        F.size(words) >= 5,
        F.transform(F.sequence(F.lit(0), F.size(words) - 5), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(5)))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, k: F.least(F.lit(5), F.coalesce(F.get(places, k + 1) - p, F.lit(5))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    def repeats(ordered: Column) -> Column:
        def same(run: Column, k: Column) -> Column:
            return F.coalesce(run["run"] == F.get(ordered, k - 1)["run"], F.lit(False)) | F.coalesce(
                run["run"] == F.get(ordered, k + 1)["run"], F.lit(False)
            )

        return _let(F.sort_array(F.transform(F.filter(ordered, same), lambda run: run["place"])), covered)

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda x, k: F.struct(x.alias("run"), k.alias("place"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_let(placed, repeats))

    return _let(runs, count)


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def of_words(words: Column) -> Column:
        stop = F.filter(words, lambda w: w.isin(STOP_WORDS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(stop).cast("long").alias("n_stop_words"),
        )

    def of_lines(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        )

    return F.struct(
        _let(F.array_remove(F.split(text, r"[ \t-\r]+"), ""), of_words).alias("words"),
        _let(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row of statistics passes every rule that applies to its length."""
    passed = F.lit(True)
    for rule in rules:
        part, whole = F.col(rule.part), F.col(rule.whole)
        within = (part >= rule.low * whole) & (part <= rule.high * whole)
        passed = passed & ((F.col("n_words") < rule.min_words) | within)
    return passed


def judge_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Judge every document by length, symbol, repetition, stop-word and line ratios.

    Returns one row per input row: the id column, the counts the rules use, ``base_failed``
    (fewer than ten words, or over a fifth of them in repeated five-word runs) and ``kept``.
    Null, empty and blank texts have no words and fail. Other columns are ignored; an empty
    table gives an empty result.
    """
    counted = docs.select(F.col(id_column), text_statistics(F.col(text_column)).alias("s"))
    counts = counted.select(id_column, "s.words.*", "s.lines.*", "s.n_symbols")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
    )
