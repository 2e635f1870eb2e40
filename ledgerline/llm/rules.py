"""Quality rules: a threshold table compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\u000b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was",
    "der", "die", "das", "und", "von", "den", "ist", "zu", "mit", "im",
    "de", "la", "le", "les", "et", "des", "un", "une", "dans", "pour",
    "el", "en", "los", "las", "que", "y", "por", "del", "una", "se",
)

# A sorted run keeps its position in the low bits and its hash above them. An array
# of 2^26 words is far beyond what one row can hold.
POSITION_BITS = 26


class Rule(NamedTuple):
    """Keeps a text whose measure lies between both bounds; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


# Bounds for running prose, wide enough for short texts and any of the four languages.
RULES = (
    Rule("mean_word_length", 2.0, 12.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.5),
)


def sorted_runs(words: Column) -> Column:
    """Every run of three words as hash and position in one number, sorted, so that equal runs meet."""
    mask = (1 << POSITION_BITS) - 1
    runs = F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))
                       .bitwiseAND(F.lit(~mask)).bitwiseOR(at.cast("long")))
    return F.sort_array(F.slice(runs, 1, F.greatest(F.size(words) - 2, F.lit(0))))


def repeated_runs(words: Column, runs: Column) -> Column:
    """Positions of the runs that occur at least twice: those whose words equal a sorted neighbour's."""
    mask = (1 << POSITION_BITS) - 1

    def position(run: Column) -> Column:
        return run.bitwiseAND(F.lit(mask)).cast("int")

    def equal(a: Column, b: Column) -> Column:
        same = [F.get(words, position(a) + k) == F.get(words, position(b) + k) for k in range(3)]
        return F.coalesce((F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS))
                          & same[0] & same[1] & same[2], F.lit(False))

    found = F.filter(runs, lambda run, at: equal(run, F.get(runs, at - 1)) | equal(run, F.get(runs, at + 1)))
    return F.transform(found, position)


def passes(rules: Iterable[Rule]) -> Column:
    """The rule table as one condition. A measure without a value passes."""
    conditions = [F.lit(True)]
    for rule in rules:
        if rule.least is not None:
            conditions.append(F.coalesce(F.col(rule.measure) >= rule.least, F.lit(True)))
        if rule.most is not None:
            conditions.append(F.coalesce(F.col(rule.measure) <= rule.most, F.lit(True)))
    return reduce(lambda a, b: a & b, conditions)


def apply_rules(docs: DataFrame, rules: Iterable[Rule] = RULES, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Measure every whole text and judge it by the rule table, in JVM projections only.

    Returns one row per input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, the ratios that
    ``rules`` may name and ``passed``. A null, empty or blank text has no words
    and null ratios, so it passes every rule; callers bound ``n_words``
    themselves. Repeated rows stay repeated and other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    arrays = source.select(
        "id", F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)).alias("words"), lines.alias("lines"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    # Each step reads the arrays of the one before, which are thus computed once a row.
    sorted_arrays = arrays.withColumn("runs", sorted_runs(F.col("words")))
    repeated = sorted_arrays.withColumn("repeated", repeated_runs(F.col("words"), F.col("runs")))
    covered = F.array_distinct(F.flatten(F.transform("repeated", lambda at: F.array(at, at + 1, at + 2))))
    n_stop_words = F.size(F.filter("words", lambda word: F.lower(word).isin(*STOP_WORDS)))
    counted = repeated.select(
        "id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"), n_stop_words.alias("n_stop_words"))
    n_words = F.nullif(F.col("n_words"), F.lit(0))
    measured = counted.select(
        "*", (F.col("word_chars") / n_words).alias("mean_word_length"),
        (F.col("n_symbols") / n_words).alias("symbols_per_word"),
        (F.col("n_stop_words") / n_words).alias("stop_word_share"),
        (F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))).alias("duplicate_line_share"))
    return measured.withColumn("passed", passes(rules)).withColumnRenamed("id", id_col)
