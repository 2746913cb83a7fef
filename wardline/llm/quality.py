"""Quality rules: a threshold table compiled into one Spark projection.

Every rule names a measure of the text and the range in which a document
passes. The table becomes a boolean column per rule next to the measures, all
built from Spark's own functions, so a whole corpus is judged in one scan
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.columns import WHITE_SPACE_CHARS, words_of
from wardline.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Every text is credited with so many stop words, because clean short texts may
# have none by chance.
FREE_STOP_WORDS = 2

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on with as was are be this by from at have not "
    "le la les de des du et un une en que qui est dans pour par sur avec pas au "
    "der die das und ist von mit den dem ein eine zu sich nicht auf im für als auch "
    "el los las y un una del por con para que se no su lo al es como más").split()


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; None leaves a side open."""
    name: str
    measure: str
    low: float | None
    high: float | None


# Measures are columns of measure_text(). Ratios are per word or per line.
RULES = (
    Rule("mean_word_length", "mean_word_chars", 2.0, 14.0),
    Rule("symbols", "symbol_ratio", None, 0.10),
    Rule("stop_words", "stop_word_ratio", 0.02, None),
    Rule("stuttering", "echo_ratio", None, 0.20),
    Rule("repeated_lines", "dup_line_ratio", None, 0.50),
    Rule("bullet_lines", "bullet_line_ratio", None, 0.90),
    Rule("cut_lines", "ellipsis_line_ratio", None, 0.30),
)


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _next(values: str, step: int):
    return lambda x, i: F.xxhash64(x, F.get(F.col(values), i + step))


def measure_text(docs: DataFrame) -> DataFrame:
    """Add the counts and ratios that rules refer to.

    ``n_repeat_words`` counts the words that lie in an 8-word window found
    twice or more in the text. Windows are compared by 64-bit hashes, built by
    doubling: words to pairs, pairs to fours, fours to eights. A null or empty
    text counts as no words and no lines; its other ratios are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE_CHARS, "")) > 0)
    step = docs.withColumns({"_words": words_of("text"), "_lines": lines})
    step = step.withColumn("_h1", F.transform("_words", lambda w: F.xxhash64(w)))
    step = step.withColumn("_h2", F.transform("_h1", _next("_h1", 1)))
    step = step.withColumn("_h4", F.transform("_h2", _next("_h2", 2)))
    step = step.withColumn("_h8", F.slice(F.transform("_h4", _next("_h4", 4)), 1,
                                          F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))))
    # Only texts with a repeated window need the sorted list of windows.
    repeats = F.size(F.array_distinct("_h8")) < F.size("_h8")
    step = step.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_h8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    step = step.withColumn("_at", F.array_sort(F.transform(F.filter("_sorted", lambda x, i: (
        F.coalesce(x.h == F.get(F.col("_sorted"), i - 1).h, F.lit(False))
        | F.coalesce(x.h == F.get(F.col("_sorted"), i + 1).h, F.lit(False)))), lambda x: x.i)))
    covered = F.aggregate(
        F.transform("_at", lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(F.col("_at"), i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    n_lines = F.size("_lines")
    counted = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.length(F.translate(text, WHITE_SPACE_CHARS, ""))).cast("long"),
        "n_symbols": _count_chars(text, SYMBOLS).cast("long"),
        "n_lines": n_lines.cast("long"),
        "n_dup_lines": (n_lines - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
        "_stops": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "_echoes": F.size(F.filter("_h1", lambda h, i: F.coalesce(
            h == F.get(F.col("_h1"), i - 1), F.lit(False)))),
        "_bullets": F.size(F.filter("_lines", lambda x: F.ltrim(x).rlike("^[-*•●]"))),
        "_cut": F.size(F.filter("_lines", lambda x: F.rtrim(x).rlike("(\\.\\.\\.|…)$"))),
    })
    per_word, per_line = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return counted.withColumns({
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbol_ratio": F.col("n_symbols") / per_word,
        "stop_word_ratio": (F.col("_stops") + FREE_STOP_WORDS) / per_word,
        "echo_ratio": F.col("_echoes") / per_word,
        "dup_line_ratio": F.col("n_dup_lines") / per_line,
        "bullet_line_ratio": F.col("_bullets") / per_line,
        "ellipsis_line_ratio": F.col("_cut") / per_line,
    }).drop("_words", "_lines", "_h1", "_h2", "_h4", "_h8", "_sorted", "_at",
            "_stops", "_echoes", "_bullets", "_cut")


def compile_rules(rules: Sequence[Rule]) -> Column:
    """One array column with the names of the rules that a document breaks."""
    def broken(rule: Rule) -> Column:
        value, tests = F.col(rule.measure), []
        if rule.low is not None:
            tests.append(value < rule.low)
        if rule.high is not None:
            tests.append(value > rule.high)
        hit = F.lit(False)
        for test in tests:
            hit = hit | test
        return F.when(hit, F.lit(rule.name))
    return F.array_compact(F.array(*[broken(r) for r in rules])) if rules else F.array().cast("array<string>")


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``base_failed`` marks texts of fewer than 20 words and texts of which more
    than 30 percent of the words repeat; they are never kept. The others are
    kept when ``failed_rules`` is empty. Repeated rows are judged alike, each
    on its own; other columns of ``docs`` named like a measure are replaced.
    """
    out = measure_text(docs).withColumn("failed_rules", compile_rules(rules))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return out.withColumn("base_failed", base).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their own columns."""
    # The row number ties the filter to the measured rows. Without it Spark
    # would move the test below the measures and work each out many times.
    judged = judge_documents(docs.select(F.struct(*docs.columns).alias("_doc"), "text"), rules)
    return (judged.withColumn("_row", F.monotonically_increasing_id())
            .where("kept and _row >= 0").select("_doc.*"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``documents``: counts per text, the base test and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")
