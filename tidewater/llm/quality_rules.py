"""Quality rules: a threshold table compiled into one projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Common function words of English, German, French and Spanish.
STOP_WORDS = ["a", "and", "are", "for", "in", "is", "of", "on", "that", "the", "to", "was", "with",
              "das", "den", "der", "die", "ein", "ist", "mit", "nicht", "und", "von", "zu",
              "au", "dans", "de", "des", "du", "est", "et", "la", "le", "les", "que", "un", "une",
              "con", "del", "el", "las", "los", "para", "por", "se", "y"]


class Rule(NamedTuple):
    """A document passes while ``low <= metric <= high``."""

    metric: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("mean_word_length", 2, 12),
    Rule("symbol_ratio", high=0.1),        # symbols per word
    Rule("stop_word_ratio", low=0.03),     # share of words
    Rule("dup_line_ratio", high=0.5),      # share of lines
    Rule("stutter_ratio", high=0.2),       # share of words equal to the word before
)


METRICS = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbol_ratio": "n_symbols / greatest(n_words, 1)",
    "stop_word_ratio": "n_stop_words / greatest(n_words, 1)",
    "dup_line_ratio": "n_dup_lines / greatest(n_lines, 1)",
    "stutter_ratio": "n_stutters / greatest(n_words, 1)",
}


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression that holds where every rule does."""
    passed = F.lit(True)
    for rule in rules:
        passed = passed & F.expr(METRICS[rule.metric]).between(rule.low, rule.high)
    return passed


def with_measures(docs: DataFrame) -> DataFrame:
    """(doc, measures...): ``doc`` is the input row as a struct, so no column name can clash.

    Word windows are compared by 64-bit hash within one text. Each step's arrays are read more than
    once in the next, which keeps the planner from evaluating them per element.
    """
    d = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    d = d.withColumn("words", F.array_remove(F.split("text", BLANKS), ""))
    d = (d.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
         .withColumn("h", F.transform("words", lambda w: F.xxhash64(w)))
         .withColumn("n_words", F.size("words").cast("long"))
         .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
         .withColumn("n_symbols", (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"))
         .withColumn("n_stop_words", F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS)))))
    eight = ", ".join(f"h[i + {k}]" for k in range(8))
    d = (d.withColumn("n_lines", F.size("lines"))
         .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
         .withColumn("n_stutters", F.expr("size(filter(h, (x, i) -> i > 0 and h[greatest(i - 1, 0)] = x))"))
         .withColumn("w", F.expr(f"if(size(h) < 8, array(), transform(sequence(0, size(h) - 8), i -> xxhash64({eight})))"))
         .drop("words", "lines", "text", "h"))
    # Only texts with a repeated window are sorted; equal windows then lie side by side.
    d = d.withColumn("s", F.expr("""if(size(array_distinct(w)) = size(w), null,
        array_sort(transform(w, (x, i) -> struct(x as h, i as i))))""")).drop("w")
    d = d.withColumn("n_repeat_words", F.expr("""coalesce(aggregate(
        array_sort(transform(filter(s, (x, k) -> (k > 0 and s[greatest(k - 1, 0)].h = x.h)
            or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].h = x.h)), x -> x.i)),
        struct(0L as total, 0 as upto),
        (a, i) -> struct(a.total + i + 8 - greatest(a.upto, i) as total, i + 8 as upto)).total, 0L)""")).drop("s")
    return d.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, the measures of every whole text, and whether the document is kept.

    A null, empty or blank text has no words and is not kept. Rows are judged one by one, so
    repeated rows get equal answers; other columns are ignored.
    """
    return with_measures(docs.select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & compile_rules(rules)).alias("kept"),
        *[F.expr(METRICS[r.metric]).alias(r.metric) for r in rules])


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` without the documents that fail the base checks or a rule; columns are unchanged.

    The verdict passes through a one-element generator, which keeps the planner from pushing the
    filter below the measures and repeating them in every condition.
    """
    kept = F.array(~F.col("base_failed") & compile_rules(rules))
    return with_measures(docs).select("doc", F.explode(kept).alias("kept")).where("kept").select("doc.*")
