"""Filter documents with quality rules, run as a short-circuit cascade."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 500
#: How often a rule is run over the sample, and how often each run reads it.
SAMPLE_RUNS, SAMPLE_COPIES = 3, 4
#: Shorter times can't be told from none.
LEAST_SECONDS = 0.002


class Rule(NamedTuple):
    """``rejects`` is true for a row that the rule turns away."""

    name: str
    rejects: Column


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def _window_hashes(words: Column) -> Column:
    """A hash for each run of eight words, built from those of two and four."""

    def doubled(parts: Column, width: int) -> Column:
        return _let(parts, lambda p: F.zip_with(p, F.slice(p, width + 1, F.size(p)), lambda a, b: F.xxhash64(a, b)))

    return F.slice(doubled(doubled(doubled(words, 1), 2), 4), 1, F.size(words) - (WINDOW - 1))


def _words_in_repeats(hashes: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more."""

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: F.coalesce(x["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
                         | F.coalesce(x["h"] == F.get(ordered, i + 1)["h"], F.lit(False)))
        starts = F.sort_array(F.transform(again, lambda x: x["at"]))
        none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, none, lambda s, at: F.struct(
            (s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"), at.alias("last")))["n"]

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ordered, covered))


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; null counts as empty.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``), n_lines
    (lines with a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words (words in eight-word windows that occur twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    solid = text
    for space in SPACES:
        solid = F.replace(solid, F.lit(space))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = _let(words_of(text), lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.when(F.size(w) < WINDOW, 0).otherwise(_let(_window_hashes(w), _words_in_repeats)).alias("n_repeat_words")))
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return _let(F.struct(counted.alias("w"), by_line.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].cast("long").alias("n_words"),
        F.length(solid).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        m["l"]["n"].cast("long").alias("n_lines"),
        (m["l"]["n"] - m["l"]["distinct"]).cast("long").alias("n_dup_lines"),
        m["w"]["n_repeat_words"].cast("long").alias("n_repeat_words")))


def base_failed(measures: Column) -> Column:
    """Too short, or too much of the text repeats."""
    return (measures["n_words"] < MIN_WORDS) | (
        100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"])


def prose_rules(text: Column, measures: Column) -> list[Rule]:
    """Rules that tell running text from markup, tables, shouting and boilerplate."""
    words = measures["n_words"]
    return [
        Rule("symbols", 10 * measures["n_symbols"] > words),
        Rule("repeated lines", 2 * measures["n_dup_lines"] > measures["n_lines"]),
        Rule("word length", (measures["word_chars"] < 3 * words) | (measures["word_chars"] > 12 * words)),
        Rule("capitals", 100 * F.regexp_count(text, F.lit(r"\p{Lu}")) > 40 * measures["word_chars"]),
        Rule("digits", 100 * F.regexp_count(text, F.lit("[0-9]")) > 50 * measures["word_chars"]),
    ]


def _seconds(sample: DataFrame, verdict: Column) -> tuple[float, int]:
    """The least time of some runs over the sample, and the rows for which the verdict is true."""
    times = []
    for _ in range(SAMPLE_RUNS):
        begun = time.perf_counter()
        rejected = sample.agg(F.count_if(verdict)).first()[0]  # a new plan each time: Spark keeps the stages of an old one
        times.append(time.perf_counter() - begun)
    return min(times), rejected


def order_rules(df: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Put first the rules that reject most rows per second on a sample of ``df``.

    The sample only sets the order. Which rows are rejected doesn't depend on it.
    Each rule reads the sample several times over, and what a job without a rule
    takes doesn't count, so that the time is that of the rule itself.
    """
    sample = df.limit(sample_rows).persist()
    try:
        copies = sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_COPIES))))
        idle, _ = _seconds(copies, F.col("_copy") < 0)
        rates = {}
        for rule in rules:
            seconds, rejected = _seconds(copies, rule.rejects)
            rates[rule.name] = rejected / max(seconds - idle, LEAST_SECONDS)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -rates[rule.name])


def rejected_by(rules: list[Rule]) -> Column:
    """The first rule that rejects a row, else null; later rules aren't evaluated for it."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, rule.name).otherwise(verdict)
    return verdict


def judge_documents(df: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``measures`` (see ``text_measures``), ``base_failed`` and ``kept`` to each row.

    Null and empty texts fail the base rule. Each row is judged by itself, so
    repeated rows get equal verdicts. Columns of these three names are replaced.
    """
    measured = df.withColumn("measures", text_measures(F.col(text)))
    measured = measured.withColumn("base_failed", base_failed(F.col("measures")))
    rules = order_rules(measured, prose_rules(F.col(text), F.col("measures")), sample_rows)
    return measured.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(rejected_by(rules).isNull()))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_documents(docs).select("doc_id", *[f"measures.{c}" for c in counts], "base_failed", "kept")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents that pass the quality rules."""
    return judge_documents(docs).where("kept").select(*docs.columns)
