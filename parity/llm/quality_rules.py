"""Text quality rules as a cascade that stops at the first failure.

Most documents fail cheap rules or none. So the rules are measured on a sample
first: how long each takes, and what share it rejects. The cascade then runs
them in falling order of rejections per second, as one ``CASE`` expression,
which evaluates a rule only for the rows that passed all before it. The order
changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.words import BLANK_RUN, repeated_words, words
from parity.plans.tables import read_table

#: Characters of markup and noise that prose hardly holds.
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named condition; rows for which it holds are rejected (null counts as passed)."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class RuleCost:
    """What a rule took and rejected on the sample."""

    rule: Rule
    seconds: float
    rejected: float

    @property
    def gain(self) -> float:
        return self.rejected / max(self.seconds, 1e-9)


def draw_sample(docs: DataFrame, sample_rows: int = 2000, seed: int = 0) -> DataFrame:
    """A random sample of about so many rows."""
    return docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed)


def measure_rules(sample: DataFrame, rules: list[Rule]) -> list[RuleCost]:
    """Seconds and rejected share of each rule on a sample.

    The best of two timed runs counts, which leaves out compilation, less the
    time of a rule that reads nothing, which is that of starting a job. An empty
    table gives shares of 0.
    """
    sample = sample.persist()
    try:
        size = sample.count()
        costs = []
        for rule in [Rule("none", F.lit(False)), *rules]:
            seconds, rejected = [], 0
            for _ in range(2):
                began = time.perf_counter()
                rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
                seconds.append(time.perf_counter() - began)
            costs.append(RuleCost(rule, min(seconds), rejected / max(size, 1)))
        start = costs[0].seconds
        return [RuleCost(c.rule, max(c.seconds - start, 1e-3), c.rejected) for c in costs[1:]]
    finally:
        sample.unpersist()


def cascade(sample: DataFrame, rules: list[Rule]) -> Column:
    """Whether a row passes all rules, evaluated in the order measured on ``sample``."""
    costs = sorted(measure_rules(sample, rules), key=lambda c: -c.gain)
    verdict = F.lit(True)
    for cost in reversed(costs):
        verdict = F.when(cost.rule.rejects, F.lit(False)).otherwise(verdict)
    return verdict


def text_measures(text: Column) -> dict[str, Column]:
    """Word and line counts of a text; a null text counts as empty.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words in a run of three
    that the text holds twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    tokens = words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(tokens).cast("bigint"),
        "word_chars": F.length(F.regexp_replace(text, BLANK_RUN, "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        "n_repeat_words": repeated_words(tokens),
    }


def base_failure(measures: dict[str, Column]) -> Column:
    """Texts under 50 words, or with over half of their words in repeated runs."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def prose_rules(text: Column, measures: dict[str, Column]) -> list[Rule]:
    """Rules that prose in any language passes, and symbol noise, tables, shouting and boilerplate fail."""
    n_words = measures["n_words"]
    return [
        Rule("symbols", 10 * measures["n_symbols"] > n_words),
        Rule("repeated_lines", 100 * measures["n_dup_lines"] > 40 * F.size(F.split(text, "\n"))),
        Rule("word_length", measures["word_chars"] < 2 * n_words),
        Rule("capitals", 100 * F.regexp_count(text, F.lit(r"\p{Lu}")) > 40 * F.length(text)),
    ]


def keep_quality_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base limits and all prose rules, with their columns unchanged.

    Null and empty texts are rejected. Repeated rows share their verdict.
    """
    measures = text_measures(docs[text])
    rules = [Rule("base", base_failure(measures)), *prose_rules(docs[text], measures)]
    return docs.where(cascade(draw_sample(docs), rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document, whether it fails the base limits, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    with_measures = lambda frame: frame.select("*", *[c.alias(name) for name, c in text_measures(F.col("text")).items()])
    measures = {name: F.col(name) for name in text_measures(F.col("text"))}
    failed = base_failure(measures)
    passes = cascade(with_measures(draw_sample(docs)), prose_rules(F.col("text"), measures))
    return with_measures(docs).select("doc_id", *measures, failed.alias("base_failed"), (~failed & passes).alias("kept"))
