"""Column expressions over words: runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def _has_other_blanks(text: Column) -> Column:
    """Whether a text holds white space besides spaces and line feeds."""
    return F.contains(text, F.lit("\t")) | F.contains(text, F.lit("\x0b")) | F.contains(text, F.lit("\f")) | F.contains(text, F.lit("\r"))


def spaced(text: Column) -> Column:
    """The text with a space for each white-space character but line feeds, so that its lines can be split at spaces."""
    return F.when(_has_other_blanks(text), F.regexp_replace(text, r"[\x09\x0B-\x0D]", " ")).otherwise(text)


def words(text: Column) -> Column:
    """The words of a text in order; none for null or blank texts.

    Splitting at one character is several times faster than at a pattern, so
    texts whose only white space is spaces and line feeds take that way.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_remove(F.when(_has_other_blanks(text), F.split(text, BLANK_RUN)).otherwise(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")), "")


def unused(name: str, columns: list[str]) -> str:
    """A column name like ``name`` that none of ``columns`` has, in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(tokens: Column, window: int = 3) -> Column:
    """Words that lie in a run of ``window`` words found twice or more, first occurrences included.

    Runs are compared by 64-bit hashes within one text.
    """
    def runs(hashes: Column) -> Column:
        out = hashes
        for ahead in range(1, window):
            out = F.zip_with(out, F.slice(hashes, ahead + 1, F.greatest(F.size(hashes) - ahead, F.lit(0))),
                             lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
        return F.slice(out, 1, F.size(hashes) - (window - 1))

    def covered(sorted_runs: Column) -> Column:
        def twin(run: Column, i: Column) -> Column:
            return ((run["run"] == F.get(sorted_runs, i - 1)["run"]) | (run["run"] == F.get(sorted_runs, i + 1)["run"]))
        at = F.sort_array(F.transform(F.filter(sorted_runs, twin), lambda run: run["at"]))
        return let(at, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(window), x - F.coalesce(F.get(p, i - 1), F.lit(-window)))),
            F.lit(0).cast("bigint"), lambda total, new: total + new))

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("bigint")).otherwise(let(placed, covered))

    return F.when(F.size(tokens) <= window, F.lit(0).cast("bigint")).otherwise(
        let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: let(runs(hashes), count)))
