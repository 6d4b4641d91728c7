"""Column expressions that normalize text and parse values delivered as text.

All of them are built-in Spark expressions, so they run inside the JVM and
stay in whole-stage code generation, except Unicode NFC, which calls ICU's
static composer through ``reflect`` only for values holding non-ASCII
characters (ASCII text is already in NFC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ASCII = "[^\\x00-\\x7F]"


def col_of(c: str | Column) -> Column:
    """A Column for a column name, or the Column itself."""
    return F.col(c) if isinstance(c, str) else c


def nfc(c: str | Column) -> Column:
    """Unicode normalization form C of a string column; NULL stays NULL."""
    c = col_of(c)
    # The composer never sees NULL, even if Spark evaluates it eagerly as a
    # shared subexpression; NULL input still yields NULL below.
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(c, F.lit("")),
                         F.lit(False))
    return F.when(c.rlike(_NON_ASCII), composed).otherwise(c)


def clean_text(c: str | Column) -> Column:
    """Trimmed text in NFC: the form both sides of a load are compared in."""
    return nfc(F.trim(col_of(c)))


def group_label(c: str | Column) -> Column:
    """Grouping form of a category: trimmed, lower-cased, blank as NULL."""
    return F.nullif(F.lower(F.trim(col_of(c))), F.lit(""))


def fold_text(c: str | Column) -> Column:
    """Trimmed, NFC and lower-cased text: equal values differ only cosmetically."""
    return F.lower(clean_text(c))


def parse_amount(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Parse an amount delivered as text into ``decimal(precision, scale)``.

    Thousands separators are removed and the text trimmed; what remains must
    be a plain decimal number with at most ``precision - scale`` integer and
    ``scale`` fraction digits. Anything else (``NA``, blanks, exponents, more
    digits) gives NULL rather than a rounded or failing cast.
    """
    text = F.trim(F.regexp_replace(col_of(c), ",", ""))
    whole = precision - scale
    pattern = f"^[+-]?[0-9]{{1,{whole}}}(\\.[0-9]{{1,{scale}}})?$" if scale else f"^[+-]?[0-9]{{1,{whole}}}$"
    return F.when(text.rlike(pattern), text.cast(f"decimal({precision},{scale})"))


def amount_is_valid(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """True when the text is NULL or parses with :func:`parse_amount`."""
    c = col_of(c)
    return c.isNull() | parse_amount(c, precision, scale).isNotNull()


US_DATE = "M/d/yyyy"


def parse_us_date(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text into a date; impossible dates give NULL."""
    c = col_of(c)
    shaped = c.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(shaped, F.try_to_date(c, US_DATE))


def date_is_valid(c: str | Column) -> Column:
    """True when the text is NULL or a real calendar date written ``M/d/yyyy``."""
    c = col_of(c)
    return c.isNull() | parse_us_date(c).isNotNull()


def int32_is_valid(c: str | Column) -> Column:
    """True when an integral value (or its text) fits a 32-bit integer."""
    c = col_of(c)
    as_long = F.trim(c.cast("string")).try_cast("bigint")
    return c.isNull() | as_long.between(-(2 ** 31), 2 ** 31 - 1)


def interval_micros(iv: Column) -> Column:
    """Length of a day-time interval in microseconds (negative when negative)."""
    return (F.extract(F.lit("DAY"), iv).cast("bigint") * 86_400_000_000
            + F.extract(F.lit("HOUR"), iv).cast("bigint") * 3_600_000_000
            + F.extract(F.lit("MINUTE"), iv).cast("bigint") * 60_000_000
            + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("bigint"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds.

    Both values must have the same type. Subtracting gives an interval, so
    for timestamps without zone nothing passes through the session time
    zone (no daylight-saving shifts).
    """
    return interval_micros(col_of(end) - col_of(start))
