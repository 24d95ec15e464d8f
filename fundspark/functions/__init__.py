"""Column expressions shared by the jobs; all are Spark built-ins, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as stripped by Python's ``str.strip``: tab to carriage return, the four separators
# U+001C to U+001F, space, U+0085, no-break space, U+1680, U+2000 to U+200A, line and paragraph separators,
# U+202F, U+205F and U+3000.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")
# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A plain decimal number whose fraction, if any, is zero.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (see ``WHITE_SPACE``); NULL stays NULL.

    Text that begins and ends with a visible ASCII character has none to remove and skips the search for it.
    """
    c = col_of(c)
    first, last = F.substring(c, 1, 1), F.substring(c, -1, 1)
    clean = (first > " ") & (first < "\x7f") & (last > " ") & (last < "\x7f")
    return F.when(clean, c).otherwise(F.trim(c, F.lit(WHITE_SPACE)))


def capitalize_first(c: str | Column) -> Column:
    """First character upper case, the rest lower case (not per word, unlike ``initcap``)."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def plain_decimal(text: str | Column, precision: int, scale: int) -> Column:
    """Text that is a plain decimal number, rounded half up to ``scale`` places; NULL if not a number or too large."""
    t = col_of(text)
    wide = t.try_cast("decimal(38,18)")
    rounded = F.round(wide, scale).try_cast(f"decimal({precision},{scale})")
    return F.when(t.rlike(PLAIN_NUMBER), rounded)


def plain_double(text: str | Column) -> Column:
    """Text that is a plain decimal number, read as a double; NULL otherwise."""
    t = col_of(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def whole_number(text: str | Column) -> Column:
    """Text that is a decimal number with a zero fraction, as a bigint; NULL otherwise (or on overflow)."""
    t = col_of(text)
    return F.when(t.rlike(WHOLE_NUMBER), F.regexp_replace(t, r"\.0+$", "").try_cast("bigint"))


def valid_positive(c: str | Column) -> Column:
    """True for a non-NULL, non-NaN value above zero."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def year_month(c: str | Column) -> Column:
    return F.date_format(col_of(c), "yyyy-MM")


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(col_of(c), scale).cast("double")


def pct(part: str | Column, whole: str | Column) -> Column:
    """100 × part ÷ whole as a double; NULL for a zero or NULL whole."""
    return F.try_divide(col_of(part).cast("double") * F.lit(100.0), col_of(whole).cast("double"))
