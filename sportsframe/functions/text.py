"""Parsing of dirty text cells into typed values, as native column expressions.

Each function returns a ``Column`` (or a few), so the parsing runs inside
whole-stage codegen next to the scan.  Spark's ANSI mode raises on bad casts,
so every conversion goes through ``try_cast`` / ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def money_amount(col: Column | str) -> Column:
    """'$1,250,000' -> 1250000.0: drop every '$' and ',' and read as a double; else null."""
    return F.nullif(F.trim(F.regexp_replace(_c(col), r"[$,]", "")), F.lit("")).try_cast("double")


def percent_fraction(col: Column | str) -> Column:
    """'45.5%' -> 0.455; unreadable or empty -> null."""
    num = F.nullif(F.trim(F.regexp_replace(_c(col), "%", "")), F.lit("")).try_cast("double")
    return num / F.lit(100.0)


def odds_value(col: Column | str) -> Column:
    """Morning-line odds 'a-b' -> a/b; 'evens', malformed text, b = 0 or null -> 0."""
    parts = F.split(_c(col), "-")
    a = F.trim(F.try_element_at(parts, F.lit(1))).try_cast("double")
    b = F.trim(F.try_element_at(parts, F.lit(2))).try_cast("double")
    ratio = F.when((F.size(parts) == 2) & (b != 0), F.try_divide(a, b))
    return F.nanvl(F.coalesce(ratio, F.lit(0.0)), F.lit(0.0))


def odds_weight(odds: Column | str) -> Column:
    """10 * ln(1 + 1/odds); 0 when the odds are 0."""
    o = _c(odds)
    return F.when(o > 0, F.log1p(F.lit(1.0) / o) * 10.0).otherwise(F.lit(0.0))


_ORDINAL = r"(?is)^(\d+)(st|nd|rd|th),?\s*(.*)$"


def finish_place(col: Column | str) -> Column:
    """Leading ordinal of a finish text ('2nd, Spring Cup' -> 2); 0 without one or for null."""
    t = strip_ws(col)
    digits = F.regexp_extract(t, _ORDINAL, 1)
    return F.when(t.rlike(_ORDINAL), F.coalesce(digits.try_cast("int"), F.lit(0))).otherwise(
        F.lit(0)
    )


def finish_race(col: Column | str) -> Column:
    """Race of a finish text: the rest after the ordinal (or the whole text), lower case, ' ' -> '_'.

    Null gives the text 'nan'.
    """
    t = strip_ws(col)
    rest = F.when(t.rlike(_ORDINAL), strip_ws(F.regexp_extract(t, _ORDINAL, 3))).otherwise(t)
    return F.coalesce(F.translate(F.lower(rest), " ", "_"), F.lit("nan"))


def snake_name(col: Column | str) -> Column:
    """Lower case, every run of white space -> one '_' (no trimming); null stays null."""
    return F.regexp_replace(F.lower(_c(col)), r"(?U)\s+", "_")


def digits_number(col: Column | str) -> Column:
    """The integer formed by the digits of a label ('W11a' -> 11); null without digits."""
    return F.nullif(F.regexp_replace(_c(col), r"[^0-9]", ""), F.lit("")).try_cast("int")


def cut_glued_suffix(col: Column | str) -> Column:
    """Cut at the first ASCII capital that directly follows an ASCII lower-case letter."""
    return F.regexp_replace(_c(col), r"^(.*?[a-z])[A-Z].*$", "$1")


def split_name_code(col: Column | str) -> tuple[Column, Column]:
    """'Name (CODE)' -> (name before the last ' (' trimmed, text inside the last parentheses).

    A cell without that shape gives the trimmed cell and a null code.
    """
    c = _c(col)
    pattern = r"(?s)^(.*) \(([^()]*)\)\s*$"
    t = strip_ws(c)
    shaped = t.rlike(pattern)
    name = F.when(shaped, strip_ws(F.regexp_extract(t, pattern, 1))).otherwise(t)
    code = F.when(shaped, F.regexp_extract(t, pattern, 2))
    return name, code


def remark_weeks(col: Column | str, last_week: int = 22) -> tuple[Column, Column]:
    """Coach remark -> (first, last) week in charge.

    With n the first integer in the remark: 'interim' (any case) starts at
    n + 1 and runs to ``last_week``; otherwise 'fired' ends at n; anything
    else, a keyword without a number, or a blank remark is 1..``last_week``.
    """
    c = F.lower(F.coalesce(_c(col), F.lit("")))
    n = F.regexp_extract(c, r"(\d+)", 1).try_cast("int")
    interim = c.contains("interim") & n.isNotNull()
    fired = c.contains("fired") & n.isNotNull()
    first = F.when(interim, n + 1).otherwise(F.lit(1))
    last = F.when(interim, F.lit(last_week)).when(fired, n).otherwise(F.lit(last_week))
    return first, last


def week_range(first: Column | str, last: Column | str) -> Column:
    """Inclusive list of weeks; empty when first > last (``sequence`` alone would count down)."""
    f, lst = _c(first), _c(last)
    return F.when(f <= lst, F.sequence(f, lst)).otherwise(F.array().cast("array<int>"))
