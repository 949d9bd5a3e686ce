"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a missing company label in the vendor files.  These are
# the missing-value markers of the usual CSV tooling (pandas' defaults);
# a label equal to one of them, exactly, is treated as absent.
MISSING_LABEL_WORDS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
]


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_missing(c: Column | str) -> Column:
    """NULL or a missing-value word becomes the empty string."""
    c = col_(c)
    return F.when(c.isNull() | c.isin(MISSING_LABEL_WORDS), F.lit("")).otherwise(c)


def strip_commas(c: Column | str) -> Column:
    """Delete every comma (labels are written into comma-separated files)."""
    return F.translate(col_(c), ",", "")


#: Decimal notation, without words such as NaN or type suffixes.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_number(c: Column | str) -> Column:
    """The text as a double; NULL unless it is a plain decimal number."""
    c = col_(c)
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def trade_year(date: Column | str = "date") -> Column:
    return F.year(col_(date))


def pct_change(first: Column | str, last: Column | str) -> Column:
    """Percent change ``(last - first) / first * 100``, in that order of
    operations; NULL when ``first`` is 0 or either side is NULL (so a single
    close gives 0)."""
    first, last = col_(first), col_(last)
    change = (last - first) / first * F.lit(100.0)
    return F.when(first.isNull() | last.isNull() | (first == 0),
                  F.lit(None).cast("double")).otherwise(change)
