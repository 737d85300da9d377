"""Text helpers: words as maximal runs of Unicode letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (any script); everything else separates words.
NON_LETTERS = r"[^\p{L}]+"


def words(text: Column | str) -> Column:
    """Array of the lower-cased words of ``text``; null text gives null (no rows once exploded)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(col), NON_LETTERS), lambda w: w != F.lit(""))


def strip_space(text: Column | str) -> Column:
    """``text`` without leading and trailing white space (blanks, tabs, line breaks)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_name(name: Column | str) -> Column:
    """Class names compared without surrounding white space and case; empty becomes null."""
    cleaned = F.lower(strip_space(name))
    return F.when(cleaned != F.lit(""), cleaned)
