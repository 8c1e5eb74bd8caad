"""Word and whitespace rules shared by the corpus operators.

A word is a run of characters other than space and the control characters
tab to carriage return; these six characters are the only whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text`` in order; none for null."""
    # bytes.split() cuts at exactly the six whitespace characters; str.split() knows more.
    return text.encode("utf-8").split() if text else []


def single_spaced(text: Column) -> Column:
    """``text`` with every whitespace run replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE, " ")


def word_count(text: Column) -> Column:
    """Number of words in ``text`` (0 for null) as a long."""
    trimmed = F.btrim(single_spaced(text), F.lit(" "))
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return F.when(trimmed == "", F.lit(0)).otherwise(spaces + 1).cast("long")
