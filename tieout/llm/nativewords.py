"""Word splitting as plain column expressions.

Splitting a trimmed text on its separators is several times faster in Spark than
extracting every match of a word pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Characters between words: white space only, or everything in ASCII but letters and digits.
WHITE_SPACE = " \t\n\x0b\x0c\r"
NOT_LETTERS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def separator_pattern(separators: str) -> str:
    """A pattern for one separator character."""
    return "[" + "".join(f"\\x{ord(c):02X}" for c in separators) + "]"


def words(text: Column, separators: str) -> Column:
    """The words of a text as an array; empty for a null text or one without words."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(separators))
    parts = F.split(inner, separator_pattern(separators) + "+")
    return F.when(F.length(inner) > 0, parts).otherwise(F.array().cast("array<string>"))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, _UPPER, _UPPER.lower())


def text_key(text: Column) -> list[Column]:
    """Two columns that name a text by its content (96 bits); null texts share one name."""
    return [F.xxhash64(text).alias("text_key"), F.hash(text, F.lit(1)).alias("text_check")]
