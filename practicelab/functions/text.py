"""Text rules that must agree with the platform's Java validation.

Java measures strings in UTF-16 code units, so a character outside the Basic
Multilingual Plane counts twice, while Spark's ``length`` counts code points.
Java's blank test treats every ``Character.isWhitespace`` character as blank
(tab and the ideographic space U+3000 included, no-break spaces not), which
Spark's ``trim`` does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string match of Java whitespace; \A and \z avoid `$` matching before a final newline.
_BLANK = r"\A\p{javaWhitespace}*\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()``."""
    return F.floor(F.octet_length(F.encode(_c(text), "UTF-16BE")) / 2).cast("int")


def is_blank(text: Column | str) -> Column:
    """True for null, empty or Java-whitespace-only text."""
    c = _c(text)
    return c.isNull() | c.rlike(_BLANK)


def contains_ci(text: Column | str, needle: str) -> Column:
    """Literal, lower-cased substring test; nothing is trimmed and no pattern syntax applies."""
    return F.lower(_c(text)).contains(F.lit(needle.lower()))
