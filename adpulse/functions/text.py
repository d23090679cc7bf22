"""String predicates and splits with Java's semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Character.isWhitespace: ASCII controls 9-13 and 28-31, the space, and
# Unicode space separators except the no-break spaces U+00A0, U+2007, U+202F.
_NON_WHITESPACE = r"\P{javaWhitespace}"


def non_blank(c: Column) -> Column:
    """True when ``c`` holds a character that is not Java white space.

    NULL, empty text and text made only of white space are all blank (false).
    """
    return F.coalesce(c.rlike(_NON_WHITESPACE), F.lit(False))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length``: an emoji
    outside the Basic Multilingual Plane counts 2."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")



def split_drop_trailing(c: Column, sep: str) -> Column:
    """Split like Java's one-argument ``String.split``: trailing empty pieces
    are dropped, text of only separators gives no pieces and empty text gives
    one empty piece."""
    q = _quote(sep)
    stripped = F.regexp_replace(c, "(?:" + q + r")+\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
