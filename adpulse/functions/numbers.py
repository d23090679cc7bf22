"""Lenient number parsing with Java's syntax: an invalid field becomes 0.

``try_cast`` alone is too lenient (it trims integers and accepts ``inf``), so
each value is first checked against the grammar of ``Integer.parseInt`` or
``Double.parseDouble`` and only then cast.  Non-ASCII digits are invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer.parseInt: optional sign and ASCII digits, nothing else, in int range.
JAVA_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Double.parseDouble after trimming characters up to U+0020: optional sign,
# then NaN, Infinity, or a decimal number with optional exponent and an
# optional f/F/d/D suffix.
JAVA_DOUBLE_PATTERN = (
    r"\A[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)\z"
)

# Characters String.trim removes from both ends: U+0000 to U+0020.
_EDGE_CONTROLS = "".join(chr(i) for i in range(0x21))


def _checked_int(c: Column) -> Column:
    return F.when(c.rlike(JAVA_INT_PATTERN), c.try_cast("int"))


def java_int_valid(c: Column) -> Column:
    """True when ``c`` parses as a Java int (in range)."""
    return _checked_int(c).isNotNull()


def lenient_int(c: Column) -> Column:
    """``c`` as an int, or 0 when it is not a valid Java int (or NULL)."""
    return F.coalesce(_checked_int(c), F.lit(0))


def java_double_text(c: Column) -> Column:
    """The text Double.parseDouble reads: ``c`` without edge control chars."""
    return F.btrim(c, F.lit(_EDGE_CONTROLS))


def java_double_valid(c: Column) -> Column:
    """True when ``c`` parses as a Java double."""
    return F.coalesce(java_double_text(c).rlike(JAVA_DOUBLE_PATTERN), F.lit(False))


def lenient_double(c: Column) -> Column:
    """``c`` as a double, or 0.0 when it is not a valid Java double (or NULL).

    Once the text passes the Java grammar, Spark's cast reads every form of
    it (suffixes, NaN, signed Infinity) the way Java does.
    """
    t = java_double_text(c)
    return F.coalesce(F.when(t.rlike(JAVA_DOUBLE_PATTERN), t.try_cast("double")), F.lit(0.0))
