"""Base-32 geohash as column expressions (no UDF).

Each axis is quantised to ``5 * precision / 2`` bits, the bits are interleaved
longitude first, and every five bits pick one character.  A point exactly on
a cell edge falls in the upper cell, as in bisection encoders.

The computation is staged over a few projections (cell index, corrected
index, interleaved integer, text) so each stage refers to the previous one's
columns; a single nested expression would repeat the index arithmetic in
every bit and grow too large for code generation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash alphabet: digits and lower-case letters without a, i, l and o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _guess(v: Column, lo: float, span: float, bits: int) -> Column:
    cells = 1 << bits
    return F.least(F.greatest(F.floor((v - lo) / span * cells), F.lit(0)), F.lit(cells - 1)).cast("long")


def _corrected(v: Column, guess: Column, lo: float, span: float, bits: int) -> Column:
    """Moves the guessed index by one where floating-point rounding put ``v``
    across an exact cell edge (edges ``lo + k * span / 2**bits`` are exact
    doubles for these spans)."""
    cells = 1 << bits
    width = span / cells
    below = (v < F.lit(lo) + guess * F.lit(width)).cast("long")
    above = ((guess < cells - 1) & (v >= F.lit(lo) + (guess + 1) * F.lit(width))).cast("long")
    return guess - below + above


def with_geohash(df: DataFrame, lat: str, lon: str, out: str = "geohash",
                 precision: int = 6, where: Column = None) -> DataFrame:
    """Adds column ``out``: the geohash text of (``lat``, ``lon``), or NULL
    where ``where`` is false."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    t = "_gh_" + out
    staged = df.withColumns({
        t + "x0": _guess(F.col(lon), -180.0, 360.0, lon_bits),
        t + "y0": _guess(F.col(lat), -90.0, 180.0, lat_bits),
    }).withColumns({
        t + "x": _corrected(F.col(lon), F.col(t + "x0"), -180.0, 360.0, lon_bits),
        t + "y": _corrected(F.col(lat), F.col(t + "y0"), -90.0, 180.0, lat_bits),
    })
    # The interleave and the characters are written as one SQL expression
    # each: the same built-in bit functions, built in one call.
    x, y = "`{0}x`".format(t), "`{0}y`".format(t)
    terms = []
    for pos in range(total):
        src, k = (x, lon_bits - 1 - pos // 2) if pos % 2 == 0 else (y, lat_bits - 1 - pos // 2)
        terms.append("shiftleft(shiftright({0}, {1}) & 1, {2})".format(src, k, total - 1 - pos))
    staged = staged.withColumn(t + "z", F.expr(" | ".join(terms)))
    z = "`{0}z`".format(t)
    chars = ", ".join(
        "substring('{0}', cast((shiftright({1}, {2}) & 31) + 1 AS INT), 1)".format(
            GEOHASH_ALPHABET, z, 5 * (precision - 1 - i))
        for i in range(precision))
    text = F.expr("concat({0})".format(chars))
    if where is not None:
        text = F.when(where, text)
    return staged.withColumn(out, text).drop(t + "x0", t + "y0", t + "x", t + "y", t + "z")
