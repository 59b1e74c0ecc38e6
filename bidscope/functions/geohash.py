"""Geohash cells as a Spark expression (no UDF).

A geohash of precision p interleaves the bits of longitude and latitude,
longitude first, and reads the result in 5-bit groups through a base-32
alphabet. With b = 5p bits, longitude gets ceil(b / 2) bits and latitude
floor(b / 2). Each coordinate is scaled to an integer grid index; bit j of
the code (counting from the most significant) is bit j / 2 of the longitude
index when j is even and bit (j - 1) / 2 of the latitude index when j is odd.
Every character is built from its five bits directly, so the expression grows
linearly with the precision and stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _grid(value: Column, low: float, span: float, bits: int) -> Column:
    cells = 1 << bits
    idx = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(cells))).cast("long")
    return F.greatest(F.lit(0).cast("long"), F.least(idx, F.lit(cells - 1).cast("long")))


def _bit(v: Column, index_from_top: int, width: int) -> Column:
    return F.shiftright(v, width - 1 - index_from_top).bitwiseAND(F.lit(1))


def geohash(lon: Column, lat: Column, precision: int = 9) -> Column:
    """Base-32 geohash of (lon, lat) with the given number of characters (1 to 12)."""
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    bits = 5 * precision
    lon_bits = (bits + 1) // 2
    lat_bits = bits // 2
    x = _grid(lon, -180.0, 360.0, lon_bits)
    y = _grid(lat, -90.0, 180.0, lat_bits)
    chars = []
    for k in range(precision):
        group = None
        for t in range(5):
            j = 5 * k + t
            b = _bit(x, j // 2, lon_bits) if j % 2 == 0 else _bit(y, j // 2, lat_bits)
            term = F.shiftleft(b, 4 - t)
            group = term if group is None else group.bitwiseOR(term)
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), (group + 1).cast("int"), F.lit(1)))
    return F.concat(*chars)
