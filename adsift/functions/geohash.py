"""Geohash cells as pure column arithmetic.

A geohash of precision 9 has 45 bits, alternating longitude and latitude and
starting with longitude (23 longitude bits, 22 latitude bits).  Each bit
halves the interval and is 1 when the value lies at or above the midpoint,
which is the same as taking `floor` of the position scaled to 2^bits.  The
bits are interleaved (a Morton code), printed in base 32 with `conv` and
mapped onto the geohash alphabet with `translate`.  Pass columns that are
already computed (not expressions with costly parsing inside), since each
coordinate is referenced once per bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash alphabet (base 32 without a, i, l and o), and the digits that
# Spark's conv() prints for base 32, in the same order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
CONV_BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"


def _spread(bits: Column, nbits: int, offset: int) -> Column:
    """Bit i of `bits` moved to bit 2i + offset; `bits` is referenced once per
    bit, so the expression grows linearly with the precision."""
    x = bits.cast("bigint")
    out = F.lit(0).cast("bigint")
    for i in range(nbits):
        out = out.bitwiseOR(F.shiftleft(F.shiftright(x, i).bitwiseAND(F.lit(1)), 2 * i + offset))
    return out


def _scaled(value: Column, low: float, span: float, nbits: int) -> Column:
    top = (1 << nbits) - 1
    cell = F.floor((value - F.lit(low)) * F.lit(float(1 << nbits) / span))
    return F.least(F.greatest(cell, F.lit(0)), F.lit(top))


def geohash(lat: Column, lon: Column, precision: int = 9) -> Column:
    """The geohash cell of (lat, lon) at `precision` characters (at most 12)."""
    nbits = 5 * precision
    lon_bits = (nbits + 1) // 2
    lat_bits = nbits // 2
    lon_cell = _scaled(lon, -180.0, 360.0, lon_bits)
    lat_cell = _scaled(lat, -90.0, 180.0, lat_bits)
    lon_first = 1 if lon_bits == lat_bits else 0
    code = _spread(lon_cell, lon_bits, lon_first).bitwiseOR(_spread(lat_cell, lat_bits, 1 - lon_first))
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), precision, "0")
    return F.translate(F.lower(digits), CONV_BASE32_DIGITS, GEOHASH_ALPHABET)


def cell_centre(cell: Column) -> Column:
    """The centre of a 9-character geohash cell as a struct `lon, lat`; NULL for other text."""
    code = F.aggregate(F.sequence(F.lit(1), F.lit(9)), F.lit(0).cast("bigint"), lambda done, i: (
        done * 32 + F.instr(F.lit(GEOHASH_ALPHABET), F.substring(cell, i, F.lit(1))) - 1))

    def bits(offset: int, nbits: int) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(nbits - 1)), F.lit(0).cast("bigint"), lambda done, i: (
            done + F.call_function("shiftleft", F.call_function("shiftright", code, i * 2 + offset).bitwiseAND(1), i)))

    centre = F.struct(((bits(0, 23) + 0.5) * (360.0 / (1 << 23)) - 180.0).alias("lon"),
                      ((bits(1, 22) + 0.5) * (180.0 / (1 << 22)) - 90.0).alias("lat"))
    return F.when(cell.rlike(rf"^[{GEOHASH_ALPHABET}]{{9}}\z"), centre)
