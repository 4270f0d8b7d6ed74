"""Java-compatible string hashing, used for salted, sortable row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash_unsigned(s: Column) -> Column:
    """``String.hashCode`` (h = 31*h + char, wrapping at 32 bits) as an unsigned value in
    [0, 2^32). Characters beyond U+FFFF are two UTF-16 units."""

    def unit(h: Column, c: Column) -> Column:
        code = F.ascii(c)
        high, low = 0xD800 + F.shiftright(code - 0x10000, 10), 0xDC00 + code.bitwiseAND(0x3FF)
        return F.pmod(F.when(c == "", h * 31).when(code < 0x10000, h * 31 + code).otherwise((h * 31 + high) * 31 + low), F.lit(_TWO_32))

    return F.aggregate(F.split(s, ""), F.lit(0).cast("bigint"), unit)


def salt_prefix(s: Column, buckets: int = 100, width: int = 2) -> Column:
    """``(hash & 0x7fffffff) % buckets`` zero-padded to ``width`` digits."""
    h = java_string_hash_unsigned(s)
    return F.lpad(F.pmod(F.pmod(h, F.lit(_TWO_31)), F.lit(buckets)).cast("string"), width, "0")


def padded_int(x: Column, width: int = 5) -> Column:
    """An integer written with at least ``width`` digits, zero padded, a minus sign first
    when negative (so -1 is -00001)."""
    digits = F.abs(x.cast("bigint")).cast("string")
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    return F.when(x < 0, F.concat(F.lit("-"), padded)).otherwise(padded)
