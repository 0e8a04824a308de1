"""Numeric codes for text categories, compatible with the JVM's `String.hashCode`.

The code of a string is h = 31*h + u over its UTF-16 code units u, from h = 0, wrapping at 32
bits. It is computed as a Spark higher-order expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 2**32
_TWO_31 = 2**31


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_string_hash(text) -> Column:
    """Signed 32-bit JVM string hash of the text exactly as stored; null for null."""
    c = _col(text)
    units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("(.{4})"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("long"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("long"), F.lit(_TWO_32)),
    )
    signed = F.when(folded >= _TWO_31, folded - _TWO_32).otherwise(folded)
    return F.when(c.isNotNull(), signed.cast("int"))


def location_key(city_number, location_id) -> Column:
    """Digits of the city code (with its sign) followed by the location id's, as a bigint."""
    return F.concat(_col(city_number).cast("string"), _col(location_id).cast("string")).try_cast("long")
