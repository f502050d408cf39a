"""Column codecs between envelope bytes, text keys and typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest number of seconds that still fits a timestamp (year 9999).
_MAX_SECONDS = 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_key_to_datetime(key: Column | str) -> Column:
    """Epoch milliseconds as text to a UTC date-time in whole seconds (timestamp_ntz).

    The key must be an optional sign and digits; milliseconds are divided by 1000
    toward zero. Anything else, or a value beyond year 9999, gives null.
    """
    key = _col(key)
    ms = F.when(key.rlike(r"^[+-]?[0-9]+\z"), key.try_cast("long"))
    in_range = F.abs(ms) <= F.lit(_MAX_SECONDS * 1000 + 999)
    # Exact: ms - ms % 1000 is a multiple of 1000 well inside double precision here.
    seconds = ((ms - ms % 1000) / 1000).cast("long")
    return F.when(in_range, F.timestamp_seconds(seconds).cast("timestamp_ntz"))


def int_to_bytes(value: Column | str) -> Column:
    """An int as 4 big-endian two's-complement bytes; null stays null."""
    v = _col(value).cast("long")
    return F.unhex(F.lpad(F.hex(F.pmod(v, F.lit(4294967296))), 8, "0"))


def bytes_to_int(key: Column | str) -> Column:
    """4 big-endian two's-complement bytes to an int; other lengths give null."""
    k = _col(key)
    unsigned = F.conv(F.hex(k), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2147483648), unsigned - F.lit(4294967296)).otherwise(unsigned)
    return F.when(F.octet_length(k) == 4, signed.cast("int"))
