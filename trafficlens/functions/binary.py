"""Column expressions that read fixed-offset fields out of binary frames.

Frames are decoded once into a hex string; every field is a substring of it turned
into a number with ``conv``. All work stays in JVM expressions (no Python UDF).
Offsets are zero-based byte positions, values big-endian.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def frame_hex(frame: Column) -> Column:
    """Upper-case hex text of the frame, two characters per byte."""
    return F.hex(frame)


def byte_len(frame: Column) -> Column:
    return F.octet_length(frame)


def uint_at(hex_col: Column, offset, nbytes: int) -> Column:
    """Unsigned big-endian integer of ``nbytes`` bytes at byte ``offset`` (an int or a
    column), as a long. Null when the bytes are not all present."""
    start = F.lit(offset * 2 + 1) if isinstance(offset, int) else offset * F.lit(2) + F.lit(1)
    text = F.substr(hex_col, start, F.lit(nbytes * 2))
    return F.when(F.length(text) == nbytes * 2,
                  F.conv(text, 16, 10).cast("long"))


def dotted_quad(hex_col: Column, offset: int) -> Column:
    """IPv4 address text of the four bytes at ``offset``."""
    return F.concat_ws(".", *[uint_at(hex_col, offset + i, 1).cast("string") for i in range(4)])
