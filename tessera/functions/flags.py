"""Bit-packed flag columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bits of the posting flag column.
POSTING_FLAGS = {"health_insurance": 1, "no_degree": 2, "visa_sponsor": 4, "urgent": 8}


def has_all_bits(flags: Column, mask: int) -> Column:
    return (flags.bitwiseAND(F.lit(mask))) == F.lit(mask)


def unpack(flags: Column, bits: Mapping[str, int] = POSTING_FLAGS) -> list[Column]:
    """One boolean column per named bit."""
    return [(flags.bitwiseAND(F.lit(b)) != 0).alias(name) for name, b in bits.items()]


def pack(cols: Mapping[str, Column], bits: Mapping[str, int] = POSTING_FLAGS) -> Column:
    """Booleans to one int; each shift is parenthesised so precedence cannot bite."""
    out = F.lit(0)
    for name, c in cols.items():
        out = out.bitwiseOR(F.when(c, F.lit(bits[name])).otherwise(F.lit(0)))
    return out
