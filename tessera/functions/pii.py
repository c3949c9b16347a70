"""Privacy helpers: shape-preserving masks and keyed, joinable tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_words(col: Column, keep: str = "x") -> Column:
    """Keep the first character of each space-separated word; every other character becomes ``keep``."""
    return F.regexp_replace(col, r"(?<=[^ ])[^ ]", keep)


def mask_email(col: Column) -> Column:
    """First character of the local part and the whole domain kept; the rest of the local part is ``*``."""
    at = F.instr(col, "@")
    local = F.when(at > 0, col.substr(F.lit(1), at - 1)).otherwise(col)
    domain = F.when(at > 0, col.substr(at, F.length(col))).otherwise(F.lit(""))
    stars = F.repeat(F.lit("*"), F.greatest(F.length(local) - 1, F.lit(0)))
    return F.when(col.isNotNull(), F.concat(local.substr(F.lit(1), F.lit(1)), stars, domain))


def mask_digits(col: Column, keep_last: int = 4) -> Column:
    """Every digit except the last ``keep_last`` becomes '#'; other characters stay."""
    return F.regexp_replace(col, rf"[0-9](?=(?:[^0-9]*[0-9]){{{keep_last}}})", "#")


def normalised(col: Column) -> Column:
    """Lower case, without white space of any kind at both ends."""
    return F.lower(F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def token(col: Column, secret: str) -> Column:
    """Keyed SHA-256 token of the normalised value; NULL stays NULL.

    The secret is mixed in on both sides of the value, so tokens cannot be
    recomputed without it and do not contain the value.
    """
    v = normalised(col)
    return F.when(v.isNotNull(), F.sha2(F.concat(F.lit(secret), F.lit("\u0001"), v, F.lit("\u0001"), F.lit(secret)), 256))
