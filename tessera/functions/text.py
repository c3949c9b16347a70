"""Text Column helpers: normalisation, title case, tokenisation, extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words left out of a title index by default.
DEFAULT_STOPWORDS = ("a", "an", "and", "of", "the", "to")

# A token is a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def normalise_place(col: Column) -> Column:
    """'new york ,ny ' -> 'New York, Ny': collapse white space, trim, one space
    after each comma and none before it, then title-case each word.

    ``initcap`` splits words on spaces only, which is why the separators are
    fixed first; hyphenated names keep one capital (``New-york``).
    """
    s = F.regexp_replace(col, r"\s+", " ")
    s = F.trim(s)
    s = F.regexp_replace(s, r" ?, ?", ", ")
    return F.initcap(s)


def tokens(col: Column) -> Column:
    """Lower-cased tokens in order (array<string>); NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


def years_of_experience(col: Column) -> Column:
    """First integer followed by optional '+', optional space and years/yrs/year."""
    m = F.regexp_extract(col, r"(?i)(\d+)\+? ?(years|yrs|year)", 1)
    return F.when(m != "", m.try_cast("int"))


def skill_key(col: Column) -> Column:
    """Skill names compare trimmed and lower-cased."""
    return F.lower(F.trim(col))
