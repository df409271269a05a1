"""Text cleaning: Unicode trimming, null tokens and identifier normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import NULL_TOKENS

# The characters with the Unicode White_Space property. Spark's plain ``trim``
# removes only the space character, so padding such as tabs or no-break spaces
# would survive it.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def clean_lower(c: Column | str) -> Column:
    """Trim Unicode whitespace and lower-case; NULL stays NULL."""
    return F.lower(strip(c))


_LITERALS: dict[tuple[str, ...], list[Column]] = {}


def _literals(values: tuple[str, ...]) -> list[Column]:
    """Literal columns for ``values``, built once: each literal is a JVM call."""
    cached = _LITERALS.get(values)
    if cached is None:
        cached = _LITERALS[values] = [F.lit(v) for v in values]
    return cached


def null_if_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of ``tokens`` (no trimming, case-sensitive)."""
    c = _col(c)
    return F.when(~c.isin(*_literals(tuple(tokens))), c)


def null_if_sentinel(c: Column | str, sentinels: Iterable[str] = ("0", "")) -> Column:
    """NULL when the text, trimmed, is a sentinel; other texts are kept unchanged."""
    c = _col(c)
    return F.when(~strip(c).isin(list(sentinels)), c)


def clean_region(c: Column | str) -> Column:
    """Silver's region: NULL for a trimmed sentinel, else trimmed lower-case."""
    c = _col(c)
    t = strip(c)
    return F.when(~t.isin("0", ""), F.lower(t))


def header_key(c: Column | str) -> Column:
    """Key that binds a CSV header entry to a column: trimmed, lower-case, spaces as '_'."""
    return F.replace(F.lower(strip(c)), F.lit(" "), F.lit("_"))


def identifier(c: Column | str) -> Column:
    """Normalise a header entry into a column identifier.

    Surrounding whitespace removed, lower-cased, each space turned into '_',
    then every character that is neither a letter, a digit, '_' nor whitespace
    deleted. Accented letters and inner tabs survive.
    """
    return F.regexp_replace(header_key(c), r"(?U)[^\p{L}\p{Nd}_\s]", "")


def is_csv_path(path: Column | str) -> Column:
    """True for object names ending in '.csv' in any letter case."""
    return F.lower(_col(path)).endswith(".csv")
