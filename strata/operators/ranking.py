"""Keep-one-per-key, latest-per-key and top-k.

All three are expressed so that Catalyst plans them without a global sort of
the input: ``row_number() == 1`` over a key becomes a WindowGroupLimit, which
runs a partial limit on the map side before the shuffle, so even a key holding a
third of the rows sends only one row per map task across the network. Top-k is
``orderBy().limit()``, planned as TakeOrderedAndProject (a per-partition heap).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rank_in_key"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULL equal to NULL), the first under ``order``.

    ``order`` must make the choice deterministic; ties left open by it are
    resolved arbitrarily.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def full_row_order(
    df: DataFrame, leading: Sequence[Column], exclude: Sequence[str]
) -> list[Column]:
    """``leading`` then every other column ascending in schema order, NULLs first.

    Ordering by the whole row makes a keep-one choice reproducible whatever the
    input order or partitioning.
    """
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in set(exclude)]
    return list(leading) + rest


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; a tie at the cut keeps only what fits."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows with their 1-based place as ``rank_col`` (an int)."""
    top = top_k(df, order, k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
