"""Top-k rows per group without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group are first spread over this many buckets by a hash of the row, so
# a group holding a large share of all rows is ranked by many tasks in parallel.
SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` first rows of each group in ``order``, numbered 1..k in ``rank_col``.

    Two stages: each (group, bucket) keeps its own first ``k`` rows, then each group
    ranks the at most ``k * SALT_BUCKETS`` candidates that are left. ``order`` must be
    a total order for the result to be deterministic.
    """
    cols = list(spread) if spread else df.columns
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in cols]),
                                             F.lit(SALT_BUCKETS)))
    first = (salted
             .withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order)))
             .filter(F.col("_r") <= k).drop("_r", "_bucket"))
    return (first
            .withColumn(rank_col, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
            .filter(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows overall, numbered 1..k (a per-partition top-k, then a merge)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
