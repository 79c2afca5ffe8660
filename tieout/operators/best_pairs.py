"""One-to-one pairs, strongest first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.session import materialize


def take_best_pairs(candidates: DataFrame, left: Sequence[str], right: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The ``candidates`` left when the first in ``order`` is taken, all others with either of its ends drop out, and so on.

    ``left`` and ``right`` name the columns that identify the ends; ``order`` must be total.
    A candidate that comes first at both its ends is taken in any case, so many are taken at
    once, and only those that compete are looked at again.
    """
    rank = F.struct(*[F.col(c) for c in order])
    rest, taken = materialize(candidates), None
    while True:
        first = rest
        for side, ends in (("_l", left), ("_r", right)):
            best = rest.groupBy(*ends).agg(F.min(rank).alias(side))
            first = first.join(best, list(ends)).filter(F.col(side) == rank)
        first = materialize(first.select(*candidates.columns))
        taken = first if taken is None else taken.unionByName(first)
        if first.isEmpty():
            return taken
        for ends in (left, right):
            rest = rest.join(first.select(*ends), list(ends), "left_anti")
        rest = materialize(rest)
