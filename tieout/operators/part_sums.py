"""Explains an open amount by a set of parts that add up to it exactly.

Within a group, such as a card on one day, every set of parts is a candidate. A group's
parts are dealt into two halves; each half lists the sums of its own subsets, and a join
finds the two sums that together give an open amount. So a group of ``n`` parts costs about
``2 ** (n / 2)`` rows, not ``2 ** n``.

An amount takes the set with the fewest parts. A part explains one amount only: where two
want it, the set with fewer parts wins, then the amount that comes first, and the others
look again among the parts left over. Groups of more than ``MOST_PARTS`` parts are not
searched. They are counted before anything is brought together, and their amounts are
returned as ``unresolved``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.session import materialize

MOST_PARTS = 24


def _half_sums(parts: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """For each half of every group: the sums of its subsets, with their size, how many there are, and the first of them."""
    halves = parts.groupBy(*keys, (F.col("number") % 2).alias("half")).agg(
        F.array_sort(F.collect_list(F.struct("number", "cents"))).alias("parts"))
    # an empty half still has the empty subset
    both = halves.select(*keys).distinct().withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
    halves = both.join(halves, [*keys, "half"], "left").withColumn("parts", F.coalesce("parts", F.array().cast(halves.schema["parts"].dataType)))
    choice = halves.withColumn("choice", F.explode(F.expr("sequence(0, shiftleft(1, size(parts)) - 1)")))
    taken = choice.withColumn("taken", F.expr("filter(parts, (x, i) -> getbit(choice, i) = 1)"))
    sums = taken.select(*keys, "half", F.size("taken").alias("n"),
                        F.expr("aggregate(taken, 0L, (s, x) -> s + x.cents)").alias("sum"),
                        F.expr("aggregate(taken, 0, (s, x) -> s | shiftleft(1, x.number))").alias("set"))
    sums = sums.groupBy(*keys, "half", "sum", "n").agg(F.min("set").alias("set"), F.count(F.lit(1)).alias("ways"))
    return tuple(sums.filter(F.col("half") == h).select(*keys, *[F.col(c).alias(f"{c}{h}") for c in ("sum", "n", "set", "ways")])
                 for h in (0, 1))


def _best_sets(amounts: DataFrame, parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``amounts`` that some set of parts equals, with ``n`` parts, the ``set`` as bits and how many sets of that size do."""
    first, second = _half_sums(parts, keys)
    goals = amounts.select(*keys, "goal").distinct().join(first, [*keys]).withColumn("sum1", F.col("goal") - F.col("sum0"))
    found = goals.join(second, [*keys, "sum1"]).filter("n0 + n1 > 0")
    by_size = found.groupBy(*keys, "goal", (F.col("n0") + F.col("n1")).alias("n")).agg(
        F.min(F.struct("set0", "set1")).alias("sets"), F.sum(F.col("ways0") * F.col("ways1")).alias("alternatives"))
    best = by_size.groupBy(*keys, "goal").agg(F.min(F.struct("n", "sets", "alternatives")).alias("best"))
    return amounts.join(best, [*keys, "goal"]).select(
        *amounts.columns, "best.n", F.expr("best.sets.set0 | best.sets.set1").alias("set"), "best.alternatives")


def explain_by_parts(amounts: DataFrame, parts: DataFrame, keys: Sequence[str], amount: Column, part: Column,
                     most_parts: int = MOST_PARTS) -> DataFrame:
    """``amounts`` with ``status``, ``n_parts``, ``alternatives`` and ``parts``, the rows of ``parts`` that add up to each.

    ``amount`` and ``part`` are the values to compare, in cents, as whole numbers. Both
    tables are identified by their columns other than ``keys``, so rows must be distinct.
    Status is ``explained``, ``unexplained`` or ``unresolved`` (too many parts). Null keys
    belong to no group. ``alternatives`` counts the sets of that size that equal the amount
    when it was explained: a single one is the stronger evidence.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in amounts.columns])
    wanted = materialize(amounts.select(*keys, own.alias("row"), amount.cast("long").alias("goal")))
    offers = parts.select(*keys, F.struct(*[F.col(f"`{c}`") for c in parts.columns if c not in keys]).alias("part"),
                          part.cast("long").alias("cents")).filter("cents != 0")
    offers = materialize(offers.join(wanted.select(*keys).distinct(), [*keys], "left_semi"))
    sizes = offers.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
    small = sizes.filter(F.col("size") <= most_parts)
    # Groups are small from here on, so each fits a list.
    numbered = (offers.join(small.drop("size"), [*keys]).groupBy(*keys)
                .agg(F.array_sort(F.collect_list(F.struct("part", "cents"))).alias("all"))
                .select(*keys, F.posexplode("all").alias("number", "one")).select(*keys, "number", "one.part", "one.cents"))
    left = materialize(numbered)
    open_rows, explained, more = wanted.filter("goal != 0"), None, True
    while more:
        found = materialize(_best_sets(open_rows, left, keys))
        claims = found.join(left, [*keys]).filter("getbit(set, number) = 1")
        winners = claims.groupBy(*keys, "number").agg(F.min(F.struct("n", "row")).alias("winner"))
        won = materialize(claims.join(winners, [*keys, "number"]).filter(F.col("winner.row") == F.col("row"))
                          .groupBy(*keys, "row", "n", "alternatives")
                          .agg(F.array_sort(F.collect_list("part")).alias("parts"), F.collect_list("number").alias("numbers"))
                          .filter("size(parts) = n"))
        explained, more = won if explained is None else explained.unionByName(won), not won.isEmpty()
        used = won.select(*keys, F.explode("numbers").alias("number"))
        left = materialize(left.join(used, [*keys, "number"], "left_anti"))
        open_rows = found.join(won.select("row"), "row", "left_anti").select(*open_rows.columns)
    rows = (wanted.join(sizes.filter(F.col("size") > most_parts), [*keys], "left")
            .join(explained.select("row", "n", "alternatives", "parts"), "row", "left"))
    status = F.when(F.col("n").isNotNull(), "explained").when(F.col("size").isNotNull(), "unresolved").otherwise("unexplained")
    return rows.select("row.*", status.alias("status"), F.coalesce("n", F.lit(0)).alias("n_parts"),
                       F.coalesce("alternatives", F.lit(0)).alias("alternatives"),
                       F.coalesce("parts", F.array().cast(explained.schema["parts"].dataType)).alias("parts"))
