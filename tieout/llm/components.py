"""Connected components of a link table, by alternating star operations.

Each pass hangs neighbours below the smallest node near them: first the larger neighbours
of every node, then the smaller ones. Long chains shorten by a factor per pass, so the
number of passes grows with the logarithm of the longest chain. Every step is a partially
aggregated group-by and a join, and a node with very many links is never held as a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every node with a link to a smaller one.

    ``links`` has columns ``u`` and ``v``; their order does not matter.
    """
    stars = materialize(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = materialize(small.unionAll(low.select("u", F.col("m").alias("v"))).distinct())
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
