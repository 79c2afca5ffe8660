"""Connected clusters of rows linked through shared keys, without enumerating pairs.

Rows are nodes; rows sharing a key value are linked. Clusters are the connected
components, found by min-label propagation: every node starts with its own id as
label, and each round every key group lowers its members' labels to the smallest
label in the group. A round is one partially aggregated group-by per key plus joins
back, so a key group holding many rows never becomes a list of pairs or a single
task's sort. The loop ends when a round changes no label; lineage is cut after each
round so plans stay flat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.session import materialize


def connected_labels(nodes: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """``nodes`` with ``label``: the smallest ``id_col`` value in the node's component.

    ``keys`` are columns holding a link key (any type, null for no link); two nodes are
    linked when they hold the same non-null value in the same key column.
    """
    current = materialize(nodes.withColumn("label", F.col(id_col)))
    while True:
        best = F.col("label")
        joined = current
        for i, k in enumerate(keys):
            g = (current.filter(F.col(k).isNotNull()).groupBy(k)
                 .agg(F.min("label").alias(f"_g{i}")))
            joined = joined.join(g, k, "left")
            best = F.least(best, F.coalesce(F.col(f"_g{i}"), F.col("label")))
        step = joined.select(*nodes.columns, F.col("label").alias("_old"), best.alias("label"))
        step = materialize(step)
        changed = step.filter(F.col("label") != F.col("_old")).limit(1).count()
        if changed == 0:
            return step.drop("_old")
        # A label is itself a node: taking over that node's label shortens long chains.
        ahead = step.groupBy(F.col(id_col).alias("_node")).agg(F.min("label").alias("_next"))
        current = (step.join(ahead, F.col("label") == F.col("_node"), "left")
                   .select(*nodes.columns, F.coalesce("_next", "label").alias("label")))


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Attach ``cluster_size`` (members per label) to labelled nodes."""
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "label")
