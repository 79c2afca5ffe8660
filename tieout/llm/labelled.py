"""A bounded sample of labelled texts for fitting the small models of this package."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the crc32 of its id written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_texts(documents: DataFrame, labels: DataFrame, target: str, most_per_class: int,
                   held_out: tuple[int, int] | None = None, columns: tuple[str, ...] = ()) -> tuple[pa.Table, np.ndarray]:
    """Texts (and ``columns``) of at most ``most_per_class`` labelled documents of each class, with their labels.

    ``held_out`` is (folds, fold to leave out). The choice is pseudo-random by id, so
    reruns agree; conflicting labels of one id count as 1. Only the chosen labels, a
    bounded number, are broadcast and only the chosen texts reach the driver.
    """
    known = labels.where(F.col(target).isin(0, 1) & F.col("doc_id").isNotNull())
    if held_out:
        known = known.where(fold("doc_id", held_out[0]) != held_out[1])
    known = known.groupBy("doc_id").agg(F.max(target).alias("_label"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("_label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    rows = (documents.select("doc_id", "text", *columns).join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id").combine_chunks())
    return rows, rows["_label"].to_numpy().astype(np.float64)
