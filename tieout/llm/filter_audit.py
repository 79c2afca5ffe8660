"""Shows how quality filters overlap: what each removes in every order of application.

Every document gets a bit mask of the filters that it fails. Masks are counted for each
part of the corpus; the counts of every filter after every set of earlier ones follow from
them by addition, whatever the number of documents.

One filter fails copies of an earlier text. A counting sketch finds candidates for it: two
counters for each text, added up over all partitions. A text that has a counter to itself
is unique; only the others are shuffled, by the digest of their whole text, to find each
text's smallest id. The sketch has a fixed size. If it gets crowded, more texts are
shuffled, a few dozen bytes each, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.nativewords import WHITE_SPACE, words
from tieout.session import materialize

#: Counters in the sketch; one bit of each reaches every task (16 MB).
COUNTERS = 1 << 27
_BITMAP = 32_768  # bits in one of Spark's bitmaps


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: too short, repetitive, many capitals, or symbols of markup."""
    found = words(text, WHITE_SPACE)
    n, distinct = F.size(found), F.size(F.array_distinct(found))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": n < 200, "B": 100 * distinct < 50 * n, "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def _counters(counters: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(k), "digest"), F.lit(counters)) for k in range(2)]


def possible_repeats(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``rows`` (with ``digest``) but for those whose digest is certainly unique."""
    slot = F.explode(F.array_distinct(F.array(*_counters(counters)))).alias("slot")
    shared = rows.select(slot).groupBy("slot").count().where("count > 1")
    bitmaps = (shared.groupBy(F.expr(f"slot div {_BITMAP}").alias("part"))
               .agg(F.bitmap_construct_agg(F.col("slot") % _BITMAP).alias("bits")).toArrow())
    sketch = np.zeros((-(-counters // _BITMAP), _BITMAP // 8), np.uint8)
    for part, bits in zip(bitmaps["part"].to_pylist(), bitmaps["bits"].to_pylist(), strict=True):
        sketch[part] = np.frombuffer(bits, np.uint8)
    sent, columns = rows.sparkSession.sparkContext.broadcast(sketch.ravel()), rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (np.asarray(batch.column(c)) for c in ("_first", "_second"))
            busy = (sent.value[first >> 3] >> (first & 7)) & (sent.value[second >> 3] >> (second & 7)) & 1
            yield batch.select(columns).filter(pa.array(busy.astype(bool)))

    first, second = _counters(counters)
    return rows.withColumns({"_first": first, "_second": second}).mapInArrow(run, rows.schema)


def later_copies(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``rows`` (with ``doc_id`` and ``digest``) whose digest also belongs to a smaller id; null ids are no copies."""
    known = possible_repeats(rows.where(F.col("doc_id").isNotNull()), counters)
    first = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return known.join(first, ["doc_id", "digest"], "left_anti")


def failure_counts(documents: DataFrame, labels: DataFrame, part: str, filters: dict[str, Column], counters: int = COUNTERS) -> DataFrame:
    """Documents (``n``, ``good``, ``toxic``) for each part and mask; the highest bit stands for copies of a smaller id's text."""
    text = F.coalesce("text", F.lit(""))
    mask = reduce(Column.__add__, [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())])
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "_good"), ("toxic", "_toxic"))])
    rows = (documents.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
            .join(known, "doc_id", "left"))
    rows = materialize(rows.select("doc_id", "part", "mask", "digest", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("_good", "_toxic")]))
    copies = later_copies(rows, counters)
    # A copy leaves the count of its mask and enters that of the mask with one more bit.
    step = F.explode(F.array(F.struct(F.lit(-1).alias("n"), F.col("mask").alias("mask")),
                             F.struct(F.lit(1).alias("n"), (F.col("mask") + (1 << len(filters))).alias("mask")))).alias("_to")
    moved = copies.select("part", "_good", "_toxic", step).select("part", "_to.mask", "_to.n", "_good", "_toxic")
    every = rows.select("part", "mask", F.lit(1).alias("n"), "_good", "_toxic").unionByName(moved)
    return every.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("_good")).alias("good"),
                                             F.sum(F.col("n") * F.col("_toxic")).alias("toxic"))


def filter_interactions(counts: DataFrame, names: str) -> DataFrame:
    """What each step of every order of the filters ``names`` (one letter for each bit) does to each part.

    ``counts`` is as ``failure_counts`` returns it. An empty corpus has no parts and so no rows.
    """
    spark, bits = counts.sparkSession, {name: 1 << i for i, name in enumerate(names)}
    orders = [("".join(order), step + 1, bits[name], sum(bits[x] for x in order[:step]))
              for order in permutations(names) for step, name in enumerate(order)]
    pairs = [(bit, sum(before)) for bit in bits.values() for k in range(len(names))
             for before in combinations([b for b in bits.values() if b != bit], k)]
    pair = F.explode(F.array(*[F.struct(F.lit(b).alias("filter"), F.lit(s).alias("before")) for b, s in pairs])).alias("_pair")
    rows = counts.select("*", pair).select("*", "_pair.*")
    fails, gone = F.col("mask").bitwiseAND(F.col("filter")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    # Of all orders, a filter comes first among the k that a document fails in one of k.
    share = (F.lit(factorial(len(names))) / F.greatest(F.bit_count("mask"), F.lit(1))).cast("long")

    def total(value: str | Column, when: Column) -> Column:
        return F.sum(F.when(when, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    steps = rows.groupBy("part", "filter", "before").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"), total("n", fails & gone).alias("redundant"),
        total("n", F.col("mask") == F.col("filter")).alias("unique_fails"), total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"), total(F.col("n") * share, fails).alias("shapley"))
    plan = spark.createDataFrame(orders, "filter_order string, step int, filter int, before int")
    return steps.join(F.broadcast(plan), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audited_filters(spark: SparkSession, tables: str) -> DataFrame:
    """The interactions of four text filters and the filter of copies, for each source of the documents."""
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    filters = text_filters(F.coalesce("text", F.lit("")))
    return filter_interactions(failure_counts(documents, labels, "source", filters), "".join([*filters, "E"]))
