"""Exact Jaccard join of word-shingle sets in pivot regions.

Jaccard distance is a metric, so a text's distance to a few pivots limits which texts can
be close to it. Unrelated texts, however, are all at a distance of about 1, where no pivot
tells them apart. The join therefore begins with regions that only related texts share:

1. A set is dealt into slices by its shingles' hashes. Two sets that link differ in at most
   D shingles, so with over twice as many slices more than half of them are equal in both. A
   set with fewer slices that others share links with nothing and is set aside. The others
   form regions: sets that share a slice, around the smallest one, the pivot. No link is lost.
2. A region that is too large for one task gets pivots of its own. Each set goes to the
   Voronoi cell of its nearest pivot and, as a copy, to every cell whose pivot is at most
   twice the link distance farther: by the triangle inequality all links stay inside a cell.
   Cells are split again in the same way.
3. Where all sets of a cell are about equally far from its pivots, splitting does not help;
   it is dealt into blocks, and every two blocks meet in one task.
4. Small regions are joined exactly by counting common shingles.

Equal sets are joined once, whatever their number. Results are links between sets, given
as one spanning star per group, so a group of copies never becomes a list of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from tieout.llm import wordbytes as wb
from tieout.llm.components import connected_components
from tieout.operators.listed_keys import mark_listed
from tieout.session import materialize

#: Regions whose sets have up to this many shingles in all are joined in one task.
LEAF_SHINGLES = 500_000
#: Pivots for a region that is split.
PIVOTS = 8
#: A split must leave at most this share of a region in each cell, else blocks are used.
LEAST_SHRINK = 0.7
#: Slices beyond twice the greatest difference, so that an equal slice is hardly ever an empty one.
SPARE_SLICES = 3
#: Slice keys are compared in buckets, one for so many shingles of the whole table.
BUCKET_SHINGLES = 4_000_000
#: Bytes kept of a key within its bucket.
KEY_BYTES = 5
#: The number of keys to be shared is cut to this, so that it fits two bytes.
MOST_LEAST = 32_767
_RING = 1.5


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text and the texts' bounds; a shorter text is one shingle."""
    words = wb.split(texts, wb.SPACED, lower=True)
    hashes, sizes = words.hashes(), np.diff(words.bounds)
    grams, at = wb.ngrams(hashes, words.bounds, n)
    owner = np.searchsorted(words.bounds, at, side="right") - 1
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    whole = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        there = sizes[short] > k
        whole[there] = wb.mix(whole[there] + hashes[words.bounds[short[there]] + k] + np.uint64(k + 1))
    grams, owner = np.concatenate([grams, whole]), np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values, modulo 2 to the power of 64."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def slice_keys(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slicings, one after another: their keys, their bounds among these, their texts, and how many keys must be shared.

    How many slices there are depends on the size of the smaller set, so a set is sliced once
    for each size class its partner may have. Sets that link have a slicing in which both
    share at least the number of keys given.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    edges = np.unique(np.ceil(_RING ** np.arange(60)).astype(np.int64))
    smallest = np.searchsorted(edges, -(-percent * sizes // 100), side="right") - 1
    largest = np.searchsorted(edges, sizes, side="right") - 1
    keys, counts, texts, least = ([np.zeros(0, t)] for t in (np.uint64, np.int64, np.int64, np.int64))
    spread, value = wb.mix(grams), wb.mix(grams + np.uint64(7))
    for step in range(int((largest - smallest).max(initial=0)) + 1):
        ring = smallest + step
        differ = (100 - percent) * (edges[ring + 1] - 1) // percent
        slices = np.where((ring <= largest) & (sizes > 0) & (differ > 0), 2 * differ + 1 + SPARE_SLICES, 0)
        first = np.cumsum(slices) - slices
        used = slices[owner] > 0
        at = first[owner[used]] + (spread[used] % slices[owner[used]].astype(np.uint64)).astype(np.int64)
        total = np.zeros(int(slices.sum()), np.uint64)
        np.add.at(total, at, value[used])
        filled = np.bincount(at, minlength=len(total)) > 0
        text = np.repeat(np.arange(len(sizes)), slices)
        empty = slices - np.bincount(text[filled], minlength=len(sizes))
        sparse = empty >= slices - differ  # an empty slice counts only where all equal ones may be empty
        give = filled | sparse[text]
        number = np.arange(len(total)) - first[text]
        keys.append(wb.mix(total + wb.mix((number * 64 + ring[text]).astype(np.uint64)))[give])
        sliced = np.flatnonzero(slices)
        texts.append(sliced)
        counts.append(np.bincount(text[give], minlength=len(sizes))[sliced])
        # the partner of a sparse set may give no keys for empty slices, so one filled slice must do
        least.append(np.where(sparse[sliced], 1, np.maximum(counts[-1] - differ[sliced], 1)))
    return np.concatenate(keys), np.cumsum(np.concatenate([[0], *counts])), np.concatenate(texts), np.concatenate(least)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))


def _set_names(grams: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit names of each set."""
    return [wb.mix(_totals(wb.mix(grams + np.uint64(salt)), bounds)).view(np.int64) for salt in (1, 2)]


def profile_sets(documents: DataFrame, n: int) -> DataFrame:
    """doc_id, text_key, ``n_shingles`` and the set's names ``a`` and ``b`` for every row."""
    def compute(batch: pa.RecordBatch) -> list:
        grams, bounds = shingle_sets(batch.column("text"), n)
        return [np.diff(bounds), *_set_names(grams, bounds)]

    fields = [StructField(c, LongType()) for c in ("n_shingles", "a", "b")]
    return wb.derive_columns(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), ("doc_id", "text_key"),
                             "text", fields, compute)


def _short_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Keys cut to their bucket and ``KEY_BYTES`` bytes. Keys that differ may rarely become equal: that costs a comparison."""
    bits = np.uint64(8 * KEY_BYTES)
    return (((keys >> bits) % np.uint64(buckets) << bits) | (keys & ((np.uint64(1) << bits) - np.uint64(1)))).view(np.int64)


def shared_slices(documents: DataFrame, n: int, percent: int, buckets: int) -> DataFrame:
    """Every slice key that a set has in common with another: its name ``a``, how many it must share, ``least``, and ``region``.

    The region is the smallest set with that key. Keys travel packed, a row for each bucket and
    run of texts; copies of a set within a run travel once.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for start, end in wb.runs(texts):
                grams, bounds = shingle_sets(texts.slice(start, end - start), n)
                keys, key_bounds, text, least = slice_keys(grams, bounds, percent)
                if not len(keys):
                    continue
                each = np.diff(key_bounds)
                keys, names = _short_keys(keys, buckets), np.repeat(_set_names(grams, bounds)[0][text], each)
                least = np.repeat(np.minimum(least, MOST_LEAST), each).astype(np.int16)
                bucket = keys >> (8 * KEY_BYTES)
                order = np.lexsort((keys, names, bucket))  # runs of equal names take little room in a shuffle
                keys, names, least, bucket = keys[order], names[order], least[order], bucket[order]
                new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))
                keys, names, least, bucket = keys[new], names[new], least[new], bucket[new]
                cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(keys))
                packed = np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
                parts = [pa.array([x[i:j].tobytes() for i, j in zip(cuts, cuts[1:], strict=False)]) for x in (packed, names, least)]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]]), *parts], ["bucket", "keys", "names", "least"])

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        packed = np.frombuffer(b"".join(rows["keys"]), np.uint8).reshape(-1, KEY_BYTES)
        keys = np.zeros((len(packed), 8), np.uint8)
        keys[:, :KEY_BYTES] = packed
        keys, names = keys.view(np.int64).ravel(), np.frombuffer(b"".join(rows["names"]), np.int64)
        order = np.lexsort((names, keys))
        keys, names, least = keys[order], names[order], np.frombuffer(b"".join(rows["least"]), np.int16)[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))
        keys, names, least = keys[new], names[new], least[new]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        holders = np.diff(np.append(first, len(keys)))
        several = np.repeat(holders > 1, holders)
        return pd.DataFrame({"a": names[several], "least": least[several], "region": np.repeat(names[first], holders)[several]})

    return (documents.select("text").mapInArrow(pack, "bucket long, keys binary, names binary, least binary")
            .groupBy("bucket").applyInPandas(find, "a long, least short, region long"))


def _without_contained(members: DataFrame) -> DataFrame:
    """``members`` without the regions whose sets all meet in one larger region too.

    A region is compared with the largest one that its own pivot is in. Of equal regions one stays.
    """
    sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    largest = members.join(sizes, "region").groupBy("a").agg(F.max(F.struct("n", "region"))["region"].alias("home"))
    homes = materialize(largest.where("a != home").withColumnRenamed("a", "region"))
    outside = (members.join(homes, "region").join(members.select(F.col("region").alias("home"), "a"), ["home", "a"], "left_anti")
               .select("region").distinct())
    return members.join(homes.join(outside, "region", "left_anti"), "region", "left_anti")


def region_members(documents: DataFrame, n: int, percent: int, shingles: int) -> DataFrame:
    """The regions of all sets that may link with another: ``region`` and ``a``."""
    # slicings of a set that must share equally many keys are counted as one, which sets aside no more than counting them apart
    found = shared_slices(documents, n, percent, 1 + shingles // BUCKET_SHINGLES).groupBy("a", "least").agg(
        F.count(F.lit(1)).alias("found"), F.collect_set("region").alias("regions"))
    return materialize(_without_contained(materialize(
        found.where("found >= least").select(F.explode("regions").alias("region"), "a").distinct())))


def _join_region(sets: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links inside one region, as (u, v) with v the smallest set that u is connected with here."""
    sets = sets.drop_duplicates(["a", "b"]).sort_values(["a", "b"])
    m, sizes = len(sets), sets["shingles"].map(len).to_numpy()
    owner = np.repeat(np.arange(m), sizes)
    _, shingle, found = np.unique(np.concatenate(sets["shingles"].to_list()), return_inverse=True, return_counts=True)
    holders = owner[np.argsort(shingle, kind="stable")]
    start, bounds = np.cumsum(found) - found, np.concatenate([[0], np.cumsum(sizes)])
    label = np.arange(m)
    for i in range(m - 1):
        own = shingle[bounds[i]:bounds[i + 1]]
        own = own[found[own] > 1]
        each = found[own]
        at = np.repeat(start[own] - np.cumsum(each) + each, each) + np.arange(each.sum())
        common = np.bincount(holders[at], minlength=m)
        near = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        near = near[near > i]
        if len(near):
            groups = np.unique(label[np.append(near, i)])
            label[np.isin(label, groups)] = groups[0]
    linked = label != np.arange(m)
    ids = sets["set_id"].to_numpy()
    return pd.DataFrame({"u": ids[linked], "v": ids[label[linked]]})


def _split(members: DataFrame, sets: DataFrame, percent: int, level: int) -> DataFrame:
    """Members of the Voronoi cells of large regions: ``region``, ``a``, ``size`` and ``parent``, the load of the region split."""
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("a", F.lit(level)), "a"))
    pivots = (members.withColumn("rank", rank).where(F.col("rank") <= PIVOTS).join(sets, "a")
              .select("region", F.col("a").alias("pivot"), F.col("shingles").alias("around")))
    common = F.size(F.array_intersect("shingles", "around"))
    near = (members.join(sets, "a").join(pivots, "region").select(
        "region", "load", "a", "size", "pivot", (1 - common / (F.size("shingles") + F.size("around") - common)).alias("distance")))
    near = materialize(near)
    home = near.groupBy("region", "a").agg(F.min("distance").alias("home"))
    window = 2 * (1 - percent / 100) + 1e-9
    return (near.join(home, ["region", "a"]).where(F.col("distance") <= F.col("home") + window)
            .select(F.xxhash64("region", "pivot").alias("region"), "a", "size", F.col("load").alias("parent")))


def _deal(members: DataFrame) -> DataFrame:
    """Every two blocks of a region meet in a region of their own."""
    blocks = F.ceil(F.col("load") * 2 / LEAF_SHINGLES)
    own = F.pmod(F.xxhash64("a", F.lit("block")), blocks)
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "a"))


def region_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between the sets of each region. ``members`` has ``region``, ``a`` and ``size``."""
    def join(small: DataFrame) -> DataFrame:
        return (small.select("region", "a").join(sets, "a").groupBy("region")
                .applyInPandas(lambda x: _join_region(x, percent), "u string, v string"))

    def with_sizes(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("load")), "region")

    fits = F.col("load") <= LEAF_SHINGLES
    rows = materialize(with_sizes(members.withColumn("parent", F.lit(None).cast("long"))))
    links, level = join(rows.where(fits)), 0
    while True:
        large = rows.where(~fits)
        stuck = F.coalesce(F.col("load") > LEAST_SHRINK * F.col("parent"), F.lit(False))
        if large.isEmpty():
            return links
        links = links.unionAll(join(_deal(large.where(stuck))))
        rows = materialize(with_sizes(_split(large.where(~stuck), sets, percent, level)))
        links, level = links.unionAll(join(rows.where(fits))), level + 1


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_key, ``n_shingles``, ``component_id`` (smallest doc_id reachable by links) and ``group`` for every row.

    Two texts link when the Jaccard similarity of their sets of ``n``-word shingles is at
    least ``percent``. Texts without words link with nothing. Equal rows share a component.
    ``group`` names it even where all its ids are null; it is null for texts without words.
    """
    profile = materialize(profile_sets(documents, n).withColumn("set_id", F.concat_ws("-", F.hex("a"), F.hex("b"))))
    shingles = profile.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    members = region_members(documents, n, percent, shingles)
    live = materialize(profile.join(members.select("a").distinct(), "a", "left_semi")
                       .groupBy("set_id", "a").agg(F.min("text_key").alias("text_key"), F.max("n_shingles").alias("size")))
    members = members.join(live.groupBy("a").agg(F.max("size").alias("size")), "a")

    def sets_of(batch: pa.RecordBatch) -> list:
        grams, bounds = shingle_sets(batch.column("text"), n)
        return [*_set_names(grams, bounds), _lists(grams, bounds)]

    # a text that is let through by chance adds a set that no region asks for
    found = mark_listed(documents.select("text"), F.xxhash64("text"), live.select("text_key")).where("_listed").select("text")
    fields = [StructField("a", LongType()), StructField("b", LongType()), StructField("shingles", ArrayType(LongType()))]
    sets = materialize(wb.derive_columns(found, (), "text", fields, sets_of).dropDuplicates(["a", "b"])
                       .withColumn("set_id", F.concat_ws("-", F.hex("a"), F.hex("b"))))

    roots = connected_components(region_links(members, sets, percent))
    classes = profile.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    rooted = classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("set_id", "root", "component_id")
    return profile.join(named, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.col("root").alias("group"))


def keep_first(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of similar texts: that with the smallest doc_id.

    Texts without words all stay, as they are similar to nothing.
    """
    found = materialize(similar_documents(documents, n, percent).where("n_shingles > 0"))
    each = found.groupBy("group", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"))
    first = each.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    same = (F.col("group") == F.col("g")) & F.struct("doc_id", "text_key").eqNullSafe(F.col("first"))
    judged = materialize(each.join(first.withColumnRenamed("group", "g"), same, "left")
                         .select(F.col("doc_id").alias("_d"), F.col("text_key").alias("_t"), F.col("first").isNull().alias("_drop"), "rows")
                         .where("_drop or rows > 1"))
    # only rows that may be judged are shuffled with their texts
    marked = mark_listed(documents, F.xxhash64("doc_id", F.xxhash64("text")), judged.select(F.xxhash64("_d", "_t")))
    here = F.col("doc_id").eqNullSafe(F.col("_d")) & (F.xxhash64("text") == F.col("_t"))
    looked_up = marked.where("_listed").join(judged.drop("rows"), here, "left")
    columns = [F.col(f"`{c}`") for c in documents.columns]
    return (marked.where("not _listed").select(*columns)
            .unionAll(looked_up.where("_drop is null").select(*columns))
            .unionAll(looked_up.where("not _drop").select(*columns).dropDuplicates(["doc_id", "text"])))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shingle count and group, for three-word shingles and a similarity of 0.9."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return similar_documents(documents, n=3, percent=90).select("doc_id", "n_shingles", "component_id")
