"""Mixing sources to target weights, block by block.

The words of each source are packed, document after document, into blocks of a fixed
number of words. A source's target decides how many block slots it gets in the mix. Each
slot falls into an output shard at random, so a shard's source counts are multinomial
draws around the target weights while every source's total stays exact. A pseudorandom
permutation of the block numbers says which block fills a slot; a source that gets more
slots than it has blocks starts over, so no block repeats before all have been used.

Documents with a null or empty text have no words and take no part. Equal rows are packed
one after the other like any others. Reruns over the same rows give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.nativewords import WHITE_SPACE, separator_pattern, words
from tieout.session import materialize

BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
#: Sources in order of their names take these weights in turn.
WEIGHTS = (5, 2, 1)
#: Words in the mix for each word of input, and the most that one source may repeat.
MIX_SHARE, MOST_REPEATS = 1.5, 2
#: Documents are packed in parallel runs of about so many.
_RUN_DOCUMENTS = 20_000
#: Block slots are listed in pieces of this size, so no row holds a long list.
_SLOT_RUN = 1 << 16
#: Rounds of swaps that put the blocks of a source in a pseudorandom order.
_SWAP_ROUNDS = 32


def source_targets(sizes: DataFrame, share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words.

    All sources share ``share`` times the input by weight. A source whose part would exceed
    ``most`` times its size stops there, and the rest is shared again among the others.
    Working up from the sources that fill first finds the one level that satisfies all.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (rank % len(WEIGHTS) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards)
    sources = sources.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    level = F.coalesce(F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy()), F.lit(float("inf")))
    return (sources.withColumn("level", level)
            .select("source", "source_size", F.when(F.col("full"), F.col("cap"))
                    .otherwise(F.least("cap", F.col("level") * F.col("weight"))).alias("target")))


def pack(documents: DataFrame) -> DataFrame:
    """``documents`` with ``size`` (words) and ``start``: the words of the same source before it."""
    sized = documents.withColumn("size", F.size(words(F.col("text"), WHITE_SPACE)).cast("long"))
    n = documents.select(F.count(F.lit(1))).first()[0]
    sized = sized.withColumn("_run", F.pmod(F.xxhash64("doc_id"), F.lit(n // _RUN_DOCUMENTS + 1)))
    totals = sized.groupBy("source", "_run").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("_s"), F.col("_run").alias("_r"),
                           F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "_run").orderBy("doc_id", "size", F.xxhash64("text")).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return (placed.join(totals, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_run") == F.col("_r")))
            .withColumn("start", F.col("_before") + F.col("_within"))
            .drop("_s", "_r", "_run", "_before", "_within"))


def count_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``targets`` with each source's ``blocks`` and ``slots``, and the number of ``shards`` of the mix.

    A source's last block may be short, so its slots are counted by the mean size of its
    blocks. A source with any target gets at least one.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.when(F.col("target") > 0, F.greatest(F.lit(1.0), F.round(F.col("target") * blocks / F.col("source_size")))).cast("long")
    total = F.sum("slots").over(Window.partitionBy())
    return targets.withColumn("slots", slots).withColumn("blocks", blocks).withColumn("shards", F.ceil(total / SHARD_BLOCKS))


def shuffled(number: Column, size: Column, key: Column, rounds: int = _SWAP_ROUNDS) -> Column:
    """``number`` under a pseudorandom permutation of the numbers below ``size``, one for each ``key``.

    Each round pairs the numbers that have the same sum and swaps about half of the pairs, so
    it is a permutation at every size and needs neither a sort nor a table.
    """
    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, i), size) - x, size)
        return F.when(F.xxhash64(key, i, F.greatest(x, partner)) % 2 == 0, x).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), number, swap)


def fill_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per block slot of the mix: ``shard``, ``source``, ``repeat`` (0 at first use) and ``block``."""
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a fixed number, as few short rows become many
    runs = (count_slots(targets, block_words).where(F.col("slots") > 0)
            .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_SLOT_RUN).cast("long"))))
            .repartition(tasks, "source", "first"))
    each = runs.withColumn("slot", F.explode(F.sequence("first", F.least(F.col("first") + _SLOT_RUN, F.col("slots")) - 1)))
    number = shuffled(F.pmod("slot", "blocks"), F.col("blocks"), F.col("source"))
    return each.select(F.pmod(F.xxhash64("source", "slot"), F.col("shards")).alias("shard"), "source",
                       F.floor(F.col("slot") / F.col("blocks")).alias("repeat"), number.alias("block"))


def taken_spans(packed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which words the mix takes: source, document ``start``, ``shard``, ``repeat``, ``first`` and ``n`` words from there."""
    end = F.col("start") + F.col("size")
    parts = (packed.where(F.col("size") > 0).select("source", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block")))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    parts = parts.withColumn("first", first - F.col("start")).withColumn(
        "n", F.least(end, (F.col("block") + 1) * block_words) - first)
    s = slots.select(F.col("source").alias("_s"), F.col("block").alias("_b"), "shard", "repeat")
    return (parts.join(s, (F.col("block") == F.col("_b")) & F.col("source").eqNullSafe(F.col("_s")))
            .select("source", "start", "shard", "repeat", "first", "n"))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_copy``, which tells rows of the same ``doc_id`` and ``_key`` apart."""
    return rows.withColumn("_copy", F.row_number().over(Window.partitionBy("doc_id", "_key").orderBy(F.lit(0))))


def document_uses(packed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each use of a document in the mix: source, document ``start``, ``repeat``, ``shard``, ``spans`` (first, n) and ``taken`` words.

    The words taken at one repeat stay together, in the shard that the first of them was drawn for.
    """
    return taken_spans(packed, slots, block_words).groupBy("source", "start", "repeat").agg(
        F.min(F.struct("first", "shard"))["shard"].alias("shard"), F.array_sort(F.collect_list(F.struct("first", "n"))).alias("spans"),
        F.sum("n").alias("taken"))


def mix_documents(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents: for each use of a document, a row whose text has just the words taken.

    Fully taken documents keep their text as it is. Columns are those of ``documents``. Each
    partition is one shard in a pseudorandom order, so a writer makes a file of each.
    """
    names = documents.columns
    packed = materialize(_numbered(pack(documents.select("doc_id", "source", "text")).select(
        "doc_id", "source", "size", "start", F.xxhash64("text", "source").alias("_key"))).where(F.col("size") > 0))
    targets = materialize(source_targets(packed))
    shards = count_slots(targets, block_words).agg(F.max("shards")).first()[0] or 1
    uses = document_uses(packed, fill_slots(targets, block_words), block_words).withColumnsRenamed({"source": "_s", "start": "_b"})
    uses = (packed.join(uses, (F.col("start") == F.col("_b")) & F.col("source").eqNullSafe(F.col("_s")))
            .groupBy(F.col("doc_id").alias("_d"), F.col("_key").alias("_k"), F.col("_copy").alias("_c"), F.col("size").alias("_size"))
            .agg(F.collect_list(F.struct("shard", "repeat", "spans", "taken")).alias("_uses"), F.min("taken").alias("_least")))
    rows = _numbered(documents.select("doc_id", F.xxhash64("text", "source").alias("_key"), "text", F.struct(
        *[F.col(f"`{c}`") for c in names if c != "text"]).alias("_row")))
    used = rows.join(uses, F.col("doc_id").eqNullSafe(F.col("_d")) & (F.col("_key") == F.col("_k")) & (F.col("_copy") == F.col("_c")))
    space = separator_pattern(WHITE_SPACE)
    pieces = F.regexp_extract_all("text", F.lit(f"{space.replace('[', '[^', 1)}+{space}*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("_use.spans", lambda x: F.slice(
        F.col("_pieces"), (x["first"] + 1).cast("int"), x["n"].cast("int")))), "")
    # a text is split into words once, before its uses become rows
    used = used.withColumn("_pieces", F.when(F.col("_least") < F.col("_size"), pieces)).withColumn("_use", F.explode("_uses"))
    text = F.when(F.col("_use.taken") < F.col("_size"), cut).otherwise(F.col("text"))
    mixed = used.select(F.col("_use.shard").cast("int").alias("_shard"), F.xxhash64("_key", "doc_id", "_copy", "_use.repeat").alias("_at"),
                        text.alias("_text"), "_row")
    return (mixed.repartitionById(shards, "_shard").sortWithinPartitions("_at")
            .select(*[(F.col("_text") if c == "text" else F.col("_row").getField(c)).alias(c) for c in names]))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its size, its source's size and target, and how many words the mix takes from it."""
    packed = materialize(pack(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text"))
                         .select("doc_id", "source", "size", "start"))
    targets = materialize(source_targets(packed))
    taken = (taken_spans(packed, fill_slots(targets)).groupBy("source", "start").agg(F.sum("n").alias("taken"))
             .withColumnRenamed("source", "_s").withColumnRenamed("start", "_b"))
    of_source = targets.withColumnRenamed("source", "_t")
    same = lambda other: F.col("source").eqNullSafe(F.col(other))
    return (packed.join(taken, same("_s") & (F.col("start") == F.col("_b")) & (F.col("size") > 0), "left")
            .join(of_source, same("_t"))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
