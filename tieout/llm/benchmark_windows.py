"""Benchmark decontamination: find test passages in training texts and remove them.

A test item is cut into windows of ``window`` consecutive words (a shorter item is one
window). Any place where such a window stands in a document covers at least one of the
document's blocks of half a window, so documents are first scanned block by block
against a hash set of the test items' word runs. Only documents with a block in that set
are then compared window by window. All of it is column expressions.

Null and empty texts have no words and are clean. Repeated rows each get their result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.nativewords import NOT_LETTERS, lower_ascii, separator_pattern, text_key, words
from tieout.session import bounded_broadcast, materialize

WINDOW = 10
#: Test windows and found documents up to these counts are broadcast; more are joined by shuffle.
BROADCAST_WINDOWS = 1_000_000
BROADCAST_HITS = 100_000


def _run_hash(hashes: Column, at: Column, length: int) -> Column:
    """One hash for ``length`` words from position ``at`` on."""
    return F.xxhash64(*[F.get(hashes, at + F.lit(k)) for k in range(length)])


def _runs(hashes: Column, length: int, step: int = 1) -> Column:
    """Position and hash of every run of ``length`` words that begins at a multiple of ``step``."""
    last = F.size(hashes) - length
    at = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.struct(i.alias("at"), _run_hash(hashes, i, length).alias("run")))


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text, NOT_LETTERS), lambda w: F.xxhash64(w))


def find_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each text that holds test windows: its key, ``hit_words`` (positions) and ``item_ids``."""
    items = materialize(benchmark.select("item_id", _word_hashes(lower_ascii(F.col("text"))).alias("h"),
                                         _word_hashes(F.upper("text")).alias("folded")).where(F.size("h") > 0))
    lengths = sorted(r[0] for r in items.select(F.least(F.size("h"), F.lit(window))).distinct().collect())
    if not lengths:
        return documents.select(*text_key(F.col("text")), F.array().cast("array<int>").alias("hit_words"),
                                F.array(F.lit(None).cast(benchmark.schema["item_id"].dataType)).alias("item_ids")).limit(0)
    # Upper case folds more characters than A-Z do, so the first scan may only find too much.
    block = (lengths[0] + 1) // 2
    test_runs = items.select(F.explode(_runs(F.col("folded"), block)).alias("r")).select("r.run").distinct()
    scanned = (documents.select(*text_key(F.col("text")), _word_hashes(F.upper("text")).alias("h"))
               .select("text_key", "text_check", F.explode(_runs(F.col("h"), block, block)).alias("r")))
    suspects = materialize(scanned.select("text_key", "text_check", F.col("r.run").alias("run"))
                           .join(bounded_broadcast(test_runs, BROADCAST_WINDOWS), "run", "left_semi")
                           .select("text_key", "text_check").distinct())

    windows, found = None, None
    texts = (documents.select(*text_key(F.col("text")), "text")
             .join(bounded_broadcast(suspects, BROADCAST_HITS), ["text_key", "text_check"], "left_semi")
             .select("text_key", "text_check", _word_hashes(lower_ascii(F.col("text"))).alias("h")))
    for length in lengths:
        own = items if length == window else items.where(F.size("h") == length)
        part = own.where(F.size("h") >= length).select("item_id", F.explode(_runs(F.col("h"), length)).alias("r"))
        part = part.select("item_id", F.lit(length).alias("length"), "r.run")
        windows = part if windows is None else windows.unionAll(part)
        part = texts.select("text_key", "text_check", F.lit(length).alias("length"), F.explode(_runs(F.col("h"), length)).alias("r"))
        found = part if found is None else found.unionAll(part)
    windows = windows.groupBy("length", "run").agg(F.collect_set("item_id").alias("ids"))
    return (found.select("text_key", "text_check", "length", "r.at", "r.run")
            .join(bounded_broadcast(windows, BROADCAST_WINDOWS), ["length", "run"])
            .groupBy("text_key", "text_check")
            .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("length") - 1)))).alias("hit_words"),
                 F.array_distinct(F.flatten(F.collect_set("ids"))).alias("item_ids")))


def with_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with ``hit_words`` and ``item_ids``, both null for a clean text."""
    hits = bounded_broadcast(materialize(find_hits(documents, benchmark, window)), BROADCAST_HITS)
    k, c = text_key(F.col("text"))
    keyed = documents.select(F.struct(*[F.col(f"`{x}`") for x in documents.columns]).alias("_row"), k, c)
    joined = keyed.join(hits, ["text_key", "text_check"], "left")
    return joined.select("_row.*", F.col("hit_words").alias("_hit_words"), F.col("item_ids").alias("_item_ids"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Only the documents that hold no test window."""
    return with_hits(documents, benchmark, window).where(F.col("_hit_words").isNull()).select(*documents.columns)


def cut_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, without the words that stand in a test window (and what follows each up to the next word)."""
    gap = separator_pattern(NOT_LETTERS)
    word = gap.replace("[", "[^", 1)
    pieces = F.regexp_extract_all("text", F.lit(f"{word}+{gap}*"), F.lit(0))
    kept = F.filter(F.transform(pieces, lambda p, i: F.when(~F.array_contains("_hit_words", i), p)), lambda p: p.isNotNull())
    text = F.when(F.col("_hit_words").isNull(), F.col("text")).otherwise(
        F.concat(F.regexp_extract("text", f"^{gap}*", 0), F.array_join(kept, "")))
    return with_hits(documents, benchmark, window).withColumn("text", text).select(*documents.columns)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, those that stand in test passages, and which test items it holds."""
    found = with_hits(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"),
                      spark.read.parquet(f"{tables}/benchmark.parquet"))
    ids = F.array_sort(F.transform(F.coalesce("_item_ids", F.array()), lambda i: i.cast("string")))
    n_hit = F.size(F.coalesce("_hit_words", F.array())).cast("long")
    return found.select(
        "doc_id", F.size(words(F.col("text"), NOT_LETTERS)).cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
