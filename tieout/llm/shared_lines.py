"""Removes lines that many documents share, such as menus, notices and footers.

The lines of all documents are exploded and hashed by their key: the line without white
space at its ends and with A-Z in lower case. A key of some length that enough documents
hold counts as shared. Its lines go everywhere but in the document with the largest id,
and the others are put together again by position.

Only hashes, ids and positions of long lines are shuffled to find shared ones, and they are
counted per document first, so a line that stands in most documents is no hot key. To mark
the lines, every shared key is copied ``SPREAD`` times and meets its lines in as many tasks.
Each text moves once, to meet the positions that it loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.nativewords import WHITE_SPACE, lower_ascii

LEAST_DOCUMENTS = 5
LEAST_CHARACTERS = 40
SPREAD = 16


def _rows(documents: DataFrame) -> DataFrame:
    """Ids and lines of each row, with a hash that tells rows with one id apart."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.xxhash64(text).alias("_text"), F.split(text, "\n").alias("_lines"))


def shared_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                 least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``doc_id``, ``_text`` and ``_dropped``: positions of the lines that a row loses; rows that lose none are left out."""
    lines = _rows(documents).where(F.col("doc_id").isNotNull()).select("doc_id", "_text", F.posexplode("_lines").alias("_at", "_line"))
    key = F.btrim("_line", F.lit(WHITE_SPACE))
    lines = lines.where(F.length(key) >= least_characters).select(
        "doc_id", "_text", "_at", F.xxhash64(lower_ascii(key)).alias("_a"), F.xxhash64(F.lit(1), lower_ascii(key)).alias("_b"))
    shared = (lines.groupBy("_a", "_b").agg(F.countDistinct("doc_id").alias("_n"), F.max("doc_id").alias("_keeper"))
              .where(F.col("_n") >= least_documents).withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    spread = lines.withColumn("_share", F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(SPREAD)).cast("int"))
    return (spread.join(shared, ["_a", "_b", "_share"]).where(F.col("doc_id") != F.col("_keeper"))
            .groupBy("doc_id", "_text").agg(F.collect_set("_at").alias("_dropped")))


def drop_shared_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``doc_id``, ``n_lines`` (before), ``n_dropped`` and the remaining ``text`` of every row.

    A null or empty text is one empty line. Rows that repeat an id count as one document and
    each lose their own shared lines; rows without an id are not counted and lose nothing.
    Other columns are left out, so they cannot clash.
    """
    drops = shared_lines(documents, least_documents, least_characters)
    rows = _rows(documents).join(drops, ["doc_id", "_text"], "left")
    n = F.size("_lines")
    left = F.array_except(F.sequence(F.lit(0), n - 1), "_dropped")
    kept = F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(F.transform(left, lambda at: F.get("_lines", at)))
    return rows.select("doc_id", n.cast("long").alias("n_lines"),
                       F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long").alias("n_dropped"),
                       F.array_join(kept, "\n").alias("text"))


def without_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and a digest of the remaining text of every document."""
    kept = drop_shared_lines(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
