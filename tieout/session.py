"""Session-level helpers: reliable materialisation and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Fixed-size configuration tables (BIN lists, alias rules) are broadcast only when
# they really are this small; a bigger table falls back to a shuffled join.
SMALL_TABLE_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    return root or None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage so that several outputs reuse one computation.

    With ``spark.checkpoint.dir`` set, the rows are written once as a Parquet table in
    a fresh folder under it and read back, so a lost executor resumes from that table
    rather than recomputing the plan that produced it. (A reliable RDD checkpoint would
    compute the plan twice, once to count and once to write.) Without the setting the
    rows are persisted (memory, then disk) and Spark recomputes lost partitions from
    lineage.
    """
    spark = df.sparkSession
    if checkpoint_root(spark):
        path = scratch_path(spark, "stage")
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for this run only."""
    root = checkpoint_root(spark)
    if not root:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return f"{root.rstrip('/')}/tieout-{name}-{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    A table over the bound is returned unmarked, so Spark plans a shuffled join
    (and adaptive execution may still broadcast it if its measured size is small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def collect_bounded(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> list:
    """Collect a configuration table, refusing one larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"configuration table has more than {max_rows} rows")
    return rows


def materialize_sides(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialise two DataFrames with one job, so shared upstream work runs once.

    Both are packed into one tagged union of structs, checkpointed together (see
    :func:`materialize`), and unpacked again.
    """
    lt = left.select(F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("_r")).schema["_r"].dataType
    rt = right.select(F.struct(*[F.col(f"`{c}`") for c in right.columns]).alias("_r")).schema["_r"].dataType
    both = (left.select(F.lit(True).alias("_left"),
                        F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("_a"),
                        F.lit(None).cast(rt).alias("_b"))
            .unionByName(right.select(F.lit(False).alias("_left"), F.lit(None).cast(lt).alias("_a"),
                                      F.struct(*[F.col(f"`{c}`") for c in right.columns]).alias("_b"))))
    both = materialize(both)
    return (both.filter(F.col("_left")).select("_a.*"),
            both.filter(~F.col("_left")).select("_b.*"))
