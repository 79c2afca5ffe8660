"""Published tables: Parquet partitioned by ``business_date``, replaced one date at a time.

Publishing a set of dates leaves every other date untouched and leaves each
requested date holding exactly the new rows, also when there are none. New rows go
in with dynamic partition overwrite (Spark swaps in only the partitions it writes); a
requested date that has rows from before and none now is overwritten with an empty one. Each step
replaces whole partitions, so repeating a run after a stop converges to the same
tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION = "business_date"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish_dates(df: DataFrame, root: str, name: str, dates: Iterable[date],
                  present_dates: DataFrame | None = None, together: bool = False) -> None:
    """Make table ``name`` under ``root`` hold exactly ``df``'s rows for each of ``dates``.

    The dates that have rows are read before writing: from ``present_dates`` (a
    one-column DataFrame, for inputs costly to compute twice) or else from ``df``,
    which should then be cheap to read twice (materialised). ``together`` says that each
    date's rows are in a few tasks already.
    """
    wanted = sorted(set(dates))
    rows = df.filter(F.col(PARTITION).isin(wanted))
    source = present_dates if present_dates is not None else rows.select(PARTITION)
    present = {r[0] for r in source.distinct().collect()} & set(wanted)
    path = table_path(root, name)
    published = read_published(df.sparkSession, root, name, df.schema).filter(F.col(PARTITION).isin(wanted))
    outdated = {r[0] for r in published.select(PARTITION).distinct().collect()} - present
    # Brought together by date first, so a date gets a few files of a good size, not one from every task.
    rows = rows if together else rows.hint("rebalance", F.col(PARTITION))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))
    data_schema = StructType([f for f in df.schema.fields if f.name != PARTITION])
    empty = df.sparkSession.createDataFrame([], data_schema)
    for d in sorted(outdated):
        empty.write.mode("overwrite").parquet(f"{path}/{PARTITION}={d.isoformat()}")


def read_published(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Read a published table with its known schema; a table not yet written reads as empty."""
    try:
        df = spark.read.schema(schema).parquet(table_path(root, name))
        return df.select(*[F.col(f"`{c}`") for c in schema.fieldNames()])
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def export_csv_per_date(df: DataFrame, path: str, order: str = "program") -> None:
    """Write one headed CSV file per business date, rows sorted by ``order``.

    Each date goes to one task (the drawdown has a handful of rows per date), which is
    what makes it a single file per date folder.
    """
    (df.repartition(PARTITION).sortWithinPartitions(PARTITION, order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .partitionBy(PARTITION).csv(path))
