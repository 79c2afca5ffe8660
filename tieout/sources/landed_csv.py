"""Landed feed files: finding a day's CSV files and reading them into the feed table layout.

Files are found by the date in their names, in any folder below a root. Columns are bound
by header name in every file, never by position, so senders that order their columns
differently are read correctly in one job. Every value stays the text that was sent, with
its spaces, commas, quotes and line breaks (the BIN is read as a number); only an empty
text becomes null, like the columns that a file lacks.

No file is read by one task. Lines are numbered per file from
``monotonically_increasing_id`` (consecutive within a file block) and a table with one row
per block, which tells how many lines earlier blocks hold. A quoted value may hold line
breaks, so a line is not always a record: one with an odd number of quotes opens or closes
such a value. The table of blocks also tells how many of these lines come before each
block, so each block knows on its own whether it begins inside a value. Only the lines of
records that span several are brought together; all others are records as they stand.

The header must be a single line. ``line_no`` is the line a record begins on (the header is
line 1). A file that ends inside a quoted value is refused.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.dates import ledger_file_date, network_file_date
from tieout.session import bounded_broadcast, collect_bounded, materialize
from tieout.sources.tables import LEDGER_COLUMNS, MAX_FILES_BROADCAST, NETWORK_COLUMNS

# One row per file block (or per file); broadcast below this many.
MAX_BLOCKS_BROADCAST = 1_000_000

# What the files of each feed are called (in any case), and where their names carry the date.
FEED_FILES = {"network": (r"(?i)^nsf_settle_.*\.csv$", network_file_date),
              "ledger": (r"(?i)^ledger_detail_.*\.csv$", ledger_file_date)}


class FeedFileError(RuntimeError):
    """Feed files that are missing, ambiguous or broken."""


def find_feed_files(spark: SparkSession, root: str, dates: Sequence[date] | None = None) -> dict[str, list[str]]:
    """Paths of both feeds' files under ``root`` (nested folders included) for ``dates``, by default for every date.

    Raises :class:`FeedFileError` for a requested date without a file of either feed, and
    for a file name that two folders hold.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select("path", F.regexp_extract("path", r"[^/]*$", 0).alias("file_name")))
    feed, day = F.lit(None).cast("string"), F.lit(None).cast("date")
    for name, (pattern, date_of) in FEED_FILES.items():
        mine = F.col("file_name").rlike(pattern)
        feed, day = F.when(mine, F.lit(name)).otherwise(feed), F.when(mine, date_of("file_name")).otherwise(day)
    files = files.withColumns({"feed": feed, "business_date": day}).filter("business_date is not null")
    if dates is not None:
        files = files.filter(F.col("business_date").isin(list(dates)))
    found = collect_bounded(files.orderBy("file_name", "path"), MAX_FILES_BROADCAST)
    for one, other in zip(found, found[1:], strict=False):
        if one.file_name == other.file_name:
            raise FeedFileError(f"the same file name in two folders: {one.path} and {other.path}")
    present = {(f.business_date, f.feed) for f in found}
    missing = [f"{day.isoformat()} {name}" for day in sorted(set(dates or [])) for name in FEED_FILES if (day, name) not in present]
    if missing:
        raise FeedFileError("no feed file for: " + ", ".join(missing))
    return {name: [f.path for f in found if f.feed == name] for name in FEED_FILES}


def _turns(value: F.Column) -> F.Column:
    """Whether a line opens or closes a quoted value without the other."""
    return (F.length(value) - F.length(F.replace(value, F.lit('"')))) % 2 == 1


def _lines_and_blocks(spark: SparkSession, paths: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Every line with its file, number, and the number of ``_turns`` before its block; and the table of blocks."""
    raw = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths)).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_seq"))
    blocks = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"), F.count_if(_turns(F.col("value"))).alias("_odd"),
        F.min_by("value", "_seq").alias("_top"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(blocks.select("_path", "_block", "_first", "_top", "_odd", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name) for c, name in (("_n", "_offset"), ("_odd", "_turned"))]))
    lines = raw.join(bounded_broadcast(blocks.drop("_top", "_odd"), MAX_BLOCKS_BROADCAST), ["_path", "_block"])
    return lines.select("value", "_path", "_file", "_mtime", "_block", "_turned",
                        (F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1).cast("bigint").alias("line_no")), blocks


def _records(lines: DataFrame) -> DataFrame:
    """Whole records: lines as they stand, but for those between an opening and a closing quote, which are joined."""
    turns = lines.filter(_turns(F.col("value")))
    place = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("line_no")) + F.col("_turned")
    spans = materialize(turns.select("_path", "line_no", F.floor((place - 1) / 2).alias("_pair"))
                        .groupBy("_path", "_pair").agg(F.min("line_no").alias("_from"), F.max("line_no").alias("_to"),
                                                       F.count(F.lit(1)).alias("_n")))
    broken = [r[0] for r in spans.filter("_n = 1").select("_path").limit(5).collect()]
    if broken:
        raise FeedFileError("files that end inside a quoted value: " + ", ".join(broken))
    inside = bounded_broadcast(spans.select("_path", "_from", F.explode(F.sequence("_from", "_to")).alias("line_no")),
                               MAX_BLOCKS_BROADCAST)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "value"))), lambda x: x["value"]), "\n")
    joined = (lines.join(inside, ["_path", "line_no"]).groupBy("_path", "_file", "_mtime", F.col("_from").alias("line_no"))
              .agg(text.alias("value")))
    return lines.join(inside, ["_path", "line_no"], "left_anti").select(*joined.columns).unionByName(joined)


def read_landed_csv(spark: SparkSession, paths: str | Sequence[str], feed: str,
                    loaded_at: object | None = None) -> DataFrame:
    """Rows of landed ``network`` or ``ledger`` CSV files, in the feed table layout.

    ``loaded_at`` defaults to each file's modification time.
    """
    columns = NETWORK_COLUMNS if feed == "network" else LEDGER_COLUMNS
    lines, blocks = _lines_and_blocks(spark, paths)
    # Fields are bound by the header's names, so none beyond the widest header is needed.
    tops = blocks.filter("_block = 0")
    commas = F.length("_top") - F.length(F.replace("_top", F.lit(",")))
    width, turns = tops.agg(F.max(commas)).first()[0] or 0, blocks.agg(F.sum("_odd")).first()[0]
    ddl = ", ".join(f"f{i} string" for i in range(width + 1))

    def fields(text: str) -> F.Column:
        line = F.regexp_replace(text, "\r$", "")
        parsed = F.from_csv(line, ddl, {"mode": "PERMISSIVE", "escape": '"', "multiLine": "true"})
        return F.transform(F.array(*[parsed[f"f{i}"] for i in range(width + 1)]), lambda x: F.nullif(x, F.lit("")))

    headers = tops.select("_path", fields(F.regexp_replace("_top", "^\ufeff", "")).alias("_header"))
    records = _records(lines) if turns else lines
    rows = (records.filter((F.col("line_no") > 1) & ~F.col("value").isin("", "\r"))
            .withColumn("_values", fields("value"))
            .join(bounded_broadcast(headers, MAX_BLOCKS_BROADCAST), "_path"))

    def field(name: str) -> F.Column:
        pos = F.array_position("_header", name)
        return F.when(pos > 0, F.element_at("_values", pos.cast("int")))

    values = [(field(c).try_cast("bigint") if c == "bin" else field(c)).alias(c) for c in columns]
    when = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.col("_mtime").cast("timestamp")
    return rows.select(*values, F.col("_file").alias("file_name"), "line_no", when.alias("loaded_at"))
