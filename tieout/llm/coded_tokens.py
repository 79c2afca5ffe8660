"""Token-ID output: texts as Huffman-coded token ids, in a given order.

A first pass counts the ids of all texts. From the counts comes a canonical prefix code
with a limited code length, so a reader needs only each id's code length and decodes by
one table look-up per id. Every document is a block of its own that starts on a byte, with
the bit offset of every ``CHECKPOINT_IDS``-th id noted beside it: a reader can start at
any of them, and decodes all stretches of a batch side by side.

Layout under the output folder: ``codebook`` (id, length) and ``blocks`` (shard, ``first``:
ids of the same shard before this block, doc_id, n_tokens, bits, offsets), both Parquet. A
shard is a range of the order in which the rows are written, so readers of the files need
not bring them into order again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField
from tokenizers import Tokenizer

from tieout.llm import wordbytes as wb
from tieout.session import bounded_broadcast, scratch_path

MOST_BITS = 20
CHECKPOINT_IDS = 1024
#: Shards hold about so many documents.
SHARD_DOCUMENTS = 20_000
#: One row for each shard is broadcast up to this number, beyond it joined by shuffle.
MOST_SHARDS = 1_000_000
END_ID = 2
#: Rows coded or decoded side by side.
ROWS = 500
_SPACE = np.arange(256) <= 0x20
#: First bytes of characters that may be white space beyond ASCII.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``most_bits`` for symbols with these counts; 0 for unused ones.

    Package-merge: at every level the cheapest packages of two are merged with the symbols
    themselves; how many symbols are among the items needed gives each one's length.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    level, is_symbol = weights, []
    for _ in range(most_bits):
        is_symbol.append(np.ones(len(level), bool) if not is_symbol else flags)
        packages = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        level, flags = merged[by_weight], by_weight < len(weights)
    needed = 2 * len(order) - 2
    for flags in reversed(is_symbol):
        symbols = int(flags[:needed].sum())
        lengths[order[:symbols]] += 1
        needed = 2 * (needed - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of each symbol, and the decoding table: for every ``MOST_BITS`` bits, symbol * 32 + length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.left_shift(1, MOST_BITS - lengths[order])
    starts = np.cumsum(spans) - spans
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = starts >> (MOST_BITS - lengths[order])
    table = np.zeros(1 << MOST_BITS, dtype=np.int64)
    table[:int(spans.sum())] = np.repeat(order * 32 + lengths[order], spans)
    return codes, table


class Pieces:
    """Token ids of the distinct pieces of text that this process has met.

    Natural text repeats most of its words, so few pieces ever reach the tokenizer. New
    pieces form a store of their own; a store is merged with the one before it once it has
    grown to half its size, so there are few stores and each piece is seldom copied. Beyond
    ``MOST`` pieces or ``MOST_IDS`` ids all start over: text without spaces has few pieces, but
    long ones.
    """

    MOST = 2_000_000
    MOST_IDS = 16_000_000
    #: Pieces given to the tokenizer at once. What it returns takes far more room than the ids.
    ENCODED = 5_000

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.id_type = np.dtype(_packing(self.tokenizer.get_vocab_size()))
        self.clear()

    def clear(self) -> None:
        self.stores: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # sorted hashes, start and size of their ids
        self.ids, self.n_ids = np.zeros(1 << 16, self.id_type), 0

    def _add(self, hashes: np.ndarray, texts: Iterator[str]) -> None:
        first, sizes = self.n_ids, []
        while some := list(islice(texts, self.ENCODED)):
            lists = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, lists), np.uint32, len(lists)))
            end = self.n_ids + int(sizes[-1].sum())
            if end > len(self.ids):
                longer = np.zeros(2 * end, self.id_type)
                longer[:self.n_ids] = self.ids[:self.n_ids]
                self.ids = longer
            self.ids[self.n_ids:end], self.n_ids = np.fromiter(chain.from_iterable(lists), self.id_type, end - self.n_ids), end
        size = np.concatenate(sizes)
        self.stores.append((hashes, (first + np.cumsum(size, dtype=np.int64) - size).astype(np.uint32), size))
        while len(self.stores) > 1 and len(self.stores[-2][0]) < 2 * len(self.stores[-1][0]):
            last, before = self.stores.pop(), self.stores.pop()
            order = np.argsort(np.concatenate([before[0], last[0]]), kind="stable")
            self.stores.append(tuple(np.concatenate(pair)[order] for pair in zip(before, last, strict=True)))

    def look_up(self, hashes: np.ndarray, text: Callable[[int], str]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each piece's ids begin and how many they are; ``text(i)`` is piece ``i``, ``hashes`` are sorted."""
        if sum(len(known) for known, _, _ in self.stores) > self.MOST or self.n_ids > self.MOST_IDS:
            self.clear()
        begin, size, rest = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        for new in (False, True):
            if new and len(rest):
                self._add(hashes[rest], map(text, rest.tolist()))
            for known, starts, sizes in self.stores:
                at = np.minimum(np.searchsorted(known, hashes[rest]), len(known) - 1)
                found = known[at] == hashes[rest]
                begin[rest[found]], size[rest[found]] = starts[at[found]], sizes[at[found]]
                rest = rest[~found]
        return begin, size


@lru_cache(maxsize=1)
def _pieces(spec: str) -> Pieces:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    return Pieces(spec)


def token_ids(texts: pa.Array, known: Pieces, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, each closed by ``end_id``, and each text's bounds.

    A single space between two other characters always begins a new token, so texts can be
    cut there, looked up piece by piece, and put together again.
    """
    whole = wb.split(texts, np.ones(256, bool))
    data = whole.data
    cut = np.zeros(len(data), bool)
    if len(data) > 4:
        plain = ~_SPACE[data]
        wide_before = np.zeros(len(data), bool)
        wide_before[2:] = _WIDE_SPACE[data[:-2]]
        wide_before[3:] |= _WIDE_SPACE[data[:-3]]
        cut[3:-1] = (data[3:-1] == 0x20) & plain[2:-2] & ~((data[2:-2] >= 0x80) & wide_before[3:-1]) & plain[4:] & ~_WIDE_SPACE[data[4:]]
    cut[whole.start] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data))
    pieces = wb.Words(data, whole.offsets, start, end, np.searchsorted(start, whole.offsets))
    hashes, first, which = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
    raw = data.tobytes()
    begin, size = known.look_up(hashes, lambda i: raw[start[first[i]]:end[first[i]]].decode())
    each = size[which]
    piece_end = np.concatenate([[0], np.cumsum(each)])
    bounds = piece_end[pieces.bounds] + np.arange(len(texts) + 1)  # every text has one more id at its end
    ids = np.full(int(bounds[-1]), end_id, dtype=np.int32)
    inner = np.ones(len(ids), bool)
    inner[bounds[1:] - 1] = False
    ids[inner] = known.ids[np.repeat(begin[which] - piece_end[:-1], each) + np.arange(piece_end[-1])]
    return ids, bounds


def encode(ids: np.ndarray, bounds: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """Coded bits of each text, and the bit offsets of its checkpoints."""
    bits = lengths[ids]
    ends = np.concatenate([[0], np.cumsum(bits)])
    size = ends[bounds[1:]] - ends[bounds[:-1]]
    byte_start = np.concatenate([[0], np.cumsum((size + 7) // 8)])
    at = ends[:-1] + np.repeat(8 * byte_start[:-1] - ends[bounds[:-1]], np.diff(bounds))
    value = codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)
    out = np.zeros(int(byte_start[-1]) // 4 + 2, dtype=np.uint32)
    word = at >> 5
    groups = np.flatnonzero(np.diff(word, prepend=-1))
    if len(groups):
        out[word[groups]] |= np.bitwise_or.reduceat((value >> np.uint64(32)).astype(np.uint32), groups)
        out[word[groups] + 1] |= np.bitwise_or.reduceat(value.astype(np.uint32), groups)
    raw = out.byteswap().tobytes()
    return ([raw[a:b] for a, b in zip(byte_start[:-1].tolist(), byte_start[1:].tolist(), strict=True)],
            [at[a:b:CHECKPOINT_IDS] - 8 * s for a, b, s in zip(bounds[:-1].tolist(), bounds[1:].tolist(), byte_start.tolist(), strict=False)])


def decode(blocks: list[bytes], offsets: list[np.ndarray], n_tokens: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Ids of all blocks one after the other. Every checkpoint starts a stretch; all stretches advance together."""
    raw = np.frombuffer(b"".join(blocks) + bytes(4), dtype=np.uint8).astype(np.uint32)
    ahead = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    byte_start = np.cumsum([0, *map(len, blocks)])[:-1]
    each = np.array([len(o) for o in offsets])
    bit = np.concatenate([np.zeros(0, np.int64), *offsets]).astype(np.int64) + 8 * np.repeat(byte_start, each)
    rank = np.arange(len(bit)) - np.repeat(np.cumsum(each) - each, each)
    left = np.minimum(CHECKPOINT_IDS, np.repeat(n_tokens, each) - rank * CHECKPOINT_IDS)
    place = np.cumsum(left) - left
    order = np.argsort(-left, kind="stable")
    bit, left, place = bit[order], left[order], place[order]
    out = np.zeros(int(left.sum()), dtype=np.uint32)
    active = np.searchsorted(-left, -np.arange(int(left.max(initial=0))), side="left")
    for step, k in enumerate(active.tolist()):
        b = bit[:k]
        entry = table[(ahead[b >> 3] >> (32 - MOST_BITS - (b & 7)).astype(np.uint32)) & ((1 << MOST_BITS) - 1)]
        out[place[:k] + step] = entry >> 5
        b += entry & 31
    return out


def tokenize(documents: DataFrame, spec: str, end_id: int = END_ID) -> DataFrame:
    """``documents`` with n_tokens and ``ids`` (packed little-endian, 16 bits each where the vocabulary allows, else 32) for the text."""
    def run(batch: pa.RecordBatch) -> list:
        known = _pieces(spec)
        ids, bounds = token_ids(batch.column("text"), known, end_id)
        packed = ids.astype(_packing(known.tokenizer.get_vocab_size()))
        return [np.diff(bounds), pa.array([packed[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())]

    return wb.derive_columns(documents, [c for c in documents.columns if c != "text"], "text",
                             [StructField("n_tokens", LongType()), StructField("ids", BinaryType())], run)


def _packing(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _unpack(column: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """The ids of all rows one after the other."""
    raw = b"".join(column.to_pylist())
    return np.frombuffer(raw, dtype="<u4" if len(raw) == 4 * sizes.sum() else "<u2").astype(np.int64)


def count_ids(tokenized: DataFrame) -> np.ndarray:
    """How often each id occurs in all texts, by id; only used ids, at most a vocabulary, reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS):
                part = batch.slice(a, ROWS)
                more = np.bincount(_unpack(part.column("ids"), part.column("n_tokens").to_numpy()), minlength=len(counts))
                more[:len(counts)] += counts
                counts = more
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["id", "n"])

    rows = tokenized.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                 order: Mapping[str, Column] | None = None) -> None:
    """Write ``documents`` (doc_id, text) as coded token ids under ``path``.

    Rows are written in ascending ``order``, by default that of their ids, nulls first. Rows
    that agree in its first column are never parted by the end of a shard. Null and empty
    texts hold only the end id. Repeated ids are kept as blocks of their own.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    order = order or {"_order": F.col("doc_id")}
    plain = scratch_path(spark, "ids")
    (tokenize(documents.select("doc_id", "text", *[c.alias(name) for name, c in order.items()]), spec, end_id)
     .write.option("compression", "zstd").parquet(plain))
    tokenized = spark.read.parquet(plain)
    lengths = code_lengths(count_ids(tokenized))
    used = np.flatnonzero(lengths)
    (spark.createDataFrame(pa.table({"id": pa.array(used), "length": pa.array(lengths[used])}))
     .coalesce(1).write.parquet(f"{path}/codebook"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, _ = canonical_codes(lengths)
        written = 0
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS):
                part = batch.slice(a, ROWS)
                sizes = part.column("n_tokens").to_numpy()
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                blocks, offsets = encode(_unpack(part.column("ids"), sizes), bounds, lengths, codes)
                yield pa.RecordBatch.from_arrays(
                    [part.column("shard"), pa.array(written + bounds[:-1]), part.column("doc_id"), part.column("n_tokens"),
                     pa.array(blocks, pa.binary()), pa.array(offsets, pa.list_(pa.int64()))],
                    ["shard", "first", "doc_id", "n_tokens", "bits", "offsets"])
                written += int(bounds[-1])

    names = list(order)
    sorted_rows = (tokenized.repartitionByRange(tokenized.count() // SHARD_DOCUMENTS + 1, names[0])
                   .sortWithinPartitions(*names, "n_tokens", "ids").withColumn("shard", F.spark_partition_id().cast("long")))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sorted_rows.mapInArrow(run, f"shard long, first long, doc_id {id_type}, n_tokens long, bits binary, offsets array<long>").write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode what ``write_tokens`` wrote: doc_id, ``start`` (ids of all rows before it), n_tokens, ids_crc32 and ids.

    ``with_ids=False`` leaves out the ids themselves. The checksum covers them as
    little-endian unsigned 32-bit integers. Every block is decoded where it is read.
    """
    book = spark.read.parquet(f"{path}/codebook").toArrow()
    lengths = np.zeros(max(book["id"].to_pylist(), default=0) + 1, np.int64)
    lengths[book["id"].to_numpy()] = book["length"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = canonical_codes(lengths)
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS):
                part = batch.slice(a, ROWS)
                sizes = part.column("n_tokens").to_numpy()
                ids = decode(part.column("bits").to_pylist(), [np.asarray(x.values) for x in part.column("offsets")], sizes, table)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n:e].astype("<u4").tobytes()) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                columns = [part.column("doc_id"), part.column("start"), part.column("n_tokens"), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (blocks.join(bounded_broadcast(totals.select("shard", before.alias("_before")), MOST_SHARDS), "shard")
              .select("doc_id", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "bits", "offsets"))
    id_type = blocks.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def coded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as coded token ids and report each one from the files read back."""
    path = scratch_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path, with_ids=False)
