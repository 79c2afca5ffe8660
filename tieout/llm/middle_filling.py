"""Rearranges texts for fill-in-the-middle training, and puts them back.

A text is cut into prefix, middle and suffix between units (a word with the white space
before it). The middle moves to the end and markers say which part is which, in the order
prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``); other texts stay
``plain``. Cuts and forms are drawn from a hash of the id, so reruns agree.

Texts are moved as one array of bytes: each part adds the change of its displacement to a
difference array, whose running sum says how far every byte goes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from tieout.llm import wordbytes as wb

PREFIX, SUFFIX, MIDDLE = (np.frombuffer(m, np.uint8) for m in (b"<P>", b"<S>", b"<M>"))
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = range(3)
FORMS = np.array(["plain", "psm", "spm"])
#: Bytes displaced at a time, so memory stays near the size of the longest text.
WINDOW = 1 << 20


def draws(ids: list, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each id; a missing id draws as an empty one."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(b"".join(digests), dtype=">u4").reshape(-1, 4).astype(np.int64)


def markers(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where markers stand within one text."""
    at = np.flatnonzero(data[:-2] == PREFIX[0]) if len(data) > 2 else np.zeros(0, np.int64)
    at = at[np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]]) & (data[at + 2] == PREFIX[2])]
    return at[np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + 2, side="right")]


def displacements(starts: np.ndarray, moves: np.ndarray, total: int):
    """Windows of bytes with each byte's displacement; part ``i`` begins at ``starts[i]`` and moves by ``moves[i]``.

    Changes add up where empty parts share a start, so the last one holds.
    """
    changes = np.diff(moves, prepend=0)
    moved = 0
    for a in range(0, total, WINDOW):
        b = min(a + WINDOW, total)
        first, last = np.searchsorted(starts, [a, b])
        difference = np.zeros(b - a, np.int64)
        np.add.at(difference, starts[first:last] - a, changes[first:last])
        difference[0] += moved
        shift = np.cumsum(difference)
        moved = shift[-1]
        yield slice(a, b), np.arange(a, b) + shift


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def rearrange(texts: pa.Array, ids: list, seed: int, moved_share: int, suffix_first_share: int) -> list:
    """Units, form, code points of prefix and middle (null if plain) and output of each text."""
    words = wb.split(texts, wb.SPACED)
    data, begin, end = words.data, words.offsets[:-1], words.offsets[1:]
    n_words = np.diff(words.bounds)
    word_end = np.append(words.end, 0)
    last = np.where(n_words > 0, word_end[words.bounds[1:] - 1], begin)
    units = n_words + (last < end)
    draw = draws(ids, seed)
    marked = np.zeros(len(begin), bool)
    marked[np.searchsorted(words.offsets, markers(data, words.offsets), side="right") - 1] = True
    form = np.where(draw[:, 3] % 100 < suffix_first_share, SUFFIX_FIRST, PREFIX_FIRST)
    form[(begin == end) | marked | (draw[:, 2] % 100 >= moved_share)] = PLAIN

    def cut(after: np.ndarray) -> np.ndarray:
        at = word_end[np.minimum(words.bounds[:-1] + after - 1, len(word_end) - 1)]
        return np.where(after == 0, begin, np.where(after > n_words, end, at))

    cuts = np.sort(draw[:, :2] % (units + 1)[:, None], axis=1)
    a, b = cut(cuts[:, 0]), cut(cuts[:, 1])
    moved = form > PLAIN
    out = np.concatenate([[0], np.cumsum(end - begin + 9 * moved)])
    to, prefix, suffix = out[:-1], a - begin, end - b
    second = to + 3 + np.where(form == PREFIX_FIRST, prefix, suffix)
    third = to + 6 + prefix + suffix
    prefix_to = np.where(form == PREFIX_FIRST, to + 3, second + 3)
    suffix_to = np.where(form == PREFIX_FIRST, second + 3, to + 3)
    starts = np.stack([begin, a, b], axis=1)
    moves = np.where(moved[:, None], np.stack([prefix_to, third + 3, suffix_to], axis=1) - starts, (to - begin)[:, None])
    result = np.empty(int(out[-1]), np.uint8)
    for window, places in displacements(starts.ravel(), moves.ravel(), len(data)):
        result[places] = data[window]
    for marker, places in ((PREFIX, prefix_to - 3), (SUFFIX, suffix_to - 3), (MIDDLE, third)):
        result[places[moved][:, None] + np.arange(3)] = marker
    leads = (data & 0xC0) != 0x80  # first bytes of characters
    sizes = [pa.array([int(np.count_nonzero(leads[x:y])) if m else None for x, y, m in zip(p, q, moved, strict=True)], pa.int64())
             for p, q in ((begin, a), (a, b))]
    return [units, FORMS[form], *sizes, strings(result, out)]


def put_back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that ``rearrange`` was given, found from its outputs and forms alone."""
    whole = wb.split(outputs, np.ones(256, bool))
    data, begin, end = whole.data, whole.offsets[:-1], whole.offsets[1:]
    form = np.asarray(forms.to_pylist(), dtype=object)
    moved = form != FORMS[PLAIN]
    at = markers(data, whole.offsets)
    at = at[moved[np.searchsorted(whole.offsets, at, side="right") - 1]].reshape(-1, 3)  # each moved text holds its three only
    text = np.concatenate([[0], np.cumsum(end - begin - 9 * moved)])
    starts = np.repeat(text[:-1, None], 3, axis=1)
    origin = np.repeat(begin[:, None], 3, axis=1)
    prefix_first = (form[moved] == FORMS[PREFIX_FIRST])
    one, two = at[:, 1] - at[:, 0] - 3, at[:, 2] - at[:, 1] - 3
    prefix, middle = np.where(prefix_first, one, two), end[moved] - at[:, 2] - 3
    starts[moved] += np.stack([np.zeros_like(prefix), prefix, prefix + middle], axis=1)
    origin[moved] = np.stack([np.where(prefix_first, at[:, 0], at[:, 1]), at[:, 2], np.where(prefix_first, at[:, 1], at[:, 0])], axis=1) + 3
    result = np.empty(int(text[-1]), np.uint8)
    for window, places in displacements(starts.ravel(), (origin - starts).ravel(), len(result)):
        result[window] = data[places]
    return strings(result, text)


def fill_in_middle(documents: DataFrame, seed: int = 42, moved_share: int = 50, suffix_first_share: int = 80) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    Of 100 texts about ``moved_share`` are rearranged, and of 100 of those about
    ``suffix_first_share`` begin with their suffix. Null texts count as empty. Empty texts
    and those that hold a marker stay plain. Other columns are left out.
    """
    fields = [StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
              StructField("middle_chars", LongType()), StructField("output", StringType())]

    def run(batch: pa.RecordBatch) -> list:
        return rearrange(batch.column("text"), batch.column("doc_id").to_pylist(), seed, moved_share, suffix_first_share)

    return wb.derive_columns(documents.select("doc_id", "text"), ["doc_id"], "text", fields, run)


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` (with ``form`` and ``output``) and the original ``text`` of each row."""
    return wb.derive_columns(rearranged, rearranged.columns, "output", [StructField("text", StringType())],
                             lambda batch: [put_back(batch.column("output"), batch.column("form"))])


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Form, sizes and digests of every document's rearranged text and of the text put back."""
    done = restore_texts(fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet")))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("text", 256).alias("restored_sha256"))
