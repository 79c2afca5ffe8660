"""Quality classifier: a factorisation machine over words, text structure and metadata.

A document's features are its hashed words (weighted by their share of the text), its
binned statistics and its binned recorded length. Every pair of features interacts
through low-rank factors; the sum-of-squares identity scores all pairs in time linear in
the number of features: sum over pairs = (square of the sum - sum of squares) / 2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tieout.llm import wordbytes as wb
from tieout.llm.document_stats import FEATURES, features, statistics
from tieout.llm.labelled import fold, labelled_texts

WORD_BUCKETS = 1 << 15
BINS = 12
RANK = 8
#: At most so many labelled texts of each class are used to fit the model.
TRAINING_TEXTS_PER_CLASS = 3000
#: Labels in this fold (of so many) are never learnt from, so they can measure the model.
FOLDS, HELD_OUT_FOLD = 3, 1


@dataclass
class Rows:
    """Sparse rows: row ``i`` has entries ``bounds[i]:bounds[i + 1]``, each feature once."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray

    def total(self, entries: np.ndarray) -> np.ndarray:
        """Sum of each row's entries; every row has some."""
        return np.add.reduceat(entries, self.bounds[:-1], axis=0)


@dataclass
class FactorMachine:
    edges: list[np.ndarray]  # bin edges of each statistic
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def rows(self, texts: pa.Array, recorded_length: pa.Array) -> Rows:
        """Features of each text. Words come first, then one bin per statistic and one for the length."""
        n = len(texts)
        words = wb.split(texts, wb.SPACED, lower=True)
        keys = words.owner() * WORD_BUCKETS + (words.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
        keys, counts = np.unique(keys, return_counts=True)
        share = counts / np.maximum(np.diff(words.bounds), 1)[keys // WORD_BUCKETS]
        x = features(statistics(texts))
        binned = [np.searchsorted(e, column) for e, column in zip(self.edges, x.T, strict=True)]
        length = np.asarray(recorded_length.cast(pa.float64()).fill_null(-1))
        binned.append(np.where(length < 0, 0, np.clip(np.log2(np.maximum(length, 1)) / 2 + 1, 1, BINS - 1)).astype(np.int64))
        structure = np.stack(binned, axis=1) + WORD_BUCKETS + BINS * np.arange(len(binned))
        owner = np.concatenate([keys // WORD_BUCKETS, np.repeat(np.arange(n), structure.shape[1])])
        order = np.argsort(owner, kind="stable")
        return Rows(np.concatenate([keys % WORD_BUCKETS, structure.ravel()])[order],
                    np.concatenate([share, np.full(structure.size, 0.3)])[order],
                    np.searchsorted(owner[order], np.arange(n + 1)))

    def raw(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row, and its sum of factors."""
        terms = self.factor[rows.index] * rows.value[:, None]
        sums = rows.total(terms)
        pairs = (sums ** 2 - rows.total(terms ** 2)).sum(axis=1) / 2
        return self.bias + rows.total(self.weight[rows.index] * rows.value) + pairs, sums

    def score(self, texts: pa.Array, recorded_length: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text."""
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.raw(self.rows(texts, recorded_length))[0], -30, 30)))


def fit_factor_machine(texts: pa.Array, recorded_length: pa.Array, y: np.ndarray, least_steps: int = 600,
                       batch: int = 64, rate: float = 0.1, decay: float = 1e-4) -> FactorMachine:
    """Fit by adaptive gradient steps. Without both classes, every score is near the share of class 1."""
    size = WORD_BUCKETS + BINS * (len(FEATURES) + 1)
    rng = np.random.default_rng(11)
    parts = list(wb.runs(texts))
    x = np.concatenate([np.zeros((0, len(FEATURES))), *(features(statistics(texts[a:b])) for a, b in parts)])
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = FactorMachine(edges, float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.05, (size, RANK)))
    if len(np.unique(y)) < 2:
        model.factor[:] = 0
        return model
    rows = [model.rows(texts[a:b], recorded_length[a:b]) for a, b in parts]
    index, value = np.concatenate([r.index for r in rows]), np.concatenate([r.value for r in rows])
    lengths = np.concatenate([np.diff(r.bounds) for r in rows])
    first = np.cumsum(lengths) - lengths
    seen_w, seen_v = np.full(size, 1e-2), np.full((size, RANK), 1e-2)
    for _ in range(max(8, -(-least_steps * batch // len(y)))):
        order = rng.permutation(len(y))
        for some in (order[i:i + batch] for i in range(0, len(y), batch)):
            entries = np.concatenate([np.arange(first[i], first[i] + lengths[i]) for i in some])
            part = Rows(index[entries], value[entries], np.concatenate([[0], np.cumsum(lengths[some])]))
            raw, sums = model.raw(part)
            error = np.repeat((1 / (1 + np.exp(-raw)) - y[some]) / len(some), lengths[some]) * part.value
            used, slot = np.unique(part.index, return_inverse=True)
            inner = np.repeat(sums, lengths[some], axis=0) - model.factor[part.index] * part.value[:, None]
            g_w = np.bincount(slot, error) + decay * model.weight[used]
            g_v = np.stack([np.bincount(slot, error * column) for column in inner.T], axis=1) + decay * model.factor[used]
            seen_w[used] += g_w ** 2
            seen_v[used] += g_v ** 2
            model.weight[used] -= rate * g_w / np.sqrt(seen_w[used])
            model.factor[used] -= rate * g_v / np.sqrt(seen_v[used])
            model.bias -= rate * float((1 / (1 + np.exp(-raw)) - y[some]).mean())
    return model


def score_documents(documents: DataFrame, model: FactorMachine, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``score`` for every row, from its whole text and recorded length.

    Null and empty texts are scored as texts without words; a null length has a bin of its own.
    """
    with_length = documents.withColumn("_length", F.col("n_chars").cast("double"))
    scored = wb.derive_columns(with_length, (*keep, "_length"), "text", [StructField("score", DoubleType())],
                               lambda batch: [model.score(batch.column("text"), batch.column("_length"))])
    return scored.drop("_length")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's chance of being good text, with the fold that measures the model marked."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    rows, y = labelled_texts(documents, spark.read.parquet(f"{tables}/labels.parquet"), "quality",
                             TRAINING_TEXTS_PER_CLASS, (FOLDS, HELD_OUT_FOLD), ("n_chars",))
    model = fit_factor_machine(rows["text"].combine_chunks(), rows["n_chars"].combine_chunks(), y)
    return score_documents(documents, model).select(
        "doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
