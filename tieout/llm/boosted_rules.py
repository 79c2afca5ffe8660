"""Quality rules: fixed limits on document statistics, then gradient-boosted trees.

The trees are fitted on a bounded sample of labelled texts and flattened into arrays of
nodes, so a batch of documents is scored by a few gathers per level. More repetition or
more symbols can never raise a score: those features carry a monotonic constraint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from tieout.llm import wordbytes as wb
from tieout.llm.document_stats import FEATURES, features, statistics
from tieout.llm.labelled import labelled_texts

#: Direction in which a feature may move the score (1 up, -1 down); others are free.
MONOTONE = {"symbols_per_word": -1, "repeated_line_share": -1, "repeated_word_share": -1}
#: At most so many labelled texts of each class are used to fit the trees.
TRAINING_TEXTS_PER_CLASS = 4000
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class Trees:
    """Boosted trees of one depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # a value up to it goes left
    value: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, smoothing: float = 5.0) -> Trees:
    """Fit with logistic loss on binned features. Without both classes, every score is the share of class 1."""
    share = (y.sum() + 1) / (len(y) + 2)
    inner, leaves = 2 ** depth - 1, 2 ** depth
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)),
                float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return out
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)])
    raw = np.full(len(y), out.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, weight = y - p, np.maximum(p * (1 - p), 1e-6)
        node, low, high = np.zeros(len(y), np.int64), {0: -np.inf}, {0: np.inf}
        for i in range(inner):
            here = np.flatnonzero(node == i)
            best = (1e-6, 0, np.inf, 0.0)
            g_all, h_all = slope[here].sum(), weight[here].sum()
            for f in range(len(edges)) if len(here) else ():
                g = np.bincount(binned[f, here], slope[here], bins)[:len(edges[f])].cumsum()
                h = np.bincount(binned[f, here], weight[here], bins)[:len(edges[f])].cumsum()
                left = np.clip(g / (h + smoothing), low[i], high[i])
                right = np.clip((g_all - g) / (h_all - h + smoothing), low[i], high[i])
                gain = g ** 2 / (h + smoothing) + (g_all - g) ** 2 / (h_all - h + smoothing) - g_all ** 2 / (h_all + smoothing)
                gain[(right - left) * monotone[f] < 0] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], f, edges[f][k], (left[k] + right[k]) / 2)
            _, f, cut, middle = best
            out.feature[t, i], out.threshold[t, i] = f, cut
            a, b = 2 * i + 1, 2 * i + 2
            low[a] = low[b] = low[i]
            high[a] = high[b] = high[i]
            if np.isfinite(cut) and monotone[f]:  # both sides stay on their side of the middle
                (high if monotone[f] > 0 else low)[a] = middle
                (low if monotone[f] > 0 else high)[b] = middle
            node[here] = np.where(x[here, f] > cut, b, a)
        for leaf in range(leaves):
            here = node == leaf + inner
            step = slope[here].sum() / (weight[here].sum() + smoothing)
            out.value[t, leaf] = rate * np.clip(step, low[leaf + inner], high[leaf + inner])
        raw += out.value[t, node - inner]
    return out


def fit_quality_trees(documents: DataFrame, labels: DataFrame) -> Trees:
    """Trees that tell ``labels.quality`` from document statistics."""
    rows, y = labelled_texts(documents, labels, "quality", TRAINING_TEXTS_PER_CLASS)
    parts = [features(statistics(rows["text"].combine_chunks()[a:b])) for a, b in wb.runs(rows["text"].combine_chunks())]
    x = np.concatenate([np.zeros((0, len(FEATURES))), *parts])
    return fit_trees(x, y, np.array([MONOTONE.get(f, 0) for f in FEATURES]))


def apply_rules(documents: DataFrame, trees: Trees, keep: tuple[str, ...] = ("doc_id",), least_words: int = 50,
                most_repeated_percent: int = 50, least_score: float = 0.5) -> DataFrame:
    """``keep`` columns with the statistics, the fixed rules' verdict, the trees' score and ``kept``.

    A text fails the fixed rules with fewer than ``least_words`` words or too large a share
    of words in repeated three-word runs. One output row per input row, repeated rows
    included; a null or empty text has no words and fails.
    """
    def compute(batch):
        stats = statistics(batch.column("text"))
        failed = (stats["n_words"] < least_words) | (
            100 * stats["n_repeat_words"] > most_repeated_percent * stats["n_words"])
        score = trees.score(features(stats))
        return [*(stats[c] for c in _BASE_COUNTS), failed, ~failed & (score >= least_score), score]

    fields = [StructField(c, LongType()) for c in _BASE_COUNTS]
    fields += [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("score", DoubleType())]
    return wb.derive_columns(documents, keep, "text", fields, compute)


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's rule statistics and whether it is kept for training."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    trees = fit_quality_trees(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return apply_rules(documents, trees)
