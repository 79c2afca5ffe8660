"""Toxicity classifier: a bidirectional gated recurrent network over overlapping windows.

Each word enters through learnt vectors of the whole word and of its first characters,
and through how often labelled toxic texts hold them. Attention pools the states of a
window; a document is as toxic as its most toxic window, so a few abusive sentences in a
long text count. The network is small and trained in numpy on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tieout.llm import wordbytes as wb
from tieout.llm.labelled import fold, labelled_texts

WINDOW, STRIDE = 64, 48
BUCKETS = 1 << 16
#: Character inputs: a word's first bytes, for each of these lengths.
PREFIXES = (4, 6, 7, 9)
UNITS = 1 + len(PREFIXES)
EMBED, HIDDEN = 4, 6
INPUT = EMBED + UNITS
#: At most so many labelled texts of each class are used to fit the model.
TRAINING_TEXTS_PER_CLASS = 2500
#: Labels in this fold (of so many) are never learnt from, so they can measure the model.
FOLDS, HELD_OUT_FOLD = 4, 2
#: Documents from this score on count as toxic.
LEAST_SCORE = 0.3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Input buckets of every word (whole word, then its beginnings), and each text's bounds."""
    words = wb.split(texts, wb.LETTERS, lower=True)
    return np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in words.hashes(PREFIXES)], axis=1), words.bounds


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of overlapping windows that cover every word."""
    sizes = np.diff(bounds)
    each = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), each)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE
    return text, bounds[text] + first, np.minimum(WINDOW, sizes[text] - first)


@dataclass
class ToxicityModel:
    evidence: np.ndarray  # bucket x unit kind: how far toxic texts hold it more often
    without_own: np.ndarray  # label x bucket x unit kind: the same, as seen from a labelled text that holds it
    embedding: np.ndarray
    gates: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # input, state and bias of each direction
    attend: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    prior: float = 0.0
    trained: bool = True
    _kept: dict = field(default_factory=dict, repr=False)

    def inputs(self, units: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """Vectors of words from their buckets; for texts that the evidence comes from, ``own`` holds their labels."""
        known = np.stack([self.evidence[units[..., k], k] if own is None else self.without_own[own, units[..., k], k]
                          for k in range(UNITS)], axis=-1)
        return np.concatenate([self.embedding[units].sum(axis=-2), known], axis=-1)

    def direction(self, x: np.ndarray, real: np.ndarray, d: int, keep: bool = False) -> np.ndarray:
        """States of one direction; ``x`` is step x window x (3 gates), after the input weights."""
        _, u, _ = self.gates[d]
        steps, n, _ = x.shape
        h, states, saved = np.zeros((n, HIDDEN), x.dtype), np.empty((steps, n, HIDDEN), x.dtype), []
        for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
            zr = _sigmoid(x[t, :, :2 * HIDDEN] + h @ u[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            c = np.tanh(x[t, :, 2 * HIDDEN:] + (r * h) @ u[:, 2 * HIDDEN:])
            new = np.where(real[t][:, None], h + z * (c - h), h)
            if keep:
                saved.append((t, h, z, r, c))
            h = states[t] = new
        if keep:
            self._kept[d] = saved
        return states

    def forward(self, vectors: np.ndarray, real: np.ndarray, keep: bool = False) -> np.ndarray:
        """Log-odds of windows; ``vectors`` is step x window x (3 gates of both directions)."""
        half = 3 * HIDDEN
        h = np.concatenate([self.direction(vectors[..., d * half:(d + 1) * half], real, d, keep) for d in (0, 1)], axis=-1)
        weight = np.exp(np.clip(h @ self.attend, -20, 20)) * real
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, h)
        if keep:
            self._kept["pool"] = (h, weight, pooled)
        return pooled @ self.out + self.bias[0]

    def score_windows(self, units: np.ndarray, bounds: np.ndarray, block: int = 4096) -> tuple[np.ndarray, ...]:
        """Text, first word, length and log-odds of every window."""
        text, first, length = windows(bounds)
        w = np.concatenate([g[0] for g in self.gates], axis=1)
        b = np.concatenate([g[2] for g in self.gates])
        gates = np.concatenate([self.inputs(units) @ w + b, np.zeros((1, len(b)), np.float32)]).astype(np.float32)
        raw, steps = np.empty(len(text)), np.arange(WINDOW)[:, None]
        order = np.argsort(length, kind="stable")
        for some in (order[i:i + block] for i in range(0, len(text), block)):
            at = steps[:length[some].max()]
            real = at < length[some]
            raw[some] = self.forward(gates[np.where(real, first[some] + at, len(units))], real)
        return text, first, length, raw

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text; texts without words get a low fixed score."""
        units, bounds = word_units(texts)
        best = np.full(len(texts), -6.0)
        if self.trained:
            text, _, _, raw = self.score_windows(units, bounds)
            found = np.full(len(texts), -np.inf)
            np.maximum.at(found, text, raw)
            best = np.where(np.isfinite(found), found, best)
        return _sigmoid(best + self.prior)


def _new_model(units: np.ndarray, bounds: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Random weights, and for each bucket how surprising its share of toxic texts is.

    A text must not learn from its own label: where it is trained on, it does not count.
    """
    evidence, without_own = np.zeros((BUCKETS, UNITS), np.float32), np.zeros((2, BUCKETS, UNITS), np.float32)
    owner, share = np.repeat(np.arange(len(y)), np.diff(bounds)), (y.sum() + 1) / (len(y) + 2)

    def surprise(toxic: np.ndarray, every: np.ndarray) -> np.ndarray:
        return np.clip((toxic - share * every) / np.sqrt(share * (1 - share) * every + 2), -2, 6) / 3

    for k in range(UNITS):
        seen = np.unique(owner * BUCKETS + units[:, k])
        every = np.bincount(seen % BUCKETS, minlength=BUCKETS)
        toxic = np.bincount(seen % BUCKETS, y[seen // BUCKETS], BUCKETS)
        evidence[:, k] = surprise(toxic, every)
        for label in (0, 1):
            without_own[label, :, k] = surprise(np.maximum(toxic - label, 0), np.maximum(every - 1, 0))
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    return ToxicityModel(evidence, without_own, draw(BUCKETS, EMBED) * 0.03,
                         [(draw(INPUT, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), np.zeros(3 * HIDDEN, np.float32)) for _ in (0, 1)],
                         draw(2 * HIDDEN), draw(2 * HIDDEN), np.zeros(1, np.float32))


def _step(model: ToxicityModel, units: np.ndarray, real: np.ndarray, y: np.ndarray, moments: dict, rate: float) -> None:
    """One gradient step (Adam) on windows given as step x window x unit."""
    x = model.inputs(units, y.astype(np.int64))
    vectors = np.concatenate([x @ w + b for w, _, b in model.gates], axis=-1)
    raw = model.forward(vectors, real, keep=True)
    error = ((_sigmoid(raw) - y) / len(y)).astype(np.float32)
    h, weight, pooled = model._kept["pool"]
    grads = {"bias": error.sum(keepdims=True), "out": pooled.T @ error}
    d_pooled = error[:, None] * model.out
    d_score = weight * (np.einsum("tnh,nh->tn", h, d_pooled) - (pooled * d_pooled).sum(axis=1))
    grads["attend"] = np.einsum("tn,tnh->h", d_score, h)
    d_h = weight[..., None] * d_pooled + d_score[..., None] * model.attend
    d_x = np.zeros_like(x)
    for d, (w, u, _) in enumerate(model.gates):
        carried, d_gates, d_u = np.zeros((len(y), HIDDEN), np.float32), np.zeros((*x.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(u)
        for t, before, z, r, c in reversed(model._kept[d]):
            g = d_h[t, :, d * HIDDEN:(d + 1) * HIDDEN] + carried
            live = real[t][:, None]
            d_c = g * z * (1 - c ** 2) * live
            d_rh = d_c @ u[:, 2 * HIDDEN:].T
            d_zr = np.concatenate([g * (c - before) * z * (1 - z), d_rh * before * r * (1 - r)], axis=1) * live
            d_gates[t] = np.concatenate([d_zr, d_c], axis=1)
            d_u += np.concatenate([before.T @ d_zr, (r * before).T @ d_c], axis=1)
            carried = np.where(live, g * (1 - z) + d_rh * r + d_zr @ u[:, :2 * HIDDEN].T, g)
        flat = d_gates.reshape(-1, 3 * HIDDEN)
        grads |= {f"w{d}": x.reshape(-1, INPUT).T @ flat, f"u{d}": d_u, f"b{d}": flat.sum(axis=0)}
        d_x += d_gates @ w.T
    params = {"bias": model.bias, "out": model.out, "attend": model.attend}
    for d, (w, u, b) in enumerate(model.gates):
        params |= {f"w{d}": w, f"u{d}": u, f"b{d}": b}
    moments["n"] = n = moments.get("n", 0) + 1
    for k, p in params.items():
        m, v = moments.setdefault(k, (np.zeros_like(p), np.zeros_like(p)))
        m += 0.1 * (grads[k] - m)
        v += 0.01 * (grads[k] ** 2 - v)
        p -= rate * (m / (1 - 0.9 ** n)) / (np.sqrt(v / (1 - 0.99 ** n)) + 1e-6)
    used, slot = np.unique(units[real], return_inverse=True)
    spread = np.repeat(d_x[real][:, :EMBED], UNITS, axis=0)
    model.embedding[used] -= 5 * rate * np.stack([np.bincount(slot.ravel(), c) for c in spread.T], axis=1).astype(np.float32)


def fit_toxicity(texts: pa.Array, y: np.ndarray, toxic_share: float, least_steps: int = 500, batch: int = 128,
                 rate: float = 0.01, per_text: int = 3) -> ToxicityModel:
    """Fit on the most telling windows of each text, chosen anew in every pass.

    ``toxic_share`` is the share of class 1 among all labels; it sets the scale of the
    scores when the sample holds more of one class. Without both classes, every score is
    near that share.
    """
    parts = [word_units(texts[a:b]) for a, b in wb.runs(texts)]
    units = np.concatenate([np.zeros((0, UNITS), np.int32), *(u for u, _ in parts)])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(b) for _, b in parts)]))]).astype(np.int64)
    rng = np.random.default_rng(5)
    model = _new_model(units, bounds, y, rng)
    odds = lambda p: float(np.log(p / (1 - p)))
    if len(np.unique(y)) < 2:
        model.trained, model.prior = False, 6 + odds(min(max(toxic_share, 0.01), 0.99))
        return model
    moments: dict = {}
    text, first, length = windows(bounds)
    sums = np.concatenate([[0], np.cumsum(model.evidence[units, np.arange(UNITS)].clip(0).max(axis=1) ** 2)])
    telling = sums[first + length] - sums[first]
    steps = np.arange(WINDOW)[:, None]
    a_pass = min(len(text), int(np.where(y == 1, 1, per_text).sum())) / batch
    passes = max(6, int(np.ceil(least_steps / max(a_pass, 1))))
    for done in range(passes):
        order = np.lexsort((-telling, text))
        rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        chosen = order[rank < np.where(y[text[order]] == 1, 1, per_text)]
        rng.shuffle(chosen)
        for some in (chosen[i:i + batch] for i in range(0, len(chosen), batch)):
            real = steps < length[some]
            _step(model, units[np.where(real, first[some] + steps, 0)], real, y[text[some]].astype(np.float32), moments,
                  rate * (1 - done / passes))
        telling = np.concatenate([model.score_windows(u, b)[3] for u, b in parts])  # part by part, to bound memory
    model._kept = {}
    model.prior = odds(np.clip(toxic_share, 0.001, 0.999)) - odds(y.mean())
    return model


def score_documents(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``score`` for every row, from all windows of its whole text.

    Null and empty texts, and those without words, get a low fixed score.
    """
    return wb.derive_columns(documents, keep, "text", [StructField("score", DoubleType())],
                             lambda batch: [model.score(batch.column("text"))])


def drop_toxic(documents: DataFrame, model: ToxicityModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """``documents`` without the rows that score at least ``least_score``."""
    names = documents.columns
    inner = [c if c == "text" else f"_{i}" for i, c in enumerate(names)]  # no name can clash with the score
    kept = score_documents(documents.toDF(*inner), model, tuple(inner)).where(F.col("score") < least_score)
    return kept.drop("score").toDF(*names)


def fit_from_tables(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learnt from ``labels.toxic``, without the fold kept for measuring it."""
    rows, y = labelled_texts(documents, labels, "toxic", TRAINING_TEXTS_PER_CLASS, (FOLDS, HELD_OUT_FOLD))
    share = labels.where(fold("doc_id", FOLDS) != HELD_OUT_FOLD).agg(F.avg("toxic")).first()[0]
    return fit_toxicity(rows["text"].combine_chunks(), y, share or 0.0)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's chance of being toxic, with the fold that measures the model marked."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_from_tables(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_documents(documents, model).select(
        "doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
