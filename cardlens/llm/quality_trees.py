"""Document quality from gradient-boosted trees over statistics of the text.

``fit_quality`` learns from labelled documents; ``score_quality`` adds a score between 0 and 1 to
every document. The statistics (shares of character classes, word and line repetition, lengths)
cover whole texts and are computed for a block of texts at once. Trees are grown on histograms of
binned statistics and stored as flat arrays, so that all trees are walked for all documents of a
block with a few array operations.

A null or empty text has zero for every statistic and gets the score that the trees give to that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.columns import append_columns
from cardlens.llm.text_arrays import IS_SPACE, mix, word_hashes, words, prefix_sums, span_hashes, BYTE_VALUES

#: At most this many labelled documents are used to learn, those with the smallest hash of their id.
TRAINING_ROWS = 20_000

CLASSES = ("space", "newline", "lower", "upper", "digit", "symbol", "stop", "mark", "other", "letter", "rest")
STATISTICS = (*(f"share_{c}" for c in CLASSES[:-1]), "log_words", "word_length", "stutter", "distinct_words",
              "log_lines", "line_words", "distinct_lines", "capital_words")

_CLASS = np.full(256, CLASSES.index("other"), np.uint8)
for _name, _members in {
    "space": b" \t\x0b\x0c\r", "newline": b"\n", "lower": bytes(range(97, 123)), "upper": bytes(range(65, 91)),
    "digit": b"0123456789", "symbol": b"#*$%&|<>", "stop": b".,;:", "mark": b"!?",
    "letter": bytes(range(0xC0, 0x100)), "rest": bytes(range(0x80, 0xC0)),
}.items():
    _CLASS[list(_members)] = CLASSES.index(_name)


def _distinct(owner: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Number of different keys per owner."""
    packed = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (keys >> np.uint64(24)))
    first = np.ones(len(packed), bool)
    first[1:] = packed[1:] != packed[:-1]
    return np.bincount((packed[first] >> np.uint64(40)).astype(np.int64), minlength=size)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text."""
    size, k = len(offsets) - 1, len(CLASSES)
    owner = np.repeat(np.arange(size), np.diff(offsets))
    counts = np.bincount(owner * k + _CLASS[data], minlength=size * k).reshape(size, k).astype(float)
    chars = np.maximum(counts[:, :-1].sum(1), 1)
    hashes, starts, ends, first = word_hashes(data, offsets)
    n_words = np.diff(first)
    of_word = np.repeat(np.arange(size), n_words)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    capital = (data[starts] >= 65) & (data[starts] <= 90)
    some = np.maximum(n_words, 1)

    breaks = data == 10
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = breaks
    begins[offsets] = True
    begin = np.flatnonzero(begins[:-1])
    end = np.append(begin[1:], len(data)) if len(begin) else begin
    filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[filled], end[filled]
    end = end - ((end > begin) & breaks[end - 1])
    of_line = np.searchsorted(offsets, begin, side="right") - 1
    n_lines = np.bincount(of_line, minlength=size)
    lines = span_hashes(prefix_sums(BYTE_VALUES[data]), begin, end)
    return np.column_stack([
        counts[:, :-1] / chars[:, None], np.log1p(n_words), (chars - counts[:, 0] - counts[:, 1]) / some,
        np.bincount(of_word, same, size) / some, _distinct(of_word, hashes, size) / some,
        np.log1p(n_lines), n_words / np.maximum(n_lines, 1),
        _distinct(of_line, lines, size) / np.maximum(n_lines, 1), np.bincount(of_word, capital, size) / some,
    ]).astype(np.float32)


@dataclass
class QualityTrees:
    """Complete binary trees in flat arrays: row t holds the inner nodes, then the leaves, of tree t."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        trees, inner = self.feature.shape
        total = np.full(len(x), self.base)
        every = np.arange(trees)[None, :]
        for at in range(0, len(x), 2048):
            part = x[at:at + 2048]
            node = np.zeros((len(part), trees), np.int64)
            rows = np.arange(len(part))[:, None]
            for _ in range(int(np.log2(inner + 1))):
                right = part[rows, self.feature[every, node]] > self.threshold[every, node]
                node = 2 * node + 1 + right
            total[at:at + 2048] += self.leaf[every, node - inner].sum(1)
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
         bins: int = 64, penalty: float = 2.0, least: float = 5.0) -> QualityTrees:
    """Boost trees on the logistic loss; splits are searched on histograms of ``bins`` quantiles."""
    n, k = x.shape
    inner = (1 << depth) - 1
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(k)]
    binned = np.column_stack([np.searchsorted(edges[j], x[:, j], side="left") for j in range(k)])
    cuts = np.full((k, bins), np.inf, np.float32)
    for j, edge in enumerate(edges):
        cuts[j, :len(edge)] = edge
    # A bin b holds values up to edge b, so that "value > cut" repeats the binned decision exactly.
    binned = np.column_stack([np.searchsorted(cuts[j], x[:, j], side="left") for j in range(k)])
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    model = QualityTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32),
                         np.zeros((trees, inner + 1)))
    score = np.full(n, base)
    columns = np.arange(k) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            width = 1 << level
            local = node - (width - 1)
            cell = (local[:, None] * (k * bins) + columns + binned).ravel()
            g = np.bincount(cell, np.repeat(gradient, k), width * k * bins).reshape(width, k, bins).cumsum(2)
            h = np.bincount(cell, np.repeat(curvature, k), width * k * bins).reshape(width, k, bins).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty)
                    - all_g ** 2 / (all_h + penalty))
            gain[(h < least * 0.05) | (all_h - h < least * 0.05) | ~np.isfinite(cuts)[None]] = 0
            flat = gain.reshape(width, -1)
            best = flat.argmax(1)
            split = flat[np.arange(width), best] > 1e-6
            own = np.arange(width) + width - 1
            model.feature[t, own] = np.where(split, best // bins, 0)
            model.threshold[t, own] = np.where(split, cuts[best // bins, best % bins], np.inf)
            right = x[np.arange(n), model.feature[t, node]] > model.threshold[t, node]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, curvature, inner + 1)
        model.leaf[t] = rate * g / (h + penalty)
        score += model.leaf[t][leaf]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, doc_id: str = "doc_id",
                text: str = "text", label: str = "quality") -> QualityTrees:
    """Learn from the labelled documents, at most ``rows`` of them.

    Labels without an id or a value are left out; of several labels for an id the majority counts,
    and of several texts the first in order.
    Only the chosen documents' statistics reach the driver. Without any labelled document the model
    gives 0.5 to every text.
    """
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(doc_id).alias("__id")).agg((F.avg(label) >= 0.5).cast("double").alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(rows))
    sample = (docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("text")).join(F.broadcast(chosen), "__id")
              .groupBy("__id", "__label").agg(F.min("text").alias("text")))

    def rows_of(data: np.ndarray, offsets: np.ndarray) -> dict:
        return {"x": list(statistics(data, offsets))}

    found = append_columns(sample, "x array<float>", rows_of, keep=["__id", "__label"]).toPandas()
    if found.empty:
        shape = (1, 1)
        return QualityTrees(0.0, np.zeros(shape, np.int64), np.zeros(shape, np.float32), np.zeros((1, 2)))
    found = found.sort_values("__id", kind="stable")
    return grow(np.stack(found["x"]).astype(np.float32), found["__label"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityTrees, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (double, 0 to 1; higher is better) to every document."""
    def compute(data: np.ndarray, offsets: np.ndarray) -> dict:
        return {"score": model.predict(statistics(data, offsets))}

    return append_columns(docs, "score double", compute, text, keep)
