"""Language identification from averaged embeddings of hashed subwords.

A text is represented by the average embedding of its byte n-grams, which include the spaces around
words. A linear softmax over that average gives the language. Embeddings and softmax are learned
together by stochastic gradient descent in numpy, on a bounded sample of labelled documents.
Because the classifier is linear in the average, both parts fold into one table of language weights
per n-gram bucket once training is over, and a text is scored by summing table rows.

Part of the sample is held back to calibrate: a temperature turns scores into honest probabilities,
and ``accept_from`` is the lowest score at which the accepted part reaches the target precision.
A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.columns import append_columns
from cardlens.llm.text_arrays import lower_ascii

#: At most this many labelled documents of each language are used to learn.
TRAINING_ROWS = 600
BUCKET_BITS = 15
ORDERS = (2, 4)
UNDETERMINED = "und"


def _folded(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and for the accented capitals of two-byte Latin characters."""
    low = lower_ascii(data)
    if len(low) > 1:
        accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        low[1:][accented] += np.uint8(32)
    return low


def ngrams(data: np.ndarray, offsets: np.ndarray):
    """For each order: the bucket of the n-gram at every byte, and where no n-gram of one text begins."""
    low = np.zeros(len(data) + max(ORDERS), np.uint32)
    low[:len(data)] = _folded(data)
    for order in ORDERS:
        key = np.full(len(data), order, np.uint32)
        for k in range(order):
            key = key * np.uint32(0x01000193) ^ low[k:k + len(data)]
        key = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        last = np.concatenate([offsets[1:] - k for k in range(1, order)])
        yield key, last[last >= 0]


@dataclass
class LanguageModel:
    """Language weights per bucket, their bias, and the calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = logits / self.temperature
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sums of the table rows of all n-grams of each text, over their number."""
        size = len(offsets) - 1
        out = np.zeros((size, len(self.languages)))
        count = np.zeros(size)
        lengths = np.diff(offsets)
        filled = lengths > 0
        begins = offsets[:-1][filled]
        for order, (bucket, none) in zip(ORDERS, ngrams(data, offsets), strict=True):
            count += np.maximum(lengths - order + 1, 0)
            for k in range(len(self.languages) if len(begins) else 0):
                value = self.weights[k][bucket]
                value[none] = 0
                out[filled, k] += np.add.reduceat(value, begins)
        return out / np.maximum(count, 1)[:, None] + self.bias


def train(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str],
          dimension: int = 16, epochs: int = 12, rate: float = 0.5, precision: float = 0.99) -> LanguageModel:
    """Gradient descent over (buckets, their shares of the text); every fifth sample calibrates."""
    rng = np.random.default_rng(7)
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimension))
    softmax = rng.normal(0, 0.1, (dimension, len(languages)))
    bias = np.zeros(len(languages))
    order = rng.permutation(len(samples))
    held, learned = (order[::5], order[np.arange(len(order)) % 5 > 0]) if len(order) >= 50 else (order, order)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learned):
            bucket, share = samples[i]
            average = share @ embedding[bucket]
            z = average @ softmax + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = softmax @ error
            softmax -= step * np.outer(average, error)
            bias -= 0.1 * step * error
            embedding[bucket] -= step * 40 * share[:, None] * back
    table = np.ascontiguousarray((embedding @ softmax).T)
    model = LanguageModel(languages, table, bias)
    logits = np.array([share @ table.T[bucket] + bias for bucket, share in (samples[i] for i in held)])
    truth = labels[held]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.2, 5, 33), key=loss)
    p = model.probabilities(logits)
    top = np.argsort(-p.max(1), kind="stable")
    right = np.cumsum(p.argmax(1)[top] == truth[top]) / np.arange(1, len(top) + 1)
    good = np.flatnonzero(right >= precision)
    model.accept_from = float(p.max(1)[top[good[-1]]]) if len(good) else 1.0
    return model


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS, doc_id: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> LanguageModel | None:
    """Learn from documents with a text and a language, at most ``rows`` of each language.

    The documents with the smallest hash of their id are chosen before any text is read. Their
    n-gram counts, not their texts, reach the driver. Rows with the same id and language give one
    text, the first in order. None if no document has a language.
    """
    first = Window.partitionBy("__lang").orderBy("__hash", "__id")
    chosen = (docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("__id"), F.col(lang).alias("__lang"), F.xxhash64(doc_id).alias("__hash"))
              .distinct().withColumn("__rank", F.row_number().over(first)).where(F.col("__rank") <= rows)
              .select("__id", "__lang"))
    sample = (docs.select(F.col(doc_id).alias("__id"), F.col(lang).alias("__lang"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), ["__id", "__lang"]).groupBy("__id", "__lang").agg(F.min("text").alias("text")))

    def counts(data: np.ndarray, offsets: np.ndarray) -> dict:
        out: dict = {"bucket": [], "n": []}
        found = [(bucket, np.isin(np.arange(len(bucket)), none)) for bucket, none in ngrams(data, offsets)]
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = np.concatenate([bucket[a:b][~none[a:b]] for bucket, none in found])
            bucket, n = np.unique(own, return_counts=True)
            out["bucket"].append(bucket.astype(np.int32))
            out["n"].append(n.astype(np.int32))
        return out

    found = append_columns(sample, "bucket array<int>, n array<int>", counts, keep=["__id", "__lang"]).toPandas()
    found = found[found["bucket"].map(len) > 0].sort_values(["__id", "__lang"], kind="stable")
    if found.empty:
        return None
    languages = sorted(found["__lang"].unique())
    samples = [(np.asarray(b), np.asarray(n) / np.sum(n)) for b, n in zip(found["bucket"], found["n"], strict=True)]
    return train(samples, found["__lang"].map(languages.index).to_numpy(), languages)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128), out=letters[1:])
    found = letters[offsets[1:]] > letters[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``accepted`` (calibrated) to every document."""
    def compute(data: np.ndarray, offsets: np.ndarray) -> dict:
        size = len(offsets) - 1
        if model is None:
            return {"lang_pred": [UNDETERMINED] * size, "score": np.zeros(size), "accepted": np.zeros(size, bool)}
        p = model.probabilities(model.logits(data, offsets))
        letters = _has_letter(data, offsets)
        best = np.array([*model.languages, UNDETERMINED], object)[np.where(letters, p.argmax(1), len(model.languages))]
        score = np.where(letters, p.max(1), 0.0)
        return {"lang_pred": best, "score": score, "accepted": letters & (score >= model.accept_from)}

    return append_columns(docs, "lang_pred string, score double, accepted boolean", compute, text, keep)
