"""Quality classifier: a small convolutional network over the bytes of a text, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.shared import shared
from ohlcflow.llm.texts import pieces

CHUNK, OVERLAP = 512, 64
STRIDE, WIDTH = 4, 8
FILTERS = 32
# a byte enters the network as its eight bits, -1 or 1
_BITS = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1).astype(np.float32)


def chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Cut whole texts into overlapping chunks of bytes: the chunks, and each text's first chunk.

    A text without bytes has one chunk of spaces; the last chunk of a text is filled with spaces.
    """
    hop, rows, first = CHUNK - OVERLAP, [], [0]
    for text in texts:
        own = np.frombuffer((text or "").encode(), np.uint8)
        n = max(1, -(-(len(own) - OVERLAP) // hop))
        padded = np.full(OVERLAP + n * hop, 32, np.uint8)
        padded[: len(own)] = own
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::hop])
        first.append(first[-1] + n)
    return np.concatenate(rows), np.array(first)


class ByteConvolution:
    """Learned byte filters, max-pooled over each chunk, averaged over chunks and combined into a probability."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        inputs = WIDTH * 8
        self.values = {
            "filters": (rng.standard_normal((inputs, FILTERS)) / np.sqrt(inputs)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "weights": (rng.standard_normal(FILTERS) * 0.1).astype(np.float32),
            "offset": np.zeros(1, np.float32),
        }

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        steps = _BITS[rows].reshape(len(rows), CHUNK // STRIDE, STRIDE * 8)
        half = STRIDE * 8
        out = steps[:, :-1] @ self.values["filters"][:half] + steps[:, 1:] @ self.values["filters"][half:]
        best = out.argmax(axis=1)
        top = np.take_along_axis(out, best[:, None], axis=1)[:, 0] + self.values["bias"]
        return steps, best, np.tanh(top)

    def _combine(self, pooled: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        means = np.add.reduceat(pooled, first[:-1], axis=0) / np.diff(first)[:, None]
        logits = means @ self.values["weights"] + self.values["offset"]
        return means, 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for every whole text."""
        if not texts:
            return np.zeros(0)
        rows, first = chunks(texts)
        pooled = np.concatenate([self._pooled(rows[k: k + 256])[2] for k in range(0, len(rows), 256)])
        return self._combine(pooled, first)[1].astype(np.float64)

    def fit(self, texts: list[str | None], labels: np.ndarray, epochs: int = 12, batch: int = 32,
            rate: float = 0.01, seed: int = 7) -> ByteConvolution:
        """Fit by Adam on the cross-entropy, both labels weighing the same in total."""
        rng = np.random.default_rng(seed)
        labels = np.asarray(labels, np.float32)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.values.items()}
        turn = 0
        for epoch in range(epochs):
            for picked in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
                rows, first = chunks([texts[k] for k in picked])
                slopes = self._slopes(rows, first, labels[picked], importance[picked])
                turn += 1
                step = rate * (1 - epoch / epochs)
                for name, slope in slopes.items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    self.values[name] -= step * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
        return self

    def _slopes(self, rows, first, labels, importance) -> dict[str, np.ndarray]:
        parts = [self._pooled(rows[k: k + 256]) for k in range(0, len(rows), 256)]
        pooled = np.concatenate([p[2] for p in parts])
        means, scores = self._combine(pooled, first)
        error = ((scores - labels) * importance / len(labels)).astype(np.float32)
        spread = np.repeat(error / np.diff(first), np.diff(first))[:, None] * self.values["weights"] * (1 - pooled ** 2)
        filters = np.zeros_like(self.values["filters"])
        at = 0
        for steps, best, top in parts:
            own = spread[at: at + len(top)]
            at += len(top)
            chunk = np.arange(len(top))[:, None]
            seen = np.concatenate([steps[chunk, best], steps[chunk, best + 1]], axis=2)
            filters += np.einsum("cf,cfi->if", own, seen, optimize=True)
        return {"filters": filters, "bias": spread.sum(axis=0), "weights": error @ means, "offset": error.sum(keepdims=True)}


def fit_quality(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                most_docs: int = 3_000) -> ByteConvolution:
    """Learn from at most about ``most_docs`` labelled documents, chosen by a hash of their key.

    Whole texts are used; rows without a label are left out.  Without any labelled row the
    network stays as it began and scores near one half.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")).where("label is not null")
    share = min(1.0, most_docs / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("key", F.lit("quality")), F.lit(1_000_000)) < round(share * 1_000_000))
    sample = sorted(chosen.collect(), key=lambda r: (str(r["key"]), r["text"] or "", r["label"]))
    model = ByteConvolution()
    return model.fit([r["text"] for r in sample], np.array([r["label"] for r in sample])) if sample else model


def score_quality(docs: DataFrame, model: ByteConvolution, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: (``key``, score from 0 to 1).

    Null and empty texts are scored as a blank text; rows that repeat a key are scored one by one.
    """
    learned = shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = learned()
        for piece in pieces(batches, limit=1 << 20):
            scores = network.score(piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([piece.column("_key"), pa.array(scores, pa.float64())], names=["_key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).mapInArrow(run, f"_key {kind}, score double")
    return found.select(F.col("_key").alias(key), "score")
