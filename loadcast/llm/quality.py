"""Byte-level convolutional quality classifier in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.ngrams import held_out
from loadcast.llm.storage import text_groups

SAMPLE_DOCS = 4000  # labelled documents that the filters are fitted on, at most
CHUNK = 512
STEP = 448  # chunks overlap by the rest
WIDTH, STRIDE, DIMS, FILTERS, HIDDEN = 8, 4, 4, 32, 16
EPOCHS, BATCH, RATE = 12, 32, 0.01


def _chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks that cover the whole text, the last one filled up with zero bytes."""
    n = max(1, -(-max(0, len(text) - CHUNK) // STEP) + 1)
    padded = np.frombuffer(text.ljust((n - 1) * STEP + CHUNK, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class Network:
    """Filters over embedded bytes, pooled by their maximum per chunk; a small layer turns chunks into a
    vector, and the mean over all chunks into one probability."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "bytes": draw.standard_normal((256, DIMS)).astype(np.float32), "filters": normal(WIDTH * DIMS, FILTERS), "offsets": np.zeros(FILTERS, np.float32),
            "hidden": normal(FILTERS, HIDDEN), "hidden_offsets": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, 1), "out_offset": np.zeros(1, np.float32),
        }

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        wide = self.weights["bytes"][chunks].reshape(len(chunks), -1)
        return np.lib.stride_tricks.sliding_window_view(wide, WIDTH * DIMS, axis=1)[:, :: STRIDE * DIMS]

    def _pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = self._windows(chunks) @ self.weights["filters"]
        return found.max(axis=1), found

    def _chunk_vectors(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        active = np.maximum(pooled + w["offsets"], 0)
        return active, np.tanh(active @ w["hidden"] + w["hidden_offsets"])

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """How likely each text is good, from all of its bytes."""
        out = np.empty(len(texts))
        for k, text in enumerate(texts):
            chunks, total = _chunks(text), 0
            for at in range(0, len(chunks), 64):
                total = total + self._chunk_vectors(self._pooled(chunks[at : at + 64])[0])[1].sum(axis=0)
            logit = float((total / len(chunks)) @ self.weights["out"][:, 0] + self.weights["out_offset"][0])
            out[k] = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        return out

    def _gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        chunks, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
        pooled, found = self._pooled(chunks)
        active, hidden = self._chunk_vectors(pooled)
        mean = np.add.reduceat(hidden, np.cumsum(sizes) - sizes) / sizes[:, None]
        miss = (1 / (1 + np.exp(-np.clip(mean @ w["out"][:, 0] + w["out_offset"], -30, 30))) - labels) / len(texts)
        to_hidden = np.repeat(miss / sizes, sizes)[:, None] * w["out"][:, 0] * (1 - hidden**2)
        to_pooled = (to_hidden @ w["hidden"].T * (active > 0)).astype(np.float32)
        at = found.argmax(axis=1)  # only the window with the maximum learns
        rows = np.arange(len(chunks))[:, None]
        windows = self._windows(chunks)[rows, at]
        bytes_at = chunks[rows[..., None], (at * STRIDE)[..., None] + np.arange(WIDTH)]
        to_bytes = to_pooled[..., None] * w["filters"].T
        spread = [np.bincount(bytes_at.ravel(), to_bytes[..., d::DIMS].ravel(), 256) for d in range(DIMS)]
        return {
            "bytes": np.stack(spread, axis=1), "filters": np.einsum("nf,nfk->kf", to_pooled, windows), "offsets": to_pooled.sum(axis=0),
            "hidden": active.T @ to_hidden, "hidden_offsets": to_hidden.sum(axis=0), "out": (mean.T @ miss)[:, None], "out_offset": miss.sum(keepdims=True),
        }

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 7) -> Network:
        """Adam steps over batches of documents; from each, up to 12 chunks a pass, drawn over its whole length."""
        draw = np.random.default_rng(seed)
        chunked = [_chunks(t) for t in texts]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for epoch in range(EPOCHS):
            order = draw.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                part = order[at : at + BATCH]
                drawn = [c if len(c) <= 12 else c[draw.choice(len(c), 12, replace=False)] for c in (chunked[i] for i in part)]
                step += 1
                rate = RATE * (1 - epoch / EPOCHS)
                for name, g in self._gradients(drawn, labels[part]).items():
                    first[name] += 0.1 * (g - first[name])
                    second[name] += 0.001 * (g * g - second[name])
                    move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] -= (rate * move).astype(np.float32)
        return self


def trained(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Network:
    """A network fitted to ``labels.quality`` on at most ``sample_docs`` labelled documents, drawn by hash.

    Only text and label are read. Rows with a null label, and documents held out, teach nothing.
    """
    marks = labels.where("quality is not null").where(~held_out(3)).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").orderBy("doc_id").select("text", "quality").toArrow()
    texts = [(t or "").encode() for t in sample["text"].to_pylist()]
    return Network().fit(texts, sample["quality"].to_numpy().astype(np.float32))


def scored(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that the text is good; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probabilities(texts))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def good_documents(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            yield batch.filter(pa.array(network.probabilities(texts) >= least))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents by a network that learns from two thirds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = trained(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored(docs, network).select("doc_id", held_out(3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
