"""Score text quality with a small network over random-indexing word vectors.

Every word has a fixed random index vector. A word's own vector adds up the
index vectors of the words around it and of itself over the whole corpus, so
words used alike get like vectors. Words share ``BUCKETS`` rows by hash, which
bounds the table for any corpus. The mean over a document's words feeds a
network with one hidden layer, trained with numpy on labelled documents; its
outputs are scaled by a temperature fitted on labelled documents kept out of the
training, so that scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.blocks import byte_classes, stretch_hashes, stretches, text_blocks
from shelfwise.storage import ensure_checkpoint_dir

BUCKETS = 1 << 14
DIMENSIONS = 32
REACH = 2
#: The network is trained on at most about this many labelled documents, chosen by a hash of their ids.
MAX_TRAINING_DOCS = 20_000
HIDDEN = 32
STEPS = 300
_KINDS = byte_classes(letters=1, digits=2, marks=3, other=1)
_BUCKET_BITS = np.uint64(BUCKETS - 1)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, numbers and runs of marks, and the text each is from."""
    starts, ends = stretches(_KINDS[data], offsets)
    return stretch_hashes(data, starts, ends), np.searchsorted(offsets, starts, side="right") - 1


def context_sums(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Sum the index vectors around each word into its bucket's row.

    An index vector has two entries other than 0, each 1 or -1, set by the word's hash.
    """
    buckets = (hashes & _BUCKET_BITS).astype(np.int64) * DIMENSIONS
    cells, signs = [], []
    for turn in range(2):
        part = hashes >> np.uint64(20 + 8 * turn)
        entry = (part % np.uint64(DIMENSIONS)).astype(np.int64)
        sign = 1.0 - 2.0 * ((part >> np.uint64(7)) & np.uint64(1))
        for step in range(-REACH, REACH + 1):
            here = slice(max(-step, 0), len(hashes) - max(step, 0))
            there = slice(max(step, 0), len(hashes) - max(-step, 0))
            same = texts[here] == texts[there]
            cells.append((buckets[here] + entry[there])[same])
            signs.append(sign[there][same])
    return np.bincount(np.concatenate(cells), np.concatenate(signs), BUCKETS * DIMENSIONS)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn one vector of length 1 per bucket from every text of ``docs``; buckets without words stay 0."""
    names = [f"d{place}" for place in range(DIMENSIONS)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                hashes, texts = _words(data, offsets)
                if len(hashes) > REACH:
                    sums += context_sums(hashes, texts)
        rows = sums.reshape(BUCKETS, DIMENSIONS).astype(np.int64)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, rows[used].T)], ["bucket", *names])

    columns = ", ".join(f"{name} bigint" for name in names)
    partial = docs.select("text").mapInArrow(scan, f"bucket bigint, {columns}")
    found = partial.groupBy("bucket").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    vectors[found["bucket"].to_numpy()] = np.stack([found[name].to_numpy() for name in names], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """The mean word vector of every whole text: ``doc_id``, ``vector``; zeros for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [np.empty((0, DIMENSIONS), np.float32)]
            for _, data, offsets in text_blocks(batch.column(1)):
                hashes, texts = _words(data, offsets)
                edges = np.searchsorted(texts, np.arange(len(offsets)))
                filled = np.flatnonzero(np.diff(edges))
                mean = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
                if len(filled):
                    found = shared.value[(hashes & _BUCKET_BITS).astype(np.int64)]
                    mean[filled] = np.add.reduceat(found, edges[filled]) / np.diff(edges)[filled, None]
                means.append(mean)
            flat = pa.array(np.concatenate(means).ravel(), pa.float32())
            starts = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * DIMENSIONS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(starts, flat)], ["doc_id", "vector"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, vector array<float>")


@dataclass(frozen=True)
class Network:
    """Standardises vectors, applies both layers and gives the probability of label 1."""

    mean: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Outputs before they are scaled."""
        into, bias, out, shift = self.weights
        return np.tanh((vectors - self.mean) / self.spread @ into + bias) @ out + shift[0]

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Calibrated scores between 0 and 1."""
        return _sigmoid(self.logits(vectors) / self.temperature)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def train(vectors: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the network on four fifths of the rows and the temperature on the rest.

    With labels of one kind only, or none, every score is the share of label 1 (0.5 if none).
    """
    random = np.random.default_rng(7)
    size = vectors.shape[1]
    into, out = random.normal(0, size**-0.5, (size, HIDDEN)), random.normal(0, HIDDEN**-0.5, HIDDEN)
    if len(set(labels.tolist())) < 2:
        constant = np.full(1, 0.0 if not len(labels) else 30.0 if labels[0] else -30.0)
        return Network(np.zeros(size), np.ones(size), (into, np.zeros(HIDDEN), 0 * out, constant))
    held = np.arange(len(labels)) % 5 == 4
    mean, spread = vectors[~held].mean(axis=0), np.maximum(vectors[~held].std(axis=0), 1e-3)
    inputs, targets = (vectors[~held] - mean) / spread, labels[~held]
    weights = [into, np.zeros(HIDDEN), out, np.zeros(1)]
    slopes, squares = ([np.zeros_like(part) for part in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        hidden = np.tanh(inputs @ weights[0] + weights[1])
        error = (_sigmoid(hidden @ weights[2] + weights[3]) - targets) / len(targets)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        gradients = [inputs.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        for part, gradient, slope, square in zip(weights, gradients, slopes, squares):
            gradient = gradient + 1e-4 * part
            slope += 0.1 * (gradient - slope)
            square += 0.001 * (gradient**2 - square)
            part -= 0.02 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, spread, tuple(weights))
    if not held.any():
        return network
    logits = network.logits(vectors[held])
    temperatures = np.geomspace(0.25, 8, 61)
    likely = [np.logaddexp(0, np.where(labels[held] == 1, -logits, logits) / t).mean() for t in temperatures]
    return Network(mean, spread, tuple(weights), float(temperatures[int(np.argmin(likely))]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs``, learning from ``labels``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality`` (1 good,
    0 bad, NULL ignored); other columns are ignored. Returns ``doc_id`` and ``score``, the
    probability of label 1, one row per row of ``docs``. NULL and empty texts are scored
    as texts without words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vectors = document_vectors(docs, word_vectors(docs)).checkpoint()
    known = labels.where("quality is not null").select("doc_id", "quality")
    keep = min(1.0, MAX_TRAINING_DOCS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < keep * 1_000_000)
    sample = vectors.join(chosen, "doc_id").select("doc_id", "vector", "quality").toArrow().sort_by("doc_id")
    inputs = sample["vector"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    network = train(inputs.astype(np.float64), sample["quality"].to_numpy())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).flatten().to_numpy().reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(network.probabilities(own), pa.float64())], ["doc_id", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return vectors.mapInArrow(scan, f"doc_id {id_type}, score double")
