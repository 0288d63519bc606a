"""Quality classifier on word vectors learnt from the corpus itself.

Random indexing gives every word a fixed sparse vector of random signs; a word's
meaning is the sum of its neighbours' vectors over the whole corpus.  Words share a
fixed number of hashed slots, so the table of sums has the same size for any corpus:
tasks add up their part and Spark adds the parts.  A document is the mean and the
spread of its words' vectors, which a small network maps to the probability of good
quality; a temperature fitted on documents set aside keeps that probability honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.linear_models import fold, labelled_sample, sigmoid
from prodlens.llm.text_arrays import BYTE_CODES, U64, WHITE, TextBlock, span_hashes, text_blocks

SLOT_BITS = 12
SLOTS = 1 << SLOT_BITS
DIMENSIONS = 32
HIDDEN = 16
#: White space 0, letters and digits 1, other signs 2; bytes beyond ASCII belong to letters.
KIND = np.where(WHITE, 0, 2)
KIND[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def word_slots(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (letter runs and single signs) of a block: text, slot and hash of each."""
    if not len(block.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64)
    kind = KIND[block.data]
    begins = np.ones(len(kind), bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    edges = block.offsets[1:-1]
    begins[edges[edges < len(kind)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(kind))
    inked = kind[starts] > 0
    starts, ends = starts[inked], ends[inked]
    hashes = span_hashes(BYTE_CODES[block.data], starts, ends)
    return np.searchsorted(block.offsets, starts, "right") - 1, (hashes >> U64(64 - SLOT_BITS)).astype(np.int64), hashes


def add_neighbours(block: TextBlock, sums: np.ndarray) -> None:
    """Add to each word's row the random vectors of the words beside it."""
    owner, slots, hashes = word_slots(block)
    together = np.flatnonzero(owner[1:] == owner[:-1])
    for word, beside in ((together, together + 1), (together + 1, together)):
        for part in range(2):  # two signs in each random vector
            bits = (hashes[beside] >> U64(8 * part)).astype(np.int64) & 0xFF
            place = slots[word] * DIMENSIONS + bits % DIMENSIONS
            sums += np.bincount(place, 1.0 - 2 * (bits >> 7), len(sums)).astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """One unit vector per slot, from the neighbours of all words of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                add_neighbours(block, sums)
        table = sums.reshape(SLOTS, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(column) for column in table[used].T)], ["slot", *names]
        )

    names = [f"v{i}" for i in range(DIMENSIONS)]
    rows = (
        docs.select(F.col(text_col))
        .mapInArrow(run, ", ".join(f"{n} long" for n in ["slot", *names]))
        .groupBy("slot")
        .agg(*(F.sum(n).alias(n) for n in names))
        .toPandas()
    )
    vectors = np.zeros((SLOTS, DIMENSIONS))
    vectors[rows["slot"].to_numpy(np.int64)] = rows[names].to_numpy(np.float64)
    return (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1)).astype(np.float32)


def document_vectors(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the words' vectors in each text; zeros without words."""
    owner, slots, _ = word_slots(block)
    out = np.zeros((block.size, 2 * DIMENSIONS), np.float32)
    for first in range(0, block.size, 256):
        a, b = np.searchsorted(owner, [first, first + 256])
        rows = min(256, block.size - first)
        counts = np.bincount((owner[a:b] - first) * SLOTS + slots[a:b], minlength=rows * SLOTS)
        counts = counts.reshape(rows, SLOTS).astype(np.float32)
        counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
        mean = counts @ vectors
        spread = np.sqrt(np.maximum(counts @ vectors**2 - mean**2, 0))
        out[first : first + rows] = np.hstack([mean, spread])
    return out


class Network:
    """Two layers, trained on the whole sample at once from a fixed start."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 600):
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        random = np.random.default_rng(7)
        shapes = [(x.shape[1], HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
        self.layers = [random.normal(0, 1 / np.sqrt(s[0]), s) if i in (0, 2) else np.zeros(s) for i, s in enumerate(shapes)]
        self.temperature = 1.0
        apart = np.arange(len(y)) % 5 == 0
        self._train((x[~apart] - self.centre) / self.scale, y[~apart], rounds)
        logits = self.logits(x[apart])
        choices = np.exp(np.linspace(-2, 3, 101))
        self.temperature = min(choices, key=lambda t: np.logaddexp(0, np.where(y[apart] == 1, -1, 1) * logits / t).mean())

    def _train(self, x: np.ndarray, y: np.ndarray, rounds: int) -> None:
        share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
        momentum, energy = ([np.zeros_like(p) for p in self.layers] for _ in range(2))
        for step in range(1, rounds + 1):
            w, b, v, c = self.layers
            hidden = np.tanh(x @ w + b)
            slope = share * (sigmoid(hidden @ v + c) - y)
            back = slope[:, None] * v * (1 - hidden**2)
            gradients = [x.T @ back + 1e-4 * w, back.sum(axis=0), hidden.T @ slope + 1e-4 * v, slope.sum(keepdims=True)]
            for i, g in enumerate(gradients):
                momentum[i] = 0.9 * momentum[i] + 0.1 * g
                energy[i] = 0.99 * energy[i] + 0.01 * g**2
                step_size = 0.01 / (np.sqrt(energy[i] / (1 - 0.99**step)) + 1e-8)
                self.layers[i] = self.layers[i] - step_size * momentum[i] / (1 - 0.9**step)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((x - self.centre) / self.scale @ w + b) @ v + c

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x) / self.temperature)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    per_label: int = 1500,
) -> DataFrame:
    """Probability of good quality for each document; returns its id and ``score``.

    Word vectors come from all of ``docs``, the network from at most ``per_label``
    documents of each label (1 good, 0 bad).  NULL and empty texts get the network's
    answer for a text without words.  With one label only, every score is that label;
    with none, 0.5.  Rows with a repeated or NULL id are scored like any other.
    """
    vectors = word_vectors(docs, text_col)
    texts, marks = labelled_sample(docs, labels, id_col, text_col, label_col, per_label)
    network, constant = None, float(marks[0]) if marks else 0.5
    if len(set(marks)) > 1:
        blocks = text_blocks(pa.array(texts, pa.large_string()))
        network = Network(np.vstack([document_vectors(b, vectors) for b in blocks]), np.array(marks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                score = network.probabilities(document_vectors(block, vectors)) if network else np.full(block.size, constant)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.size), pa.array(score, pa.float64())], ["id", "score"]
                )

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(run, "id long, score double")
        .withColumnRenamed("id", id_col)
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of each of ``documents``; every third, by checksum, is never learnt from."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = score_quality(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
