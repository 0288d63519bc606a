"""Linear text classifiers over hashed n-gram frequencies.

Training uses a bounded sample on the driver; scoring runs over whole texts inside
Spark tasks, as sums of looked-up weights over every position of a block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlens.llm.text_arrays import BYTE_CODES, LOWER, U64, TextBlock, text_blocks


@dataclass(frozen=True)
class Features:
    """Which n-grams of words and of UTF-8 bytes count, each kind in 2^bits buckets."""

    word_ngrams: tuple[int, ...] = ()
    byte_ngrams: tuple[int, ...] = ()
    bits: int = 15
    fold_case: bool = False

    @property
    def kinds(self) -> int:
        return len(self.word_ngrams) + len(self.byte_ngrams)

    @property
    def size(self) -> int:
        return self.kinds << self.bits

    def of(self, block: TextBlock):
        """For each kind: the bucket of every n-gram, and where each text begins and ends."""
        shift, kind = U64(64 - self.bits), 0
        words = block.word_hashes(self.fold_case) if self.word_ngrams else None
        for n in self.word_ngrams:
            codes = words if n == 1 else block.windows(words, n)[1]
            counts = np.maximum(np.diff(block.word_offsets) - n + 1, 0)
            ends = np.cumsum(counts)
            yield (codes * U64(0x9E3779B97F4A7C15) >> shift).astype(np.int64) + (kind << self.bits), ends - counts, ends
            kind += 1
        codes = (BYTE_CODES[LOWER] if self.fold_case else BYTE_CODES)[block.data] if self.byte_ngrams else None
        for n in self.byte_ngrams:
            long = max(0, len(codes) - n + 1)
            mixed = np.zeros(long, U64)
            for i in range(n):
                mixed *= U64(0x2545F4914F6CDD1D)
                mixed += codes[i : i + long]
            starts = np.minimum(block.offsets[:-1], long)
            yield (mixed >> shift).astype(np.int64) + (kind << self.bits), starts, np.maximum(starts, np.minimum(block.offsets[1:] - n + 1, long))
            kind += 1

    def scores(self, block: TextBlock, weights: np.ndarray) -> np.ndarray:
        """Mean weight of each text's n-grams, summed over the kinds: (texts, models)."""
        out = np.zeros((block.size, weights.shape[1]))
        for buckets, starts, ends in self.of(block):
            n = np.maximum(ends - starts, 1)
            for k in range(weights.shape[1]):
                total = np.concatenate([[0.0], np.cumsum(weights[:, k][buckets], dtype=np.float64)])
                out[:, k] += (total[ends] - total[starts]) / n
        return out

    def table(self, texts: list[str | None]) -> FrequencyTable:
        """The frequencies of a sample of texts, for training."""
        rows, buckets, values, first = [], [], [], 0
        for block in text_blocks(pa.array(texts, pa.large_string())):
            for codes, starts, ends in self.of(block):
                counts = ends - starts
                owner = np.repeat(np.arange(block.size), counts)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - starts, counts)
                keys, n = np.unique(owner * self.size + codes[place], return_counts=True)
                rows.append(keys // self.size + first)
                buckets.append(keys % self.size)
                values.append(n / counts[keys // self.size])
            first += block.size
        none = [np.zeros(0, np.int64)]
        return FrequencyTable(first, self.size, *(np.concatenate(x or none) for x in (rows, buckets, values)))


@dataclass(frozen=True)
class FrequencyTable:
    n_texts: int
    n_buckets: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def fit(self, targets: np.ndarray, loss: str, rounds: int = 80, rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
        """Weights (buckets, models) and intercepts for targets of 1 and -1; 0 leaves a text out.

        ``loss`` is ``logistic`` or ``hinge`` (squared, as in a linear support vector
        machine).  Both classes of a model weigh the same.  Frequencies are scaled by
        their root mean square, so rare n-grams can matter as much as common ones.
        """
        scale = 1 / np.sqrt(np.bincount(self.buckets, self.values**2, self.n_buckets) / max(self.n_texts, 1) + 1e-7)
        values = self.values * scale[self.buckets] / 30
        weights, intercepts = np.zeros((self.n_buckets, targets.shape[1])), np.zeros(targets.shape[1])
        for k, target in enumerate(targets.T):
            share = np.zeros(self.n_texts)
            for sign in (-1, 1):
                share[target == sign] = 0.5 / max(1, (target == sign).sum())
            w, b = np.zeros(self.n_buckets), 0.0
            momentum, energy = np.zeros(self.n_buckets + 1), np.zeros(self.n_buckets + 1)
            for step in range(1, rounds + 1):
                margin = target * (np.bincount(self.rows, values * w[self.buckets], self.n_texts) + b)
                slope = -1 / (1 + np.exp(np.clip(margin, -30, 30))) if loss == "logistic" else -2 * np.maximum(1 - margin, 0)
                pull = slope * target * share
                gradient = np.append(np.bincount(self.buckets, values * pull[self.rows], self.n_buckets) + decay * w, pull.sum())
                momentum = 0.9 * momentum + 0.1 * gradient
                energy = 0.99 * energy + 0.01 * gradient**2
                move = rate * (momentum / (1 - 0.9**step)) / (np.sqrt(energy / (1 - 0.99**step)) + 1e-8)
                w, b = w - move[:-1], b - move[-1]
            weights[:, k], intercepts[k] = w * scale / 30, b
        return weights.astype(np.float32), intercepts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(margins: np.ndarray, labels: np.ndarray, rounds: int = 200) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities of label 1 (Platt scaling).

    The targets are smoothed by one imagined text of each class, so a sample that the
    margins separate fully still gives finite values.
    """
    n = np.array([(labels == 0).sum(), (labels == 1).sum()])
    if not n.all():
        return 1.0, 0.0
    goal = np.where(labels == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    spread = margins.std() + 1e-9
    x, a, b = margins / spread, 1.0, 0.0
    for _ in range(rounds):  # Newton steps on two parameters
        p = sigmoid(a * x + b)
        g = np.array([((p - goal) * x).mean(), (p - goal).mean()])
        v = p * (1 - p) + 1e-6
        h = np.array([[(v * x * x).mean(), (v * x).mean()], [(v * x).mean(), v.mean()]]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(h, g)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
        if abs(step).max() < 1e-7:
            break
    return float(a / spread), float(b)


def labelled_sample(
    docs: DataFrame, labels: DataFrame | None, id_col: str, text_col: str, label_col: str, per_label: int, longest: int = 50_000
) -> tuple[list[str | None], list]:
    """Texts and labels of at most ``per_label`` documents of each label, for training.

    ``labels`` has the id and the label of every document that may be learnt from; without it
    the label is a column of ``docs``, and a text is learnt with the label of its own row.  The
    choice depends on the ids alone, so it is the same in every run.  Of rows that share id and
    label one text is taken.  Of a text with more than ``longest`` characters a stretch of that
    length is learnt from, from a place that depends on the id; so what reaches the driver is bounded.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *([] if labels is not None else [F.col(label_col).alias("label")]))
    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")) if labels is not None else docs.select("id", "label")
    named = named.where("id is not null and label is not null").withColumn("draw", F.xxhash64(F.lit("sample"), "id"))
    # About twice the documents wanted have a draw below the limit, so no task ranks all of a label.
    share = F.least(F.lit(1.0), 2 * (per_label + 50) / F.approx_count_distinct("id"))
    limits = named.groupBy("label").agg((share * 2.0**64 - 2.0**63).alias("limit"))
    few = named.join(limits, "label").where(F.col("draw") <= F.col("limit")).select("id", "label", "draw").distinct()
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "id"))
    chosen = few.withColumn("place", place).where(F.col("place") <= per_label).select("id", "label")
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - longest, F.lit(0)) + 1) + 1
    stretch = F.substr("text", start.cast("int"), F.lit(longest)).alias("text")
    rows = (
        docs.join(F.broadcast(chosen), ["id"] if labels is not None else ["id", "label"])
        .select("id", "label", stretch)
        .groupBy("id", "label").agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by([("id", "ascending"), ("label", "ascending")])
    )
    return rows["text"].to_pylist(), rows["label"].to_pylist()


def fold(id_col: str, n: int) -> Column:
    """Which of n folds a document is in, by the checksum of its id written as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n
