"""Quality filter: counts that any reader can check, then a learnt verdict.

The counts describe a text's words, symbols and repetitions.  A text that fails them
is dropped; the rest is judged by a logistic regression on hashed word and character
n-grams, learnt from labelled documents and calibrated, against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.linear_models import Features, calibrate, labelled_sample, sigmoid
from prodlens.llm.text_arrays import BYTE_CODES, WHITE, TextBlock, repeats_of_earlier, span_hashes, span_sums, text_blocks

FEATURES = Features(word_ngrams=(1, 2), byte_ngrams=(3,))
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    data, n_words = block.data, np.diff(block.word_offsets)
    starts_character = (data & 0xC0) != 0x80
    breaks = np.flatnonzero(data == 10)
    begins = np.concatenate([block.offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(block.size), np.searchsorted(block.offsets, breaks, "right") - 1])
    order = np.lexsort((owner, begins))  # a last, empty line comes before the next text
    owner, begins = owner[order], begins[order]
    line_ends = np.minimum(np.append(begins[1:], len(data)), block.offsets[owner + 1])
    line_ends -= (line_ends > begins) & (data[np.maximum(line_ends - 1, 0)] == 10) if len(data) else 0
    worded = span_sums(~WHITE[data], begins, line_ends) > 0
    lines = span_hashes(BYTE_CODES[data], begins[worded], line_ends[worded])
    again, _ = repeats_of_earlier(owner[worded], lines)
    first, windows = block.windows(block.word_hashes(), WINDOW)
    _, several = repeats_of_earlier(block.word_owner[first], windows)
    covered = np.zeros(len(block.word_owner) + 1, np.int64)
    np.add.at(covered, first[several], 1)
    np.add.at(covered, first[several] + WINDOW, -1)
    inside = np.cumsum(covered)[:-1] > 0
    return {
        "n_words": n_words,
        "word_chars": block.per_text(starts_character & ~WHITE[data]),
        "n_symbols": block.per_text(SYMBOLS[data]),
        "n_dup_lines": np.bincount(owner[worded][again], minlength=block.size),
        "n_repeat_words": span_sums(inside, block.word_offsets[:-1], block.word_offsets[1:]),
    }


def train_quality(texts: list[str | None], labels: list[int]) -> tuple[np.ndarray, float, float]:
    """Weights, and the slope and intercept that calibrate them on a fifth set aside."""
    y = np.array(labels, np.int64)
    if len(set(labels)) < 2:
        return np.zeros((FEATURES.size, 1), np.float32), 1.0, 4.0 * (y.mean() if len(y) else 1) - 2
    apart = np.arange(len(y)) % 5 == 0
    table = FEATURES.table(texts)
    weights, bias = table.fit(np.where(apart, 0, 2 * y - 1)[:, None], "logistic")
    margins = np.bincount(table.rows, table.values * weights[table.buckets, 0], table.n_texts) + bias[0]
    slope, intercept = calibrate(margins[apart], y[apart])
    return weights, slope, intercept + slope * bias[0]


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    threshold: float = 0.5, per_label: int = 1000,
) -> DataFrame:
    """Judge every document; returns its id, counts, ``base_failed``, ``kept`` and ``quality_score``.

    ``labels`` has ids with a label of 1 (good) or 0.  At most ``per_label`` documents of
    each label are learnt from.  A NULL text counts as an empty one and fails; rows with a
    repeated or NULL id are judged like any other; without labels of both kinds the counts
    decide alone.  Other columns are ignored.
    """
    weights, slope, intercept = train_quality(*labelled_sample(docs, labels, id_col, text_col, label_col, per_label))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                counts = text_counts(block)
                failed = (counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
                )
                score = sigmoid(slope * FEATURES.scores(block, weights)[:, 0] + intercept)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first_row, block.size),
                        *(pa.array(counts[n], pa.int64()) for n in names),
                        pa.array(failed), pa.array(~failed & (score >= threshold)), pa.array(score),
                    ],
                    ["id", *names, "base_failed", "kept", "quality_score"],
                )

    counts = ", ".join(f"{n} long" for n in names)
    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(run, f"id long, {counts}, base_failed boolean, kept boolean, quality_score double")
        .withColumnRenamed("id", id_col)
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for each of ``documents``, learnt from ``labels.quality``."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
