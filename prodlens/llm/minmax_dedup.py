"""Near copies by min-max hashing.

Under a random permutation two sets have the same smallest element with a probability equal
to their Jaccard similarity, and the same largest one likewise.  Keeping both gives two
signature values for one hash evaluation, and estimates vary less than with two smallest
ones.  Signatures are cut into bands of several values; sets that agree on a band are
candidates.  The number of bands follows from the threshold, so that about one similar pair in a
million escapes; the length of a band grows with the logarithm of the corpus, so that unrelated
sets seldom meet.

Candidates are gathered into groups along a link from each set to one other of its band,
never as all pairs, and confirmed on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.set_groups import linked_documents, meet, set_keys, shingle_sets
from prodlens.llm.storage import settle
from prodlens.llm.text_arrays import U64, mix, text_blocks

MISSED_LINKS = 1e-6
UNRELATED_SIMILARITY = 0.05
HELD_ENTRIES = 2_000_000

Batches = Iterator[pa.RecordBatch]


def band_shape(threshold: float, n_sets: int) -> tuple[int, int]:
    """Number of bands (even) and of values in each."""
    for length in range(2, 64):
        bands = math.ceil(math.log(MISSED_LINKS) / math.log1p(-(threshold**length)) / 2) * 2 if threshold < 1 else 2
        if n_sets * bands * UNRELATED_SIMILARITY**length <= 0.1:
            break
    return bands, length


def band_keys(hashes: np.ndarray, starts: np.ndarray, bands: int, length: int) -> np.ndarray:
    """One key per set and band; the sets are stretches of ``hashes`` that begin at ``starts``.

    Even bands hold smallest elements, odd ones the largest under the same permutations.
    """
    draws = np.random.default_rng(20).integers(0, 1 << 32, (bands // 2, length, 2), np.uint32)
    elements = (hashes >> U64(32)).astype(np.uint32)
    permuted = np.empty_like(elements)
    keys = np.zeros((bands, len(starts)), U64)
    for pair, permutations in enumerate(draws):
        for factor, shift in permutations:
            np.multiply(elements, factor | np.uint32(1), out=permuted)
            np.add(permuted, shift, out=permuted)
            for band, extreme in ((2 * pair, np.minimum), (2 * pair + 1, np.maximum)):
                keys[band] = mix(keys[band]) + extreme.reduceat(permuted, starts)
    return mix(keys + mix(np.arange(1, bands + 1))[:, None]).T


def _signed(n: int, bands: int, length: int) -> Callable[[Batches], Batches]:
    """(id, text) to its number of shingles, two keys of their set, and the set's band keys."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                owner, hashes = shingle_sets(block, n)
                sizes = np.bincount(owner, minlength=block.size)
                filled = sizes > 0
                starts = (np.cumsum(sizes) - sizes)[filled]
                found = band_keys(hashes, starts, bands, length) if len(starts) else np.zeros((0, bands), U64)
                offsets = np.append(0, np.cumsum(filled * bands)).astype(np.int32)
                keys = [set_keys(owner, hashes, block.size, salt).view(np.int64) for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first_row, block.size),
                        pa.array(sizes, pa.int64()),
                        *(pa.array(k, pa.int64(), mask=~filled) for k in keys),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(found).ravel().view(np.int64))),
                    ],
                    ["id", "n_shingles", "key_a", "key_b", "bands"],
                )

    return run


def _band_rows(batches: Batches) -> Batches:
    """(set, its band keys) to rows (band key, set).

    Sets of one task that agree on a band are linked at once and the band goes on with one
    of them, so a large group of near copies sends few rows to its bands.  Such a link
    travels as a band of its own.
    """

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        entries, keys, links = meet(*(np.concatenate(x) for x in zip(*held)))
        own = mix(links[:, 0] + mix(links[:, 1]))
        columns = np.concatenate([entries, own, own]), np.concatenate([keys, links[:, 0], links[:, 1]])
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["band", "key"])

    held, n_held = [], 0
    for batch in batches:
        entries = batch.column(1).flatten().to_numpy().view(U64)
        keys = batch.column(0).to_numpy().view(U64)
        held.append((entries, np.repeat(keys, len(entries) // max(len(keys), 1))))
        n_held += len(entries)
        if n_held >= HELD_ENTRIES:
            yield rows(held)
            held, n_held = [], 0
    if n_held:
        yield rows(held)


def near_copy_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: str | float = "0.8"
) -> DataFrame:
    """Group documents that are linked by a similarity of ``threshold`` or more.

    Returns ``(id_col, n_shingles, component_id, kept)``, one row per row of ``docs``.  The
    component is the smallest id that links lead to, and that document is kept.  A document
    without words (or with a NULL text) has an empty set and links with nothing.  Rows that repeat
    an id count as one document with several texts.  Rows with a NULL id link with nothing; they
    have a NULL component and are kept.  Other columns are ignored.
    """
    threshold = Fraction(str(threshold))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bands, length = band_shape(float(threshold), docs.count())
    signed = settle(docs.mapInArrow(_signed(n, bands, length), "id long, n_shingles long, key_a long, key_b long, bands array<long>"))
    named = signed.where("id is not null and key_a is not null")
    rows = named.select("key_a", "bands").mapInArrow(_band_rows, "band long, key long")
    met = rows.select("key", F.min("key").over(Window.partitionBy("band")).alias("other")).where("key <> other")
    found = linked_documents(docs, signed.drop("bands"), met.toDF("a", "b"), n, threshold)
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", kept.alias("kept"))


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which of ``documents`` stay when near copies by two-word shingles go."""
    return near_copy_components(spark.read.parquet(f"{root}/documents.parquet"), n=2, threshold="0.8")
