"""Similarity join of documents on the Jaccard similarity of their word n-gram sets.

Two sets that are at least ``threshold`` similar differ in few elements, so if the
universe of elements is dealt into more segments than they have differences, the
sets agree on a whole segment.  Sets are compared only within neighbouring size bands,
and each band has the fewest segments that leave its sets more filled ones than
differences.  Of these a set indexes its fullest, one more than it may have differences:
as all sets choose in the same order, similar ones still meet.

A small set may chance to fill too few segments.  Such sets are indexed a second time, now
with empty segments, and with some segments also lacking each one of their elements: these
tolerate one difference and count double.  Each band takes the mixture of both kinds that
costs least: entries to shuffle against pairs of unrelated sets that meet by chance.

Documents that share an entry are candidates.  They are gathered into groups along a
link from each to the smallest document of its entry, never as all pairs; groups are
then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.set_groups import linked_documents, meet, set_keys, shingle_sets
from prodlens.llm.storage import settle
from prodlens.llm.text_arrays import U64, mix, span_sums, text_blocks

HELD_ENTRIES = 2_000_000
BUCKET_BYTES = 4_000_000  # of text; its words give about half as many entries


@dataclass(frozen=True)
class Segments:
    """Of a band's segments, the first ``loose`` ones tolerate one difference."""

    total: int
    loose: int


class Bands:
    """Size bands: a set has similar partners in its own band and the next only."""

    def __init__(self, threshold: Fraction, n_sets: int):
        self.threshold, self.n_sets = threshold, n_sets
        self.first = [1]
        self.plans: dict[int, Segments] = {}
        self.filled: dict[int, int] = {}

    def _grow(self, size: int) -> None:
        while self.first[-1] <= size:
            self.first.append(int(self.first[-1] / self.threshold) + 1)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        self._grow(int(sizes.max(initial=1)))
        return np.searchsorted(self.first, sizes, "right") - 1

    def differences(self, sizes: np.ndarray, step: int) -> np.ndarray:
        """The most elements in which a set and a similar one differ; with ``step`` 1 the other is smaller."""
        p, q = self.threshold.numerator, self.threshold.denominator
        return 2 * sizes * (q - p) // (q + p) if step else sizes * (q - p) // p

    def fillable(self, band: int) -> int:
        """About the fewest segments of which nearly every set fills more than it may have differences."""
        if band not in self.filled:
            while band + 2 >= len(self.first):
                self._grow(self.first[-1])
            enough = 1
            for step in (0, 1):
                size = self.first[band + 1 + step] - 1
                need = int(self.differences(np.array(size), step)) + 1
                total = np.unique(np.geomspace(need, 4 * size, 2000).round())
                empty = total * np.exp(-size / total)
                enough = max(enough, int(total[np.argmax((total - empty - 2 * np.sqrt(empty) >= need) | (total == total[-1]))]))
            self.filled[band] = enough
        return self.filled[band]

    def segments(self, band: int) -> Segments:
        if band not in self.plans:
            self.plans[band] = self._cheapest(band)
        return self.plans[band]

    def _cheapest(self, band: int) -> Segments:
        """Cheapest mixture that no pair whose smaller set lies in the band can escape."""
        self._grow(self.first[-1] if band + 1 >= len(self.first) else 1)
        low, high = self.first[band], self.first[band + 1] - 1
        differences = int(high * (1 - self.threshold) / self.threshold)
        best = None
        for loose in range((differences + 2) // 2 + 1):
            total = max(loose, differences + 1 - loose)
            each = low / total
            meet = np.exp(-2 * each)
            entries = total + loose * each
            chance = self.n_sets * meet * (total - loose + loose * (1 + 2 * each))
            if best is None or entries + chance < best[0]:
                best = entries + chance, Segments(total, loose)
            elif loose and chance < 0.01:
                break
        return best[1]


def index_entries(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """The entries under which each set is indexed, as (set, entry)."""
    found = []
    own = bands.of(np.maximum(sizes, 1))
    for step in (0, 1):
        band = np.where(sizes > 0, own - step, -1)
        most = bands.differences(sizes, step)
        holder, entries, n_filled = _fullest_segments(owner, hashes, band, most, bands)
        found.append((holder, entries))
        found.append(_tolerant_segments(owner, hashes, np.where(n_filled <= most, band, -1), bands))
    return tuple(np.concatenate(x) for x in zip(*found))


def _per_band(band: np.ndarray, value: Callable[[int], int]) -> np.ndarray:
    """``value`` of each set's band; 0 for sets that have none (-1)."""
    numbers, at = np.unique(band, return_inverse=True)
    return np.array([value(int(b)) if b >= 0 else 0 for b in numbers], np.int64)[at]


def _fullest_segments(
    owner: np.ndarray, hashes: np.ndarray, band: np.ndarray, most: np.ndarray, bands: Bands
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of each set's ``most + 1`` fullest segments, as (set, entry), and how many segments each set fills."""
    total = _per_band(band, bands.fillable)
    used = total[owner] > 0
    who, what = owner[used], hashes[used]
    part = (what % np.maximum(total[who], 1).astype(U64)).astype(np.int64)
    order = np.lexsort((part, who))
    who, what, part = who[order], what[order], part[order]
    starts = np.flatnonzero(np.r_[True, (who[1:] != who[:-1]) | (part[1:] != part[:-1])][: len(who)])
    ends = np.append(starts[1:], len(who)).astype(np.int64)[: len(starts)]
    holder, part = who[starts], part[starts]
    content = span_sums(mix(what + U64(0x5851F42D4C957F2D)), starts, ends)
    entries = mix(content + mix((band[holder] << 32 | part).astype(U64) + U64(1 << 63)))
    order = np.lexsort((entries, starts - ends, holder))
    holder, entries = holder[order], entries[order]
    n_filled = np.bincount(holder, minlength=len(band))
    rank = np.arange(len(holder)) - (np.cumsum(n_filled) - n_filled)[holder]
    kept = rank <= most[holder]
    return holder[kept], entries[kept], n_filled


def _tolerant_segments(owner: np.ndarray, hashes: np.ndarray, band: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Entries of all segments, and of the loose ones without each of their elements, as (set, entry)."""
    total = _per_band(band, lambda b: bands.segments(b).total)
    loose = _per_band(band, lambda b: bands.segments(b).loose)
    base = np.concatenate([[0], np.cumsum(total)])
    sums = np.zeros(base[-1], U64)
    used = total[owner] > 0
    who, what = owner[used], hashes[used]
    code = mix(what + U64(0x5851F42D4C957F2D))
    part = (what % np.maximum(total[who], 1).astype(U64)).astype(np.int64)
    np.add.at(sums, base[who] + part, code)
    holder = np.repeat(np.arange(len(band)), total)
    number = np.arange(base[-1]) - base[holder]
    label = mix((band[holder] << 32 | number).astype(U64) + U64(1))
    lax = part < loose[who]
    at = (base[who] + part)[lax]
    return np.concatenate([holder, who[lax]]), np.concatenate([mix(sums + label), mix(sums[at] - code[lax] + label[at])])


def _signed(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text) to (id, n_shingles, key_a, key_b); both keys together identify a set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                owner, hashes = shingle_sets(block, n)
                sizes = np.bincount(owner, minlength=block.size)
                keys = [set_keys(owner, hashes, block.size, salt).view(np.int64) for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first_row, block.size),
                        pa.array(sizes, pa.int64()),
                        *(pa.array(k, pa.int64(), mask=sizes == 0) for k in keys),
                    ],
                    ["id", "n_shingles", "key_a", "key_b"],
                )

    return run


def _indexed(n: int, bands: Bands, n_buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to index entries and the keys of their sets, packed by bucket.

    Sets of one task that share an entry are linked at once and the entry goes on with one
    key, so the copies of a large group do not pile up in its buckets.  Such a link travels
    as an entry of its own.
    """

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        entries, keys, links = meet(*(np.concatenate(x) for x in zip(*held)))
        own = mix(links[:, 0] + mix(links[:, 1]))
        entries = np.concatenate([entries, own, own])
        keys = np.concatenate([keys, links[:, 0], links[:, 1]])
        bucket = (entries % U64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        numbers, starts = np.unique(bucket[order], return_index=True)
        offsets = pa.py_buffer(np.append(starts, len(order)).astype(np.int32) * np.int32(8))
        columns = [
            pa.Array.from_buffers(pa.binary(), len(numbers), [None, offsets, pa.py_buffer(x[order])]) for x in (entries, keys)
        ]
        return pa.RecordBatch.from_arrays([pa.array(numbers), *columns], ["bucket", "entries", "keys"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                owner, hashes = shingle_sets(block, n)
                holder, entries = index_entries(owner, hashes, np.bincount(owner, minlength=block.size), bands)
                held.append((entries, set_keys(owner, hashes, block.size, 1)[holder]))
                n_held += len(entries)
                if n_held >= HELD_ENTRIES:
                    yield packed(held)
                    held, n_held = [], 0
        if n_held:
            yield packed(held)

    return run


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed entries, sorted by bucket, to links between the keys of sets that share one."""

    def links(held: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        found = meet(*(np.frombuffer(b"".join(x), U64) for x in zip(*held)))[2].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    bucket, held = None, []
    for batch in batches:
        for number, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if number != bucket and held:
                yield links(held)
                held = []
            bucket = number
            held.append(row)
    if held:
        yield links(held)


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: str | float = "0.8"
) -> DataFrame:
    """Group documents that are linked by a similarity of ``threshold`` or more.

    Returns ``(id_col, n_shingles, component_id)``, one row per row of ``docs``; the
    component is the smallest id that links lead to.  A document without words (or with
    a NULL text) has an empty set and links with nothing.  Equal sets always link.  Rows
    that repeat an id count as one document with several texts, which its links all join; rows
    with a NULL id get a NULL component and link nothing.  Other columns are ignored.
    """
    threshold = Fraction(str(threshold))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = settle(docs.mapInArrow(_signed(n), "id long, n_shingles long, key_a long, key_b long"))
    n_sets, n_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    met = (
        docs.where("id is not null")
        .select("text")
        .mapInArrow(
            _indexed(n, Bands(threshold, n_sets), n_bytes // BUCKET_BYTES + 1), "bucket long, entries binary, keys binary"
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_met, "a long, b long")
    )
    found = linked_documents(docs, signed, met, n, threshold)
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Components of ``documents`` that share nine tenths of their three-word shingles."""
    return jaccard_components(spark.read.parquet(f"{root}/documents.parquet"), n=3, threshold="0.9")
