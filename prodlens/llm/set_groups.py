"""Groups of documents whose sets of word n-grams are similar, from candidates to exact links.

An index proposes links between sets; this module confirms them on the full sets.  The
candidates hang together in groups.  A group of ordinary size is compared in one piece.  Of a
large one, a few hubs are compared with all members first.  Most groups are settled by that, as
near copies hang together; only sets outside a group's main component are then compared with
the rest, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.llm.storage import files_for, settle
from prodlens.llm.text_arrays import U64, TextBlock, mix, span_hashes, text_blocks
from prodlens.operators.components import connected_components

TOGETHER = 256  # sets of a group that are compared in one piece
HUBS = 16
BLOCK_SETS = 1024
BLOCK_ELEMENTS = 2_000_000

Batches = Iterator[pa.RecordBatch]


def shingle_sets(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles (ASCII case folded) as (text, hash), sorted by both.

    A text with fewer than n words has them all as its one shingle; one without words
    has none.
    """
    words = block.word_hashes(fold_case=True)
    first, hashes = block.windows(words, n)
    count = np.diff(block.word_offsets)
    short = np.flatnonzero((count > 0) & (count < n))
    whole = span_hashes(words, block.word_offsets[short], block.word_offsets[short + 1])
    owner = np.concatenate([block.word_owner[first], short])
    hashes = np.concatenate([hashes, whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def set_keys(owner: np.ndarray, hashes: np.ndarray, n_sets: int, salt: int) -> np.ndarray:
    """One hash per set; equal sets have equal ones."""
    edges = np.searchsorted(owner, np.arange(n_sets + 1))
    return span_hashes(mix(hashes + U64(salt)), edges[:-1], edges[1:])


def meet(entries: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sets that share an entry: each entry with its smallest key, and links (key, smallest key)."""
    order = np.lexsort((keys, entries))
    entries, keys = entries[order], keys[order]
    first = np.ones(len(entries), bool)
    first[1:] = entries[1:] != entries[:-1]
    hubs = keys[first][np.cumsum(first) - 1]
    linked = keys != hubs
    return entries[first], keys[first], np.unique(np.stack([keys[linked], hubs[linked]], axis=1), axis=0)


def _sets(n: int) -> Callable[[Batches], Batches]:
    """(group, large, id, key, text) to (group, large, id, size, elements) for texts whose set has the key."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for block in text_blocks(batch.column(4)):
                owner, hashes = shingle_sets(block, n)
                edges = np.searchsorted(owner, np.arange(block.size + 1))
                rows = pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(i).slice(block.first_row, block.size) for i in (0, 1, 2)),
                        pa.array(np.diff(edges), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(hashes.view(np.int64))),
                    ],
                    ["group", "large", "id", "size", "elements"],
                )
                wanted = batch.column(3).slice(block.first_row, block.size).to_numpy(zero_copy_only=False)
                yield rows.filter(pa.array(set_keys(owner, hashes, block.size, 1).view(np.int64) == wanted))

    return run


def similar_links(left: list[np.ndarray], right: list[np.ndarray], threshold: Fraction) -> list[tuple[int, int]]:
    """Links (place, smaller place) that join what similar pairs of both lists join.

    Places count through ``left``, then ``right``; every pair is compared on its full sets.
    """
    sizes = np.array([len(s) for s in right])
    elements = np.concatenate(right)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], np.repeat(np.arange(len(right)), sizes)[order]
    label = np.arange(len(left) + len(right))
    for place, own in enumerate(left):
        first = np.searchsorted(elements, own, "left")
        n = np.searchsorted(elements, own, "right") - first
        found = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owner[found], minlength=len(right))
        near = np.flatnonzero(common * threshold.denominator >= (len(own) + sizes - common) * threshold.numerator)
        joined = np.unique(np.append(label[len(left) + near], label[place]))
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return [(place, int(least)) for place, least in enumerate(label) if place != least]


def _confirmed(threshold: Fraction) -> Callable[[Batches], Batches]:
    """Sorted rows (four columns that name a comparison, side, id, elements) to links between ids.

    Sets of side 2 are on both sides.
    """

    def links(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        sides = [[row for row in rows if row[0] in (side, 2)] for side in (0, 1)]
        ids = [row[1] for side in sides for row in side]
        found = similar_links(*([row[2] for row in side] for side in sides), threshold) if all(sides) else []
        return pa.RecordBatch.from_arrays([pa.array([ids[link[i]] for link in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    def run(batches: Batches) -> Batches:
        key, rows = None, []
        for batch in batches:
            edges, elements = batch.column(6).offsets.to_numpy(), batch.column(6).values.to_numpy()
            for place, (*here, side, i) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:6]))):
                if here != key:
                    if rows:
                        yield links(rows)
                    key, rows = here, []
                rows.append((side, i, elements[edges[place] : edges[place + 1]].copy()))
        if rows:
            yield links(rows)

    return run


def _compared(left: DataFrame, right: DataFrame, threshold: Fraction, files: int) -> DataFrame:
    """Links between similar sets of both tables that belong to the same group.

    Sets can only be similar if their sizes are, so they are dealt into size classes first, and
    a large class into blocks.
    """
    width = -math.log(threshold) * 1.0001 if threshold < 1 else 1e-9  # a little wider, against rounding
    own_class = F.floor(F.log("size") / width)
    left = left.withColumn("sizes", F.explode(F.sequence(own_class - 1, own_class + 1)))
    right = right.withColumn("sizes", own_class)
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_ELEMENTS)).cast("int")
    shape = left.groupBy("group", "sizes").agg(blocks.alias("left")).join(
        right.groupBy("group", "sizes").agg(blocks.alias("right")), ["group", "sizes"]
    )
    shape = settle(shape, files)  # so that Spark can split the joins with it
    sides = []
    for number, (rows, own, other) in enumerate(((left, "left", "right"), (right, "right", "left"))):
        dealt = rows.join(shape, ["group", "sizes"]).select(
            "group", "sizes", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), F.lit(number).alias("side"), "id", "elements",
        )
        sides.append(dealt)
    key = ["group", "sizes", "left", "right"]
    return (
        sides[0].unionByName(sides[1]).repartition(*key).sortWithinPartitions(*key)
        .mapInArrow(_confirmed(threshold), "a long, b long")
    )


def _links(members: DataFrame, threshold: Fraction, files: int) -> DataFrame:
    """Links that join what all similar pairs within the large groups of ``members`` join."""
    chosen = members.groupBy("group", F.pmod(F.xxhash64("id"), F.lit(HUBS))).agg(F.min("id").alias("id"))
    hubs = members.join(chosen.select("group", "id"), ["group", "id"], "left_semi")
    links = settle(_compared(hubs, members, threshold, files), files)
    joined = members.join(connected_components(links, "a", "b").withColumnRenamed("node", "id"), "id", "left")
    parts = joined.groupBy("group", F.coalesce("component", "id").alias("part")).agg(F.count("*").alias("n"))
    main = parts.groupBy("group").agg(F.max_by("part", "n").alias("main"), F.count("*").alias("n_parts"))
    main = settle(main.where("n_parts > 1").select("group", "main"), files)
    if main.isEmpty():
        return links
    rest = joined.join(main, "group").withColumn("apart", F.coalesce("component", "id") != F.col("main")).drop("component", "main")
    rest = settle(rest, files)
    return links.unionByName(_compared(rest.where("apart").drop("apart"), rest.drop("apart"), threshold, files))


def linked_documents(docs: DataFrame, signed: DataFrame, candidates: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Each row of ``signed`` with its ``component_id``, the smallest id that links lead to.

    ``docs`` has ``id`` and ``text``; ``signed`` has for each of its rows ``id``, ``n_shingles`` and
    the two keys of the set, NULL for an empty one.  ``candidates`` are links ``(a, b)`` between first
    keys.  All sets of one id belong together.
    """
    named = signed.where("id is not null and key_a is not null")
    files = files_for(docs, named.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0])
    firsts = settle(named.groupBy("key_a", "key_b").agg(F.min("id").alias("first_id"), F.max("n_shingles").alias("size")), files)
    groups = settle(
        firsts.join(connected_components(candidates, "a", "b"), F.col("key_a") == F.col("node"))
        .select(F.col("first_id").alias("id"), "key_a", "size", F.col("component").alias("group")),
        files,
    )
    large = (F.count("*") > TOGETHER) | (F.sum("size") > BLOCK_ELEMENTS)
    crowds = settle(groups.groupBy("group").agg(large.alias("large")), files)
    members = settle(
        docs.join(groups.join(crowds, "group").select("group", "large", "id", "key_a"), "id")
        .select("group", "large", "id", "key_a", "text")
        .mapInArrow(_sets(n), "group long, large boolean, id long, size long, elements array<long>"),
        files,
    )
    zero = F.lit(0)
    links = (
        members.where("not large")
        .select("group", zero.alias("sizes"), zero.alias("left"), zero.alias("right"), F.lit(2).alias("side"), "id", "elements")
        .repartition("group").sortWithinPartitions("group")
        .mapInArrow(_confirmed(threshold), "a long, b long")
    )
    if not crowds.where("large").isEmpty():
        links = links.unionByName(_links(members.where("large").drop("large"), threshold, files))
    texts = signed.join(firsts.drop("size"), ["key_a", "key_b"], "left")
    several = texts.groupBy("id").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low < high")
    same_id = texts.join(several.select("id"), "id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    components = connected_components(links.unionByName(same_id), "a", "b")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first_id", "id"))
    return texts.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "id", "n_shingles", component.alias("component_id")
    )
