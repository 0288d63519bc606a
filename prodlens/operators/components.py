"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.operators.funnels import checkpointed
from prodlens.session import ROWS_PER_TASK


def connected_components(links: DataFrame, a: str, b: str, max_rounds: int = 50) -> DataFrame:
    """One row ``(node, component)`` per linked node; the component is its smallest node.

    Each round first hangs a node's larger neighbours, then its smaller ones, onto the
    smallest node it knows, so the graph shrinks to stars in logarithmically many
    rounds.  A node with very many links only ever meets them in a minimum, which
    combines before the shuffle, and in a join that Spark can split.  NULL ends and
    links of a node to itself are ignored; an empty table gives an empty result.

    Between rounds every task hangs the nodes of its own links onto the smallest one that these
    lead to.  That saves most rounds if tasks have many links, so they are gathered into one
    partition to a core, or more for a very large graph.
    """
    cores = links.sparkSession.sparkContext.defaultParallelism
    links = _hung(_downward(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), cores)
    for _ in range(max_rounds):
        ends = links.select(F.col("u").alias("node"), "v").union(links.select("v", "v"))
        known = ends.groupBy("node").agg(F.min("v").alias("component"), F.max("v").alias("other"), F.count("*").alias("n"))
        unsettled, n_ends = known.agg(F.max(F.col("component") < F.col("other")), F.sum("n")).first()
        if not unsettled:  # every node knows one node only, and that one none but itself
            return known.select("node", "component")
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = links.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select("v", "m")
        links = _downward(larger.toDF("u", "v"))
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        smaller = links.join(least, "u").select("v", "m").union(least)
        links = _hung(_downward(smaller.toDF("u", "v")), max(cores, -(-n_ends // ROWS_PER_TASK)))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (
        links.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _hung(links: DataFrame, n_parts: int) -> DataFrame:
    """The links written in at most ``n_parts`` partitions, each node hung onto the smallest one in its task."""
    return checkpointed(links.coalesce(n_parts).mapInArrow(_onto_smallest, links.schema))


def _onto_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_PER_TASK:
            yield _stars(held)
            held = []
    if held:
        yield _stars(held)


def _stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Links from each node to the smallest one that the given links lead to."""
    ends = [np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in held]) for i in (0, 1)]
    nodes, place = np.unique(np.concatenate(ends), return_inverse=True)
    u, v = place[: len(ends[0])], place[len(ends[0]) :]
    least = np.arange(len(nodes))
    while (least[u] != least[v]).any():
        low = np.minimum(least[u], least[v])
        np.minimum.at(least, np.concatenate([least[u], least[v]]), np.concatenate([low, low]))
        while (least[least] != least).any():
            least = least[least]
    larger = np.flatnonzero(least != np.arange(len(nodes)))
    kind = held[0].schema.field(0).type
    return pa.RecordBatch.from_arrays([pa.array(nodes[i], kind) for i in (larger, least[larger])], ["u", "v"])
