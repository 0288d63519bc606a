"""Idempotent upsert of streaming aggregates into a partitioned mart.

In update mode a micro-batch carries the current, complete value of every key
it changed.  Merging it means: for each partition the batch touches, keep the
stored rows whose keys the batch does not carry, add the batch rows, and
replace exactly those partitions in one commit.  A job that dies on the way leaves
the mart as it was, and re-running the same batch produces the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.sources.marts import read_mart, replace_partitions


def upsert_partitions(batch: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> None:
    """Replace rows of ``batch``'s keys in the mart at ``path``, rewriting only the
    partitions (values of ``partition_col``) that the batch touches.

    The batch is computed once and kept until its partitions are written."""
    batch = batch.persist()
    try:
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        if touched:
            stored = read_mart(batch.sparkSession, path, batch.schema, partition_col).where(F.col(partition_col).isin(touched))
            marks = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
            kept = stored.join(marks, [stored[k].eqNullSafe(marks[f"_k_{k}"]) for k in keys], "left_anti")
            replace_partitions(kept.unionByName(batch), path, partition_col, cluster_by=keys)
    finally:
        batch.unpersist()


def add_new_rows(batch: DataFrame, path: str, partition_col: str, cluster_by: Sequence[str]) -> DataFrame:
    """Add those rows of ``batch`` that the mart at ``path`` lacks, each once, and return the
    rows of all partitions that the batch touches.  Only these are rewritten.

    The batch is read again for each step, so it should come straight from its source."""
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]

    def stored() -> DataFrame:
        return read_mart(batch.sparkSession, path, batch.schema, partition_col).where(F.col(partition_col).isin(touched))

    if touched:
        replace_partitions(stored().unionByName(batch), path, partition_col, cluster_by, distinct=True)
    return stored()


def source_glob(root: str, name: str) -> str:
    """A stream source path for table ``name`` under ``root`` that works whether the
    table is a single Parquet file or a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"
