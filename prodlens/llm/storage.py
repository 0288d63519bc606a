"""Cutting a plan's lineage in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from prodlens.session import ensure_checkpoint_dir


def settle(df: DataFrame, most_files: int | None = None) -> DataFrame:
    """Compute ``df`` once and continue from its files, which outlive any executor.

    Each partition becomes a file.  On a local or mounted disk Hadoop may start a process for each
    to set its permissions, which shares the executor's memory for a moment and can count as much
    again.  So a table of known size should say how many files are enough (see ``files_for``).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return (df.coalesce(most_files) if most_files else df).checkpoint(eager=True)


def files_for(df: DataFrame, n_values: int, values_per_file: int = 2_000_000) -> int:
    """Files for a table of ``n_values`` numbers: a few for each core, or more for a large table."""
    return max(4 * df.sparkSession.sparkContext.defaultParallelism, -(-n_values // values_per_file))
