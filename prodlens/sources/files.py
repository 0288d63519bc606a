"""Sinks and secondary sources: CSV extracts, JDBC reads.

Jobs that persist output write under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared, fault-tolerant
location.  Each run takes its own sub-folder, so no job ever deletes data it
did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# NULL is written as \N and an empty string as "", so a read-back tells them apart.
CSV_NULL = "\\N"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the session's checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder for job output"
        )
    return f"{base.rstrip('/')}/prodlens/{job}/{uuid.uuid4().hex}"


def export_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as a UTF-8 CSV extract with a header row.

    The extract is written by the executors in parallel (one file per partition);
    ``path`` is replaced, so a re-run never appends a second copy.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a CSV extract written by :func:`export_csv` back with a known schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table or query result over JDBC.

    With ``partition_column`` and bounds the read is split into ``num_partitions``
    range queries, one connection per partition, instead of one single-task read.
    A ``query`` is wrapped as a derived table so that it can be partitioned too.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) AS q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame], params: dict | None = None) -> DataFrame:
    """Run parameterised SQL over named tables.

    Tables are referenced as ``{name}`` in ``text`` and bound to DataFrames (no
    global temporary views, so concurrent jobs cannot clash); values are passed as
    ``:name`` parameter markers, never by string formatting, so they cannot change
    the query's structure.  The result is an ordinary lazy DataFrame that Catalyst
    optimises together with the tables' own plans.
    """
    return spark.sql(text, args=params or {}, **tables)
