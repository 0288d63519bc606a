"""Partitioned marts that are refreshed without a moment in which rows are missing.

New rows are written to a folder of their own.  They take effect by one small commit file that
names the new version of every partition they replace.  If a job dies before that file is there,
readers still see all earlier rows, and the next run starts from them; what the dead job wrote is
never read.  A mart has one writer at a time.  Replaced versions stay on disk until a retention
job removes folders below ``data`` that no partition uses any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens.session import tasks_for

COMMITS = "number long, partition_value string, version string"


def _commits(spark: SparkSession, path: str) -> DataFrame:
    """All commits; none before the first.  Any other failure is raised, since writing without
    the stored rows would lose them."""
    try:
        return spark.read.schema(COMMITS).parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMITS)


def _current(spark: SparkSession, path: str) -> list[Row]:
    """The version of each partition, one row per partition."""
    latest = _commits(spark, path).groupBy("partition_value").agg(F.max_by("version", "number").alias("version"))
    return latest.collect()


def read_mart(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """The mart's current rows; an empty table if nothing was written yet."""
    current = _current(spark, path)
    if not current:
        return spark.createDataFrame([], schema)
    versions = sorted({row.version for row in current})
    stored = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
        .option("basePath", f"{path}/data")
        .parquet(*[f"{path}/data/version={v}" for v in versions])
        .withColumn("partition_value", F.col(partition_col).cast("string"))
    )
    used = spark.createDataFrame(current, "partition_value string, version string")
    return stored.join(used, ["partition_value", "version"], "left_semi").select(*schema.names)


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, cluster_by: Sequence[str] = (), distinct: bool = False
) -> None:
    """Replace the partitions (values of ``partition_col``) that ``df`` has rows of, and keep all others.

    Rows are first range-partitioned by (``partition_col``, ``cluster_by``…), so each task
    writes few files while a large partition can still be split across tasks.  With ``distinct``,
    equal rows are written once; they share a range, so that takes no further shuffle.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    folder = f"{path}/data/version={version}"
    dealt = df.repartitionByRange(*tasks_for(spark, df.count()), partition_col, *cluster_by)
    (dealt.distinct() if distinct else dealt).write.partitionBy(partition_col).parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder).select(F.col(partition_col).cast("string").alias("partition_value")).distinct()
    last = _commits(spark, path).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    commit = written.select(F.lit(last + 1).cast("long").alias("number"), "partition_value", F.lit(version).alias("version"))
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")  # one file appears whole or not at all
