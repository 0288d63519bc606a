"""Mixing sources to target weights, exactly and reproducibly.

Every source gets a share of the corpus by weight, up to a number of passes over its
documents.  A source's documents lie in a fixed random order; what it contributes is a
stretch of that order, repeated as often as needed, and cut into blocks.  The blocks of
all sources are then split in halves again and again until each half is an output shard.
Each split takes its half at random from the blocks of all sources together, so the
numbers per source follow the multivariate hypergeometric distribution and add up
exactly.  Documents are shuffled only within their shard.

Only native Spark operations are used.  Positions in a source's order come from sums
over 4096 hash cells per source, so a source with a third of all documents is spread
over as many groups as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.storage import settle

WORD = r"[^\x20\x09-\x0D]+"
FEW_SOURCES = 100_000


def words(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], passes: int) -> DataFrame:
    """Add each source's ``target`` to rows ``(source, source_size)``.

    Sources are weighted in code-point order, NULL last, the list of weights repeating.
    A target stops at ``passes`` times its source's size and what is left over is shared
    by weight among the others: sources fill up in the order of their limit per weight.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("limit_per_weight", "place")
    total, rest = Window.partitionBy(), by_limit.rowsBetween(0, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    first_below = F.when(F.col("level") < F.col("limit_per_weight"), F.struct("limit_per_weight", "place", "level"))
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * F.lit(float(passes)))
        .withColumn("limit_per_weight", F.col("most") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(total))
        .withColumn("level", (F.col("all_words") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("level", F.min(first_below).over(total)["level"])
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "place", "target", "all_words")
    )


def shard_blocks(sources: DataFrame, shards: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """Deal the blocks of all sources out to the shards: rows ``(place, block, shard)``.

    There are about ``shards * blocks_per_shard`` blocks however large the corpus is.
    """
    blocks = sources.where("n_blocks > 0").select("place", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"))
    blocks = blocks.withColumn("shard", F.lit(0))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "place", "block"), "place", "block"))
        left = drawn * 2 <= F.count("*").over(node)
        blocks = blocks.select("place", "block", (F.col("shard") * 2 + F.when(left, 0).otherwise(1)).alias("shard"))
    return blocks


def draw_mix(
    docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
    weights: tuple[int, ...] = (5, 2, 1), passes: int = 3, shards: int = 16, blocks_per_shard: int = 64, seed: int = 1,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per document and time that the mix takes it, or one with NULL ``shard`` if never.

    Returns ``doc`` (a struct of ``columns``, or of all those of ``docs``), ``size`` in words,
    ``source_size``, ``target`` (words of its source that the mix wants), ``shard`` and
    ``turn`` (its random place within the shard); ``nth`` tells rows with one id and source
    apart.  ``shards`` is a power of two.  A source's taken words miss its target by at most
    half a document.  A NULL source is a source; a NULL text has size 0, and texts of size 0
    go along with their neighbours in the order.  Rows that repeat an id are separate
    documents.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("doc"),
        F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("name"),
        words(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"),
    ).withColumn("cell", F.shiftrightunsigned("draw", 52).cast("int"))
    cells = settle(sized.groupBy("source", "name", "cell").agg(F.sum("size").alias("cell_size")))
    sources = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, passes)
    block_words = F.col("all_words") / (shards * blocks_per_shard)
    sources = sources.withColumn("n_blocks", F.coalesce(F.ceil(F.try_divide("target", block_words)), F.lit(0)).cast("int"))
    sources = settle(sources)
    in_order = Window.partitionBy("name").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        cells.withColumn("before_cell", F.coalesce(F.sum("cell_size").over(in_order), F.lit(0)))
        .join(sources.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"), "name")
        .select("name", "cell", "before_cell", "source_size", "target", "place", "n_blocks")
    )
    in_cell = Window.partitionBy("name", "cell").orderBy("draw", "size")
    earlier = in_cell.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.join(cells, ["name", "cell"])
        .withColumn("at", F.col("before_cell") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .withColumn("nth", F.row_number().over(in_cell))
        .withColumn("times", F.floor((F.col("target") - F.col("at") - F.col("size") / 2) / F.greatest("source_size", F.lit(1))) + 1)
        .withColumn("times", F.greatest(F.lit(0), F.least(F.lit(passes), "times")).cast("int"))
    )
    drawn = placed.withColumn("round", F.explode(F.sequence(F.lit(0), F.greatest(F.col("times") - 1, F.lit(0)))))
    word = F.col("round") * F.col("source_size") + F.col("at")
    block = F.least(F.floor(F.try_divide(word * F.col("n_blocks"), F.col("target"))), F.col("n_blocks") - 1)
    drawn = drawn.withColumn("block", F.when(F.col("times") > 0, F.coalesce(block, F.lit(0))).cast("int"))
    blocks = shard_blocks(sources.select("place", "n_blocks"), shards, blocks_per_shard, seed)
    if sources.count() <= FEW_SOURCES:  # each source adds a block at most to the fixed number
        blocks = F.broadcast(blocks)
    return drawn.join(blocks, ["place", "block"], "left").select(
        "doc", "size", "source_size", "target",
        F.when(F.col("times") > 0, F.coalesce("shard", F.lit(0))).alias("shard"),
        F.xxhash64("draw", "round", F.lit(seed)).alias("turn"), "nth",
    )


def mixed_documents(docs: DataFrame, shards: int = 16, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row each time a document is taken.

    Rows come by shard and in random order within it.  A shard is spread over as many
    partitions as its size needs, by random place, so none has to fit one task.
    """
    drawn = draw_mix(docs, shards=shards, **options).where("shard is not null")
    return drawn.repartition("shard", F.pmod("turn", F.lit(64))).sortWithinPartitions("shard", "turn").select("doc.*")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of all ``documents`` takes from each of them."""
    drawn = draw_mix(spark.read.parquet(f"{root}/documents.parquet"), columns=["doc_id", "source"])
    return (
        drawn.groupBy(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", F.col("doc.source").alias("source"), "nth")
        .agg((F.count("shard") * F.first("size")).alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards"))
        .drop("source", "nth")
    )
