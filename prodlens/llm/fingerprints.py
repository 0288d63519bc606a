"""SimHash fingerprints of documents, and the search for close ones.

Every word of a text votes for the bits of its hash, long words with more weight than
short ones; a bit of the fingerprint is set if most of the weight is for it.  Similar
texts therefore have fingerprints that differ in few of their 64 bits.

The votes are counted by an ordinary aggregation.  Four counters of 16 bits share a
long: shifted by i and masked, a hash shows its bits i, i + 16, i + 32 and i + 48 in the
lowest places of the four.  Texts are counted in stretches short enough for that.

Fingerprints within a Hamming radius are found through tables keyed by some of the
bits: differences can touch only so many blocks of bits, and the others agree.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.storage import settle

LANES = 0x0001000100010001
MOST_WEIGHT = 15
STRETCH = 2048  # words; times MOST_WEIGHT, this fits 15 bits


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def simhash(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys`` and the ``fingerprint`` (long) of the text; rows with equal keys count as one text.

    A text without words, or NULL, has fingerprint 0.
    """
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+")
    votes = texts.select(*keys, F.posexplode(words).alias("place", "word"))
    long_word = F.length("word") - 3
    weight = F.when(F.col("word") == "", 0).otherwise(F.greatest(F.lit(1), F.least(F.lit(MOST_WEIGHT), long_word * 2)))
    votes = votes.select(
        *keys, F.floor(F.col("place") / STRETCH).alias("stretch"), F.xxhash64("word").alias("hash"), weight.cast("long").alias("weight")
    )
    lanes = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"lane{i}") for i in range(16)]
    counted = votes.groupBy(*keys, "stretch").agg(F.sum("weight").alias("weight"), *lanes)
    bits = [
        F.sum(F.shiftrightunsigned(f"lane{i % 16}", i // 16 * 16).bitwiseAND(F.lit(0xFFFF))).alias(f"bit{i}") for i in range(64)
    ]
    summed = counted.groupBy(*keys).agg(F.sum("weight").alias("weight"), *bits)
    fingerprint = F.lit(0).cast("long")
    for i in range(64):
        fingerprint = fingerprint.bitwiseOR(F.when(F.col(f"bit{i}") * 2 > F.col("weight"), F.lit(_signed(1 << i))).otherwise(F.lit(0)).cast("long"))
    return summed.select(*keys, fingerprint.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def close_fingerprints(queries: DataFrame, all_prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``(query, found)`` of fingerprints that differ in at most ``radius`` bits.

    Both tables have distinct longs in ``fingerprint``.  The 64 bits form ``2 * radius``
    blocks, of which ``radius`` at least agree in such a pair; there is a table for each
    choice of as many blocks.  A pair is reported by the first table that has it only.
    """
    n = 2 * radius
    edges = [64 * i // n for i in range(n + 1)]
    masks = [_signed((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    tables = []
    for chosen in combinations(range(n), radius):
        kept = 0
        for i in chosen:
            kept |= masks[i]
        skipped = [masks[i] for i in range(chosen[-1]) if i not in chosen]
        tables.append(F.struct(F.lit(_signed(kept & (1 << 64) - 1)).cast("long").alias("mask"), F.array(*[F.lit(m).cast("long") for m in skipped]).cast("array<long>").alias("skipped")))
    entries = [
        df.select(F.col("fingerprint").alias(name), F.posexplode(F.array(*tables)).alias("table", "by")).select(
            name, "table", F.col(name).bitwiseAND(F.col("by.mask")).alias("key"), *extra
        )
        for df, name, extra in ((queries, "query", [F.col("by.skipped").alias("skipped")]), (all_prints, "found", []))
    ]
    apart = F.col("query").bitwiseXOR(F.col("found"))
    return entries[0].alias("q").join(
        entries[1].alias("f"),
        (F.col("q.table") == F.col("f.table")) & (F.col("q.key") == F.col("f.key")) & (F.bit_count(apart) <= radius)
        & F.forall("skipped", lambda mask: apart.bitwiseAND(mask) != 0),
    ).select("query", "found")


def with_next(docs: DataFrame, id_col: str, text_col: str, ranges: int) -> DataFrame:
    """Rows ``(id, text, next_id, next_text)``: each document and the one with the next id.

    The first follows the last.  Ids are dealt into ``ranges`` of about equal size, so no
    task sorts them all; the first document of each range is also put behind the range
    before it.  Rows without an id come before the others of the first range.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = docs.agg(F.percentile_approx("id", shares, 10_000)).first()[0] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>")
    dealt = docs.withColumn("range", F.size(F.filter(cuts, lambda c: c < F.col("id"))))
    every = Window.orderBy("range")
    firsts = dealt.groupBy("range").agg(F.min("id").alias("first_id"))
    firsts = firsts.select(
        "range", F.coalesce(F.lead("first_id").over(every), F.first("first_id").over(every)).alias("follower")
    )
    behind = docs.join(F.broadcast(firsts), F.col("id") == F.col("follower")).select("id", "text", "range", F.lit(1).alias("behind"))
    in_range = Window.partitionBy("range").orderBy("behind", "id", F.length("text"), F.xxhash64("text"))
    return (
        dealt.withColumn("behind", F.lit(0)).unionByName(behind)
        .select("id", "text", "behind", F.lead("id").over(in_range).alias("next_id"), F.lead("text").over(in_range).alias("next_text"))
        .where("behind = 0").drop("behind")
    )


def fingerprint_report(spark: SparkSession, root: str, radius: int = 3) -> DataFrame:
    """Fingerprints of ``documents`` and how far they follow an edit of the text.

    The edit replaces the last quarter of a text by the start of the next document's.
    ``n_close`` counts, for ids divisible by 100, the documents within the radius of
    theirs, itself included.  Rows that repeat an id are reported one by one.
    """
    ranges = min(1000, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = with_next(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", "text", ranges)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - quarter), F.substr("next_text", F.lit(1), quarter))
    docs = docs.select("id", "next_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
    docs = docs.withColumn("row", F.monotonically_increasing_id())
    both = docs.select(
        "row", "id", "next_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    keys = ["row", "id", "next_id", "n_chars", "edited_sha256"]
    prints = (
        simhash(both, [*keys, "version"], "text")
        .groupBy(*keys)
        .agg(F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("own"), F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("changed"))
    )
    prints = settle(prints)
    following = prints.groupBy("id").agg(F.min("own").alias("following")).withColumnRenamed("id", "next_id")
    distinct = prints.groupBy(F.col("own").alias("fingerprint")).agg(F.count("*").alias("n"))
    queries = prints.where("id % 100 = 0").select(F.col("own").alias("fingerprint")).distinct()
    close = (
        close_fingerprints(queries, distinct.select("fingerprint"), radius)
        .join(distinct.withColumnRenamed("fingerprint", "found"), "found")
        .groupBy(F.col("query").alias("own")).agg(F.sum("n").alias("n_close"))
    )
    as_text = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return prints.join(following, "next_id", "left").join(close, "own", "left").select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
        as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        F.coalesce(likeness(F.col("own"), F.col("following")), F.lit(0.0)).alias("near_next"),
        F.when(F.col("id") % 100 == 0, F.col("n_close")).alias("n_close"),
    )
