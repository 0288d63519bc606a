"""What each quality filter removes, by itself and together with the others.

How much a filter removes depends on the filters before it.  To see every order, documents
are first counted in cells, one for each set of filters that they fail.  A walk through all
subsets of filters in Gray-code order then switches one filter at a time: each cell counts
the active filters that it fails, and the cells whose counter leaves or returns to zero
change the number of survivors.  The survivors of each subset are kept, and any step of any
order is the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens.llm.storage import settle
from prodlens.llm.text_arrays import repeats_of_earlier, text_blocks

FEW_WORDS, FEW_DISTINCT_PERCENT, MANY_CAPITALS_PERCENT = 50, 65, 5
CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))


def subset_survivors(cells: np.ndarray) -> np.ndarray:
    """Rows left by each subset of filters; both arrays are indexed by a bit per filter.

    ``cells`` has one row of tallies for each set of failed filters.
    """
    sets = np.arange(len(cells))
    active_failures = np.zeros(len(cells), np.int64)
    survivors, running, active = np.empty_like(cells), cells.sum(axis=0), 0
    survivors[0] = running
    for step in range(1, len(cells)):
        switched = step & -step
        active ^= switched
        failing = (sets & switched) > 0
        if active & switched:
            running = running - cells[failing & (active_failures == 0)].sum(axis=0)
            active_failures += failing
        else:
            active_failures -= failing
            running = running + cells[failing & (active_failures == 0)].sum(axis=0)
        survivors[active] = running
    return survivors


def audit_filters(rows: DataFrame, part: str, filters: dict[str, Column], tallies: dict[str, Column]) -> DataFrame:
    """Effect of each filter at each step of every order, per value of ``part``.

    ``filters`` has a one-letter name and the condition of failing for each filter;
    ``tallies`` names conditions whose rows are also counted when removed.  NULL conditions
    count as false.  An empty table gives an empty result; the number of orders grows with
    the factorial of the number of filters, so there should be few.
    """
    names, extra = list(filters), list(tallies)
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())]
    counted = rows.groupBy(F.col(part).alias("part"), sum(bits[1:], bits[0]).alias("cell")).agg(
        F.count("*").alias("rows"), *[F.count(F.when(c, 1)).alias(n) for n, c in tallies.items()]
    )
    cells = counted.groupBy("part").agg(
        F.collect_list(F.array(F.col("cell").cast("long"), "rows", *extra)).alias("cells")  # at most one for each set of filters
    )
    orders = list(permutations(range(len(names))))
    used = np.array(orders).ravel()
    after = np.cumsum(1 << np.array(orders), axis=1).ravel()
    before = after - (1 << used)
    everything = (1 << len(names)) - 1
    steps = pd.DataFrame({
        "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], len(names)),
        "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
    })

    def audited(name: str, found: list[np.ndarray]) -> pd.DataFrame:
        table = np.zeros((everything + 1, 1 + len(extra)), np.int64)
        for cell, *counts in found:
            table[cell] = counts
        left = subset_survivors(table)
        removed = left[before] - left[after]
        count = left[:, 0]
        failing = count[0] - count[1 << used]
        in_all_orders = np.array([removed[used == i, 0].sum() for i in range(len(names))])
        columns = {
            "kept": count[after], "removed": removed[:, 0], "redundant": failing - removed[:, 0],
            "unique_fails": count[everything - (1 << used)] - count[everything],
            **{f"{n}_lost": removed[:, 1 + i] for i, n in enumerate(extra)},
            "shapley": in_all_orders[used],
        }
        return steps.assign(part=name, **columns)[["part", *steps.columns, *columns]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, found in zip(batch["part"], batch["cells"]):
                yield audited(name, found)

    lost = "".join(f"{n}_lost long, " for n in extra)
    return cells.mapInPandas(
        run, f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, {lost}shapley long"
    )


@F.arrow_udf(T.IntegerType())
def text_failures(texts: pa.Array) -> pa.Array:
    """A bit for each failure of a text: few words, repeated words, many capitals, symbols."""
    found = [np.zeros(0, np.int64)]
    for block in text_blocks(texts):
        n_words = np.diff(block.word_offsets)
        again, _ = repeats_of_earlier(block.word_owner, block.word_hashes())
        distinct = n_words - np.bincount(block.word_owner[again], minlength=block.size)
        n_chars = block.per_text((block.data & 0xC0) != 0x80)
        failures = [
            n_words < FEW_WORDS,
            100 * distinct < FEW_DISTINCT_PERCENT * n_words,
            100 * block.per_text(CAPITAL[block.data]) > MANY_CAPITALS_PERCENT * n_chars,
            block.per_text(SYMBOL[block.data]) > 0,
        ]
        found.append(sum(f.astype(np.int64) << i for i, f in enumerate(failures)))
    return pa.array(np.concatenate(found), pa.int32())


def repeats(rows: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """Add ``repeats``: does a row with a smaller id have the same digest?

    The first id of each digest is joined by digest and id, so copies of one text spread
    over all tasks.  A row without an id repeats nothing and is repeated by nothing.
    """
    firsts = rows.where(F.col(id_col).isNotNull()).groupBy(F.col(digest_col).alias("first_digest")).agg(F.min(id_col).alias("first_id"))
    found = rows.join(firsts, (F.col(digest_col) == F.col("first_digest")) & (F.col(id_col) == F.col("first_id")), "left")
    return found.withColumn("repeats", F.col(id_col).isNotNull() & F.col("first_id").isNull()).drop("first_digest", "first_id")


def audit_text_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """Audit five filters on documents: few words (A), repeated words (B), many capitals (C),
    symbols (D) and copies of a document with a smaller id (E).

    ``labels`` tells by id which documents are good (``quality`` = 1) and which ``toxic``.  A
    NULL text counts as empty, a NULL part as an empty name.  Texts are read once and go on
    as a digest; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    facts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        text_failures(text).alias("failures"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = repeats(settle(facts), "id", "digest").join(marks, "id", "left")
    failed = {name: F.col("failures").bitwiseAND(F.lit(1 << i)) > 0 for i, name in enumerate("ABCD")}
    return audit_filters(judged, "part", failed | {"E": F.col("repeats")}, {"good": F.col("good"), "toxic": F.col("toxic")})


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters on ``documents`` remove in every order, per source."""
    return audit_text_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
failed AS (
  SELECT part, doc_id,
    CAST(len(words) < 50 AS INT)
    + 2 * CAST(100 * len(list_distinct(words)) < 65 * len(words) AS INT)
    + 4 * CAST(100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) AS INT)
    + 8 * CAST(regexp_matches(text, '[#$%&*|]') AS INT)
    + 16 * CAST(coalesce(min(doc_id) OVER (PARTITION BY text) < doc_id, false) AS INT) AS cell FROM texts),
cells AS (
  SELECT part, cell, count(*) AS n, count(*) FILTER (WHERE quality = 1) AS good, count(*) FILTER (WHERE toxic = 1) AS toxic
  FROM failed LEFT JOIN labels USING (doc_id) GROUP BY 1, 2),
letters(l) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5),
steps AS (
  SELECT filter_order, CAST(s.step AS INT) AS step, 1 << (ascii(filter_order[s.step]) - 65) AS own,
    coalesce(list_sum([1 << (ascii(filter_order[j]) - 65) FOR j IN range(1, s.step)]), 0)::INT AS earlier
  FROM orders, generate_series(1, 5) AS s(step)),
counted AS (
  SELECT part, filter_order, step, own,
    sum(CASE WHEN cell & (own | earlier) = 0 THEN n ELSE 0 END) AS kept,
    sum(CASE WHEN cell & own <> 0 AND cell & earlier = 0 THEN n ELSE 0 END) AS removed,
    sum(CASE WHEN cell & own <> 0 AND cell & earlier <> 0 THEN n ELSE 0 END) AS redundant,
    sum(CASE WHEN cell = own THEN n ELSE 0 END) AS unique_fails,
    sum(CASE WHEN cell & own <> 0 AND cell & earlier = 0 THEN good ELSE 0 END) AS good_lost,
    sum(CASE WHEN cell & own <> 0 AND cell & earlier = 0 THEN toxic ELSE 0 END) AS toxic_lost
  FROM cells, steps GROUP BY 1, 2, 3, 4)
SELECT part, filter_order, step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
  unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
  CAST(sum(removed) OVER (PARTITION BY part, own) AS BIGINT) AS shapley
FROM counted
"""
