"""Fill-in-the-middle examples: a text's middle is moved behind its suffix.

A text is cut at two places between its units, which are runs of ASCII letters and single
other characters.  Places are ranks among the units, so they have to be turned into
character positions.  An indexable skip list does that: its express lanes carry how many
units and how many characters each link passes, and a search goes down the lanes along
these widths.  The text itself is cut and put together by Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens.llm.text_arrays import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACING = 16
CODES = np.arange(256)
CUT = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first_cut", "second_cut")])
LETTER = ((CODES | 32) >= ord("a")) & ((CODES | 32) <= ord("z"))


class SkipList:
    """A sequence that is searched by rank.

    Texts don't change once they are read, so towers stand evenly instead of by chance:
    every ``SPACING``-th node of a lane also stands in the lane above.
    """

    def __init__(self, chars: np.ndarray):
        """``chars`` has the number of characters of each unit."""
        self.lanes = [(np.ones(len(chars), np.int64), chars)]
        while len(self.lanes[-1][0]) > SPACING:
            towers = np.arange(0, len(self.lanes[-1][0]), SPACING)
            self.lanes.append(tuple(np.add.reduceat(width, towers) for width in self.lanes[-1]))

    def chars_before(self, rank: int) -> int:
        """Number of characters in the first ``rank`` units."""
        node = chars = 0
        for unit_widths, char_widths in reversed(self.lanes):
            while node < len(unit_widths) and unit_widths[node] <= rank:
                rank -= int(unit_widths[node])
                chars += int(char_widths[node])
                node += 1
            node *= SPACING
        return chars


def unit_widths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each unit of consecutive UTF-8 texts, and for each text the number of its first unit."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    letter, first_byte = LETTER[data], (data & 0xC0) != 0x80
    begins = first_byte.copy()
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return np.add.reduceat(first_byte.astype(np.int64), starts), np.searchsorted(starts, offsets)


@F.arrow_udf(CUT)
def cut_positions(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text, and the characters before the cuts that two random numbers choose."""
    one, other = one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)
    found = []
    for block in text_blocks(texts):
        widths, edges = unit_widths(block.data, block.offsets)
        for row, (start, end) in enumerate(zip(edges.tolist(), edges[1:].tolist()), block.first_row):
            units, n = SkipList(widths[start:end]), end - start
            found.append((n, *sorted(units.chars_before(int(draw[row]) % (n + 1)) for draw in (one, other))))
    columns = np.array(found, np.int64).reshape(-1, 3)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.T], CUT.names)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """Turn documents into fill-in-the-middle examples.

    Returns ``doc`` (the row as it came), ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first) or ``plain`` (the text as it is, with NULL lengths).  Everything drawn
    depends on the seed and the id alone: rows that repeat an id are drawn alike, and a
    NULL id counts as an empty one.  A NULL text counts as empty; an empty text and one that
    holds a mark of its own stay plain.
    """
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc").getField(id_col).cast("string"), F.lit("")))
    draws = [F.conv(F.substring("draws", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (draws[2] % 100 >= 100 - plain_percent), "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    cut = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
        .withColumn("draws", F.sha2(name.cast("binary"), 256))
        .select("doc", form.alias("form"), cut_positions(text, draws[0], draws[1]).alias("cut"))
    )
    first, second = F.col("cut.first_cut"), F.col("cut.second_cut")
    prefix = F.substring(text, F.lit(1), first.cast("int"))
    middle = F.substring(text, (first + 1).cast("int"), (second - first).cast("int"))
    suffix = F.substring(text, (second + 1).cast("int"), F.length(text))
    return cut.select(
        "doc", F.col("cut.n").alias("n"), "form",
        F.when(F.col("form") != "plain", first).alias("prefix_chars"),
        F.when(F.col("form") != "plain", second - first).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the examples made from ``documents`` and of the texts restored from them."""
    examples = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return examples.select(
        F.col("doc.doc_id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
