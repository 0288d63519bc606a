"""Repairing the roles of conversations and rendering them for chat training.

A legal conversation may open with a system turn and then alternates between user and
assistant, the user first.  Recorded ones break this.  The cheapest repair is found by
dynamic programming: a turn keeps its role or gets another one, joins the turn before it
if both have one role, and an empty turn is inserted where one is missing.

The best way through a stretch of turns depends on what comes before and after it only
through the role at its edges.  Long conversations are therefore cut into stretches: each
is summed up in a small table of costs, the tables of a conversation are joined, and each
stretch is then repaired on its own.  Stretches go by the turns' numbers; where many turns
share a number or have none, they are cut again by their position in the order.  No task
holds a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.storage import settle

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["system", "user", "assistant"]
RELABEL, UNKNOWN, MERGE, INSERT = 4.0, 1.0, 1.0, 3.0
STRETCH = 1000
CROWD = 10 * STRETCH  # turns; a stretch with more is cut by position
#: The order of turns within a stretch.
IN_ORDER = ["number", "code", "start", "text_hash"]
#: The first two signs of a mark that tells turns apart when a chat is tokenized.
CONTROL_MARK = r"<\|(?=\w+\|>)"
#: Which role may follow which, the start included.
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def _steps() -> tuple[np.ndarray, dict[tuple[int, int], list[int]]]:
    """Cost of going from role to role, by the role on record, and the empty turns between.

    The first index is the recorded role (0 if unknown), then come the role before and the
    role given.
    """
    costs, empty = np.full((4, 4, 4), np.inf), {}
    for before in range(4):
        for given in (SYSTEM, USER, ASSISTANT):
            ways = [[]] if (before, given) in LEGAL else [[m] for m in (USER, ASSISTANT) if {(before, m), (m, given)} <= LEGAL]
            join = before == given
            if not join and not ways:
                continue
            empty[before, given] = [] if join else ways[0]
            step = MERGE if join else INSERT * len(ways[0])
            for recorded in range(4):
                costs[recorded, before, given] = step + (0 if recorded == given else RELABEL if recorded else UNKNOWN)
    return costs, empty


COSTS, EMPTY = _steps()


def through(roles: list[int]) -> np.ndarray:
    """Least cost of a stretch of recorded roles, by the role before it and its last role."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role][None]).min(axis=1)
    return total


def best_path(tables: list[np.ndarray], before: int, after: int | None = None) -> list[int]:
    """The role after each step of a chain of cost tables; of equal ways the first role wins."""
    costs, back = np.where(np.arange(4) == before, 0.0, np.inf), []
    for table in tables:
        ways = costs[:, None] + table
        back.append(ways.argmin(axis=0))
        costs = ways.min(axis=0)
    path = [int(costs.argmin()) if after is None else after]
    for came_from in reversed(back[1:]):
        path.append(int(came_from[path[-1]]))
    return path[::-1]


def _grouped(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of sorted batches by their first columns; one group at a time is held."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:n_keys] != key:
                if rows:
                    yield key, rows
                key, rows = row[:n_keys], []
            rows.append(row[n_keys:])
    if rows:
        yield key, rows


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def cut_crowded(rows: DataFrame) -> DataFrame:
    """Add ``cut`` and ``position``: 0 in most stretches, else pieces of ``STRETCH`` turns at most.

    A crowded stretch is dealt over tasks by ranges of its order, so that none sorts it all.
    There is at most one for every ``CROWD`` turns.
    """
    rows = rows.withColumns({"start": F.left("text", F.lit(100)), "text_hash": F.xxhash64("text")})
    crowded = settle(rows.groupBy("conv", "stretch").count().where(F.col("count") > CROWD).select("conv", "stretch"))
    whole = lambda df: df.withColumn("cut", F.lit(0).cast("long")).withColumn("position", F.lit(0).cast("long"))
    if crowded.isEmpty():
        return whole(rows)
    r, c = rows.alias("r"), F.broadcast(crowded).alias("c")
    same = F.col("r.conv").eqNullSafe(F.col("c.conv")) & (F.col("r.stretch") == F.col("c.stretch"))
    keys = ["conv", "stretch", *IN_ORDER, "row"]
    dealt = (
        r.join(c, same, "left_semi").withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row")
        .withColumn("position", F.monotonically_increasing_id())
    )
    dealt = settle(dealt.withColumn("cut", F.floor(F.col("position") / STRETCH)))
    return whole(r.join(c, same, "left_anti")).unionByName(dealt)


def format_chats(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per recorded turn, with its repaired role and its piece of the rendered chat.

    Returns ``conv_id``, ``turn``, ``recorded_role``, ``role``, ``action`` (``keep``,
    ``relabel``, ``merge`` or ``relabel and merge``), ``n_inserted`` (empty turns put before
    it) and ``rendered``.  The pieces of a conversation, in order of ``stretch`` and ``place``, are the whole
    chat.  Turns are ordered by number, unnumbered ones last, then by role, the text's first 100
    characters and its hash; repeated ones are kept and merge.  Control marks inside a text, such as
    ``<|im_end|>``, are broken up by a blank after the first sign, so that no text can open a turn.  An unknown or NULL role is cheap to relabel, a NULL text is
    empty, and turns with a NULL conversation form one.  Other columns are ignored.
    """
    number = F.col(turn_col).cast("long")
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv"), F.coalesce(F.floor(number / STRETCH), F.lit(1 << 60)).alias("stretch"),
        F.coalesce(number, F.lit((1 << 63) - 1)).alias("number"),
        F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim(F.col(role_col)))), F.lit(0)).cast("int").alias("code"),
        F.col(role_col).alias("recorded"), F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), CONTROL_MARK, "< |").alias("text"),
    )
    rows = cut_crowded(rows)
    order = ["conv", "stretch", "cut", "position", *IN_ORDER]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((*key, through([r[1] for r in rows]).ravel().tolist()) for key, rows in _grouped(batches, 3))
        schema = pa.schema([("conv", pa.int64()), ("stretch", pa.int64()), ("cut", pa.int64()), ("costs", pa.list_(pa.float64()))])
        yield from _batches(found, schema)

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for (conv,), rows in _grouped(batches, 1):
                path = best_path([np.array(costs).reshape(4, 4) for *_, costs in rows], START)
                for i, (stretch, cut, _) in enumerate(rows):
                    yield conv, stretch, cut, path[i - 1] if i else START, path[i], i == len(rows) - 1

        schema = pa.schema([("conv", pa.int64()), ("stretch", pa.int64()), ("cut", pa.int64()), ("before", pa.int32()), ("after", pa.int32()), ("final", pa.bool_())])
        yield from _batches(found(), schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for (conv, stretch, _), rows in _grouped(batches, 3):
                before, after, final, first = rows[0][4:]
                path = best_path([COSTS[r[1]] for r in rows], before, after)
                for i, (number, code, text, recorded, *_) in enumerate(rows):
                    role = path[i]
                    merged = before == role
                    between = EMPTY[before, role]
                    piece = "\n" if merged else "" if before == START else "<|im_end|>\n"
                    piece += "".join(f"<|im_start|>{ROLES[m - 1]}\n<|im_end|>\n" for m in between)
                    piece += text if merged else f"<|im_start|>{ROLES[role - 1]}\n{text}"
                    piece += "<|im_end|>\n" if final and i == len(rows) - 1 else ""
                    action = " and ".join(["relabel"] * (code != role) + ["merge"] * merged) or "keep"
                    place = None if number == (1 << 63) - 1 else number
                    yield conv, place, first + i, stretch, recorded, ROLES[role - 1], action, len(between), piece
                    before = role

        yield from _batches(found(), pa.schema([
            ("conv_id", pa.int64()), ("turn", pa.int64()), ("place", pa.int64()), ("stretch", pa.int64()), ("recorded_role", pa.string()),
            ("role", pa.string()), ("action", pa.string()), ("n_inserted", pa.int32()), ("rendered", pa.string()),
        ]))

    sorted_turns = rows.repartition("conv", "stretch", "cut").sortWithinPartitions(*order)
    tables = sorted_turns.select("conv", "stretch", "cut", "number", "code").mapInArrow(sum_up, "conv long, stretch long, cut long, costs array<double>")
    edges = settle(
        tables.repartition("conv").sortWithinPartitions("conv", "stretch", "cut")
        .mapInArrow(join_up, "conv long, stretch long, cut long, before int, after int, final boolean")
    )
    same = F.col("r.conv").eqNullSafe(F.col("e.conv")) & (F.col("r.stretch") == F.col("e.stretch")) & (F.col("r.cut") == F.col("e.cut"))
    joined = rows.alias("r").join(edges.alias("e"), same)
    return (
        joined.select("r.conv", "r.stretch", "r.cut", "number", "code", "text", "recorded", "before", "after", "final", "position", "start", "text_hash")
        .repartition("conv", "stretch", "cut").sortWithinPartitions(*order).drop("start", "text_hash")
        .mapInArrow(repair, "conv_id long, turn long, place long, stretch long, recorded_role string, role string, action string, n_inserted int, rendered string")
    )


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """All ``conversations`` with legal roles, rendered turn by turn."""
    return format_chats(spark.read.parquet(f"{root}/conversations.parquet"))
