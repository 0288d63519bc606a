"""Token counts of the sections of documents.

A document is encoded once and whole, since tokens may span what lies between two
sections.  Each token's span of characters is then joined to the sections' spans.  A
token that crosses a boundary counts for the section that holds most of its characters,
and for the first of them if several hold as many.  So the sections of a document always
add up to its tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.byte_pairs import WORDS
from prodlens.llm.text_arrays import process_memo, text_blocks


LONG_BLANK = regex.compile(r"\p{White_Space}{100000,}+")


def read_ranks(path: str) -> bytes:
    """The rank file of a byte-level BPE vocabulary: a token in base 64 and its rank a line."""
    with open(path, "rb") as file:
        return file.read()


def encoding_for(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """This process's encoder for a rank file, and the number of bytes of each token."""
    memo = process_memo()
    if ("ranks", ranks) not in memo:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        sizes[list(table.values())] = [len(token) for token in table]
        memo["ranks", ranks] = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens={}), sizes
    return memo["ranks", ranks]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text.

    The library's split into words fails on very long white space.  Such a run is one word up to its
    last sign, which begins the next word, so the run can be encoded on its own.
    """
    ids, at = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:]) if at else encoding.encode_ordinary(text)


def attribute_tokens(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Number of tokens of each section, from the ascending ends of consecutive spans.

    Both start at 0, and the last section ends where the last token does.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    last = np.maximum(np.searchsorted(section_ends, token_ends, "left"), first)
    owner = np.minimum(first, len(section_ends) - 1)
    for token in np.flatnonzero(last > first):
        edges = np.clip(section_ends[first[token] : last[token] + 1], starts[token], token_ends[token])
        owner[token] = first[token] + np.diff(np.concatenate([[starts[token]], edges])).argmax()
    return np.bincount(owner, minlength=len(section_ends))


def count_section_tokens(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every line of every document, each line with the break that ends it.

    Returns ``id_col``, ``section`` (from 0), ``start`` and ``end`` (characters),
    ``n_tokens`` and ``doc_tokens``.  A NULL or empty text has one empty section without
    tokens.  Rows that repeat an id or have none are counted like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = encoding_for(ranks)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                texts = batch.column(1).slice(block.first_row, block.size).to_pylist()
                characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                rows, parts = [], []
                for i, text in enumerate(texts):
                    start, end = block.offsets[i], block.offsets[i + 1]
                    ends = np.append(np.flatnonzero(block.data[start:end] == 10) + 1, end - start)
                    ends = ends[:-1] if len(ends) > 1 and ends[-1] == ends[-2] else ends
                    tokens = np.cumsum(sizes[encode_text(encoding, text)]) if text else np.zeros(0, np.int64)
                    at = characters[start + tokens] - characters[start]
                    line_ends = characters[start + ends] - characters[start]
                    counts = attribute_tokens(at, line_ends) if len(tokens) else np.zeros(1, np.int64)
                    rows.append(len(ends))
                    parts.append((np.arange(len(ends)), np.append(0, line_ends[:-1]), line_ends, counts, np.full(len(ends), len(tokens))))
                owner = np.repeat(np.arange(block.first_row, block.first_row + block.size), rows)
                columns = [np.concatenate(p) for p in zip(*parts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), *(pa.array(c, pa.int64()) for c in columns)],
                    ["id", "section", "start", "end", "n_tokens", "doc_tokens"],
                )

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(run, "id long, section long, start long, end long, n_tokens long, doc_tokens long")
        .withColumnRenamed("id", id_col)
    )


def section_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of ``documents``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_section_tokens(spark.read.parquet(f"{root}/documents.parquet"), ranks)
