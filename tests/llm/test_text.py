"""Word arrays, quality counts, BPE, token counts: against plain Python or the real library.

All texts here are made up for the tests, some deliberately broken."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prodlens.llm import surrogates
from prodlens.llm.byte_pairs import Codec, decode_tokens, encode_texts, read_vocabulary
from prodlens.llm.quality_rules import judge_quality, text_counts
from prodlens.llm.text_arrays import text_blocks
from prodlens.llm.token_counts import attribute_tokens, count_section_tokens, read_ranks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [
    None, "", " ", "  a  b\n\n c ", "\n", "x", "it's we'll 'S", "<|endoftext|>", "a<|endoftext|> b <|endoftext|>", "日本語 テキスト 🙂🙂",
    "\x00\x1c a\x1c b\x85 c　d ²³ ½", "À́x \xa0q", "a" * 3000, "1234567890" * 20, "one two " * 40, "same line\nsame line\n\nsame line \n",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("size", [1, 7, 1 << 20])
def test_words_do_not_depend_on_the_blocks(size):
    found = []
    for block in text_blocks(pa.array(ODD), size):
        starts, ends = block.words
        edges = block.word_offsets
        found += [[bytes(block.data[a:b]).decode() for a, b in zip(starts[i:j], ends[i:j])] for i, j in zip(edges, edges[1:])]
    assert found == [WORD.findall(t or "") for t in ODD]


def counted(text):
    words, seen, repeated_lines = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            inside |= set(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(inside)


def test_quality_counts():
    r = random.Random(3)
    texts = ODD + ["".join(r.choice("ab c\n*|é") for _ in range(r.randint(0, 300))) for _ in range(300)]
    got = [tuple(int(v[i]) for v in text_counts(b).values()) for b in text_blocks(pa.array(texts), 500) for i in range(b.size)]
    assert got == [counted(t) for t in texts]


def test_encoding_is_that_of_the_library(vocabulary):
    codec, real, r = Codec(vocabulary), Tokenizer.from_str(vocabulary), random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(r.choice("aabbcc  \n\t'sdlre12é日🙂.,!|\x1c\xa0Àж²") for _ in range(r.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(r.choice("abcdefghijklmnopqrstuvwxyzetaoin") for _ in range(r.randint(0, 25))) for _ in range(3000)]
    for text in texts:
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == real.encode(text, add_special_tokens=False).ids, text
        assert codec.decode([packed]) == [text]


def test_round_trip_keeps_all_columns(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)] + [(None, "no id", "old")], "id long, text string, tokens string")
    back = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    assert back.columns == ["id", "text", "tokens", "decoded"]
    assert all(r.decoded == (r.text or "") for r in back.collect())
    assert encode_texts(docs.where("false"), vocabulary).count() == 0


def test_tokens_that_cross_a_boundary():
    # spans 0-3, 3-5, 5-9; the second token has one character on each side and stays with the first section
    assert attribute_tokens(np.array([3, 5, 9]), np.array([4, 6, 9])).tolist() == [2, 0, 1]
    assert attribute_tokens(np.array([10]), np.array([2, 7, 10])).tolist() == [0, 1, 0]


def test_sections_add_up(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    rows = count_section_tokens(docs, ranks).toPandas()
    assert set(rows.doc_id) == set(range(len(ODD)))
    for i, part in rows.sort_values("section").groupby("doc_id"):
        text = ODD[i] or ""
        assert part.n_tokens.sum() == part.doc_tokens.iloc[0]
        assert "".join(text[a:b] for a, b in zip(part.start, part.end)) == text
        assert all(text[a:b].count("\n") <= 1 for a, b in zip(part.start, part.end))


def test_quality_without_labels_and_without_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, "word " * 9), (None, " ".join(map(str, range(50))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted(r.kept for r in judge_quality(docs, labels).collect()) == [False, False, True]
    assert judge_quality(docs.where("false"), labels).count() == 0


def test_a_stand_in_stays_small_in_the_plan(spark):
    """Shared parts are computed once, not copied to each place, as the driver holds many such plans."""
    values = spark.createDataFrame([("phone", "+49 (30) 123-4567", 0)], "kind string, value string, attempt int")
    new = surrogates.stand_in(F.col("kind"), F.col("value"), F.col("attempt"), "a secret made up for the test")
    assert len(values.withColumn("new", new)._jdf.queryExecution().optimizedPlan().toString()) < 20_000
