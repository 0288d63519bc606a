"""Fill-in-the-middle examples and the filter audit against brute force.

All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from prodlens.llm.fill_in_middle import SkipList, fill_in_middle, restored_text
from prodlens.llm.filter_audit import FILTER_INTERACTIONS_SQL, audit_filters, filter_interactions, subset_survivors
from tests.oracle import assert_same, duck_for


def test_skip_list_finds_every_rank():
    r = np.random.default_rng(1)
    for n in (0, 1, 15, 16, 17, 256, 257, 5000):
        chars = r.integers(1, 9, n)
        units = SkipList(chars)
        expected = np.concatenate([[0], np.cumsum(chars)])
        assert [units.chars_before(rank) for rank in range(n + 1)] == expected.tolist()


def example(i, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    name = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    draws = [int(name[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    lengths = len(prefix), len(middle)
    if draws[3] % 100 < 20:
        return len(units), "spm", *lengths, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", *lengths, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_brute_force_and_can_be_undone(spark):
    r = random.Random(5)
    rows = [(None, "no id, still drawn"), (0, None), (1, ""), (2, "has <M> inside"), (3, "ab<P"), (3, "S>x<"), (3, "S>x<"), (4, "word " * 60_000)]
    rows += [(i, "".join(r.choice(["ab", "Z", " ", "\n", "é", "漢", "👍🏽", "<", "<P", "S>", "7"]) for _ in range(r.randint(1, 40)))) for i in range(5, 400)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, output string, n int")
    made = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    got = sorted((str(m.doc.doc_id), m.doc.text or "", (m.n, m.form, m.prefix_chars, m.middle_chars, m.output)) for m in made)
    assert got == sorted((str(i), t or "", example(i, t)) for i, t in rows)
    assert {m.form for m in made} == {"plain", "psm", "spm"}
    assert all(m.restored == (m.doc.text or "") and m.doc.output == "x" for m in made)
    assert fill_in_middle(docs.where("false")).count() == 0


def test_survivors_of_every_subset():
    cells = np.random.default_rng(2).integers(0, 50, (16, 2))
    left = subset_survivors(cells)
    for active in range(16):
        assert left[active].tolist() == cells[[c for c in range(16) if not c & active]].sum(axis=0).tolist()


def test_audit_by_hand(spark):
    """Ten rows fail neither filter, three only x, two only y and one both."""
    rows = [(False, None)] * 10 + [(True, False)] * 3 + [(False, True)] * 2 + [(True, True)]
    table = spark.createDataFrame([("p", *row) for row in rows], "part string, x boolean, y boolean")
    found = audit_filters(table, "part", {"X": F.col("x"), "Y": F.col("y")}, {}).orderBy("filter_order", "step").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("XY", 1, 12, 4, 0, 3, 7), ("XY", 2, 10, 2, 1, 2, 5), ("YX", 1, 13, 3, 0, 2, 5), ("YX", 2, 10, 3, 1, 3, 7),
    ]


def test_audit_of_odd_rows_matches_sql(spark, tmp_path):
    r = random.Random(3)
    texts = [None, "", " \n", "One", "a $ b", "SHOUTING " * 60, "x y z " * 30, " ".join(f"w{i}" for i in range(70))]
    texts += [" ".join(r.choice(["a", "B", "c|", "dé", "f"]) + str(r.randint(0, 60)) for _ in range(r.randint(40, 60))) for _ in range(20)]
    docs = [(None if i % 40 == 7 else i % 150, r.choice(texts), r.choice(["a", "b", "", None]), "x") for i in range(200)]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(0, 150, 2)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, part string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    con = duck_for(str(tmp_path / "none"))
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tmp_path}/{name}.parquet/*.parquet'")
    found = filter_interactions(spark, str(tmp_path))
    assert found.count() == 3 * 600
    assert_same(found, FILTER_INTERACTIONS_SQL, con)


def test_audit_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "part string, x boolean")
    assert audit_filters(rows, "part", {"X": F.col("x")}, {}).count() == 0
