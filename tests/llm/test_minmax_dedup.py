"""Min-max near-dedup against brute force.  All texts are made up for the tests."""

import random
from fractions import Fraction

import numpy as np
import pytest
from prodlens.llm.minmax_dedup import band_keys, band_shape, near_copy_components
from prodlens.llm.set_groups import similar_links


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame(
        [(None, "a b c"), (None, "a b c"), (5, "a b c"), (7, "a b c"), (7, "x y z"), (9, "x y z"), (9, "x y z")], "doc_id long, text string"
    )
    found = near_copy_components(docs, n=2).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found if r.doc_id) == [
        (5, 5, True), (7, 5, False), (7, 5, False), (9, 5, False), (9, 5, False),
    ]
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2
    assert near_copy_components(docs.where("false")).count() == 0


def test_bands_agree_as_often_as_the_similarity_says():
    r = np.random.default_rng(4)
    shared, own = r.integers(0, 1 << 63, 80, np.uint64), r.integers(0, 1 << 63, (2, 10), np.uint64)
    sets = np.concatenate([shared, own[0], shared, own[1]])
    keys = band_keys(sets, np.array([0, 90]), 4000, 1)
    agree = keys[0] == keys[1]
    for half in (agree[::2], agree[1::2]):  # smallest elements, largest elements
        assert abs(half.mean() - 0.8) < 0.04
    bands, length = band_shape(0.8, 10**6)
    assert bands % 2 == 0 and (1 - 0.8**length) ** bands <= 1e-6


def test_links_join_exactly_what_is_similar():
    sets = [np.arange(a, b) for a, b in [(0, 10), (1, 11), (2, 12), (30, 40), (50, 51)]]
    found = similar_links(sets, sets, Fraction(4, 5))
    part = list(range(10))
    for a, b in found:
        part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    assert part == [0, 0, 0, 3, 4] * 2
