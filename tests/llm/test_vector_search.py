"""Vector search against a sort of all inner products."""

import math
import random

import pytest

from shoplens.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, label int, part string, rank int"


def all_products(rows, every, k):
    whole = {
        (i, tuple(math.floor(256 * x) for x in v))
        for i, v in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for i, query in whole:
        if i % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(query, v, strict=True)), j) for j, v in whole if j != i and len(v) == len(query))
            found += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [0.25, 2.0**19])
def test_finds_the_highest_products(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "PART_ROWS", 90)
    rng = random.Random(5)
    centres = [[rng.gauss(0, scale) for _ in range(19)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, scale / 9) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(i, rows[100][1]) for i in range(300, 400)]
    rows += [(400, None), (401, []), (402, [1.0, None]), (403, [math.nan] * 19), (404, [math.inf] * 19), (None, rows[0][1])]
    rows += [(500, [1.0]), (501, [-1.0]), (502, [2.0]), rows[0]]
    table = spark.createDataFrame([(*row, 1, "x", 1) for row in rows], SCHEMA).repartition(4)
    assert sorted(map(tuple, vector_search.nearest(table, every=20, k=4).collect())) == all_products(rows, 20, 4)
    assert vector_search.nearest(table.limit(0)).collect() == []
