"""Hard negatives against a search of all pairs. Vectors and labels are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from lodestar.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, vector string, positives int"


def made_up(count, size, seed=3):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.4) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(count):
        # A third of the rows share a label, and many vectors repeat.
        vector = [round(c + draw.gauss(0, 0.2), 2) for c in draw.choice(centres)]
        rows.append((i, rows[-1][1] if i % 11 == 5 else vector, draw.choice([0, 0, 1, 2, 3]), 1, "v", 2))
    return rows


def expected(rows, scale=256):
    usable = {r[0]: (np.floor(np.array(r[1], np.float32).astype(float) * scale).astype(int), r[2]) for r in rows if r[0] is not None and r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all()}
    out = set()
    for anchor in [i for i in usable if i % 10 == 0]:
        vector, label = usable[anchor]
        scored = sorted((-int(v @ vector), i, own) for i, (v, own) in usable.items() if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, s) for s, i, own in scored if own != label and 80 * -score <= 100 * -s <= 100 * -score][:5]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (i, s) in enumerate(fits, 1)}
    return out


def test_negatives_equal_a_full_search(spark):
    rows = made_up(600, 24)
    rows += [(601, None, 1, 1, "v", 2), (610, [1.0] * 23 + [None], 1, 1, "v", 2), (620, [float("inf")] * 24, 1, 1, "v", 2), (630, [0.5] * 24, None, 1, "v", 2), (None, [0.5] * 24, 1, 1, "v", 2), rows[0]]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(expected(rows)) > 500


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    rows = made_up(500, 5)
    table = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(mining, "ITEM_VALUES", 300)
    monkeypatch.setattr(mining, "ANCHOR_VALUES", 100)
    assert {tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()} == expected(rows)


def test_scores_are_exact_up_to_long_vectors():
    draw = np.random.default_rng(2)
    for size, largest in [(1, 3), (64, 300), (1500, 250), (40, 2**20), (3, 2**29)]:
        left, right = draw.integers(-largest, largest + 1, (7, size)), draw.integers(-largest, largest + 1, (9, size))
        left[0] = right[0] = largest
        primes = mining.primes_for(float(size) * largest**2)
        scores = mining.exact_scores(mining.remainders(left, primes), mining.remainders(right, primes), primes)
        assert (scores == left @ right.T).all()


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame(made_up(20, 3), SCHEMA)
    assert mining.hard_negatives(table, F.lit(False)).count() == 0
    assert mining.hard_negatives(table.where("false"), F.lit(True)).count() == 0
