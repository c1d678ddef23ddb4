"""Blocks of queries that the items stream past: how often rows are shuffled, and ties."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lodestar.functions.vectors import scale_to_unit
from lodestar.operators.intake import parse_requests
from lodestar.operators.scoring import ITEMS_PER_BLOCK, QUERIES_PER_BLOCK, _layout, _Unseen, named_top_k, top_k, unseen_top_k
from lodestar.plans import recommend
from tests.tables import write_tables


def test_items_are_shuffled_once_for_each_core():
    blocks = (QUERIES_PER_BLOCK, ITEMS_PER_BLOCK)
    assert _layout(1_450_000, 1_000_000, 12, *blocks) == (12, 1)
    assert _layout(145_000, 100_000, 12, *blocks) == (12, 1)


def test_few_queries_do_not_multiply_the_items():
    assert _layout(256, 1_000_000, 12, QUERIES_PER_BLOCK, ITEMS_PER_BLOCK) == (1, 12)


def _rows(seed: int, n: int):
    """Unit vectors, many of them copies and some zero."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(40, 8))
    base /= np.linalg.norm(base, axis=1)[:, None]
    base[:2] = 0
    return base[rng.integers(0, 40, n)]


def _expected(asked, k, items, own=False):
    found = set()
    for qid, (query, most) in enumerate(zip(asked, k)):
        best = sorted((-round(float(query @ v), 6) + 0.0, iid) for iid, v in enumerate(items) if not own or iid != qid)
        found |= {(qid, rank, iid) for rank, (_, iid) in enumerate(best[:most], 1)}
    return found


def test_both_sides_are_shuffled_once_whatever_the_number_of_blocks(spark):
    vectors = spark.createDataFrame([(n, v.tolist(), 3) for n, v in enumerate(_rows(2, 400))], "id long, vec array<double>, k int")
    q, i = vectors.withColumnRenamed("id", "qid"), vectors.select(F.col("id").alias("iid"), "vec")
    found = top_k(q, i, dim=8, queries_per_block=10, max_queries=400, max_items=400)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # No side is multiplied before its shuffle: 40 blocks meet all items by pairs of partitions.
    assert "Generate explode" not in plan and "Cross" in plan
    assert found.count() == 1200


def test_stored_vectors_score_as_their_unit_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(n, v.tolist(), 7) for n, v in enumerate(rng.normal(size=(300, 32)) * rng.integers(0, 9, (300, 1)))]
    stored = spark.createDataFrame(rows, "id long, vec array<float>, k int")
    unit = stored.withColumn("vec", scale_to_unit("vec"))

    def found(v):
        return {tuple(r) for r in top_k(v.withColumnRenamed("id", "qid"), v.select(F.col("id").alias("iid"), "vec"), max_queries=300, max_items=300).collect()}

    assert found(stored) == found(unit) and len(found(unit)) == 2100


def test_requests_and_items_reach_the_scorer_as_they_are_stored(spark):
    t = recommend.Tables(spark, write_tables(spark, {}))
    asked = recommend.scoring_queries(parse_requests(t.requests), t.query_vectors)
    items = recommend.scoring_items(t.tracks, t.track_vectors)
    assert {dict(rows.dtypes)["vec"] for rows in (asked, items)} == {"array<float>"}


def test_hits_get_the_columns_of_their_items_without_a_shuffle(spark):
    items = _rows(4, 900)
    k = [n % 9 for n in range(49)] + [1000]
    i = spark.createDataFrame([(n, v.tolist(), f"title {n}" if n % 5 else None) for n, v in enumerate(items)], "iid long, vec array<double>, title string")
    q = spark.createDataFrame([(n, items[n].tolist(), m) for n, m in enumerate(k)], "qid long, vec array<double>, k int")
    for options in ({"max_queries": 50, "max_items": 900}, {"items_per_block": 200, "queries_per_block": 9}):
        found = named_top_k(q, i, dim=8, **options)
        rows = found.collect()
        assert {(r.qid, r.rank, r.iid) for r in rows} == _expected(items[:50], k, items) and len(rows) == sum(min(m, 900) for m in k)
        assert all(r.title == (f"title {r.iid}" if r.iid % 5 else None) for r in rows)


def test_cards_do_not_join_the_hits_to_the_catalogue(spark):
    plan = recommend.recommend_with_cards(spark, write_tables(spark, {}))._jdf.queryExecution().optimizedPlan().toString()
    # The hits are made above all joins but the one that pairs blocks.
    assert "Join" not in plan.split("MapInArrow")[0]


def test_seen_items_are_left_out_by_the_scorer(spark):
    rng = np.random.default_rng(5)
    items = _rows(5, 700)
    seen = [sorted(rng.choice(700, size, replace=False).tolist()) for size in (0, 3, 650, 695, 700, *range(300, 340))]
    i = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(items)], "iid long, vec array<double>")
    q = spark.createDataFrame([(n, items[n].tolist(), 10, s) for n, s in enumerate(seen)], "qid long, vec array<double>, k int, seen array<long>")
    expected = set()
    for n, s in enumerate(seen):
        left = sorted((-round(float(items[n] @ v), 6) + 0.0, iid) for iid, v in enumerate(items) if iid not in set(s))
        expected |= {(n, rank, iid) for rank, (_, iid) in enumerate(left[:10], 1)}
    for options in ({}, {"chunk": 60}, {"items_per_block": 200, "queries_per_block": 9, "chunk": 64}):
        assert {(r.qid, r.rank, r.iid) for r in unseen_top_k(q, i, dim=8, **options).collect()} == expected


def test_the_scorer_keeps_ten_items_of_a_user_who_has_seen_many():
    ids, rng = np.arange(5000), np.random.default_rng(6)
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(rng.normal(size=5000 * 8)), 8).cast(pa.list_(pa.float64()))
    asked = pa.record_batch({"id": [1], "vec": vectors[:1], "k": pa.array([10], pa.int32()), "seen": pa.array([ids[:4000].tolist()])})
    scorer = _Unseen([asked], 8, 500)
    assert not list(scorer.add(pa.record_batch({"id": ids, "vec": vectors})))
    assert len(scorer.best[0].kept[0]) + scorer.best[0].waiting <= 20
