"""Scoring and ranking rules, laws and plan shape on literal and test rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from lodestar.operators.scoring import top_k
from lodestar.plans import index, recommend
from tables import at, vec, write_tables

NAN = float("nan")


def _catalogue(spark):
    tracks = [(i, f"t{i}", None, "music", None, None, None, at(0)) for i in range(1, 7)]
    vectors = [
        (1, vec(1.0), at(1)),
        (2, vec(1.0), at(1)),                    # same vector as item 1: tie, smaller id first
        (3, vec(0.6, 0.8), at(1)),
        (4, vec(0.0), at(1)),                    # zero vector: scores 0
        (5, vec(NAN, 1.0), at(1)),               # not usable
        (6, vec(0.0, 1.0)[:31], at(1)),          # wrong length
        (6, vec(0.0, 2.0), at(0)),               # older usable row of item 6 is used for scoring
        (9, vec(1.0), at(1)),                    # not in the catalogue
    ]
    # made-up request bodies for the test
    bodies = [(101, '{"text": "a"}'), (102, '{"text": "b", "k": 0}'), (103, '{"text": "c", "k": 100}'),
              (104, '{"text": "d", "k": 2}'), (105, '{"text": "e", "k": -1}'), (106, '{"text": "f"}')]
    requests = [(q, 7, 1, at(i), at(i), b) for i, (q, b) in enumerate(bodies)]
    qvec = [(101, vec(2.0), at(5)), (102, vec(1.0), at(5)), (103, vec(0.0, 1.0), at(5)),
            (104, vec(0.0), at(5)), (106, vec(1.0, NAN), at(5))]
    return write_tables(spark, {"tracks": tracks, "track_vectors": vectors, "requests": requests, "query_vectors": qvec})


def test_hits_ties_zero_vectors_and_k(spark):
    root = _catalogue(spark)
    hits = {}
    for r in recommend.recommend_hits(spark, root).collect():
        hits.setdefault(r.query_id, []).append((r.rank, r.item_id, r.score))
    # default k = 5; equal vectors tie at 1.0 and the smaller id wins
    assert [h[1] for h in sorted(hits[101])] == [1, 2, 3, 4, 6]
    assert sorted(hits[101])[0][2] == 1.0 and sorted(hits[101])[-1][2] == 0.0
    assert 102 not in hits                      # k = 0
    assert len(hits[103]) == 5                  # k above the catalogue size returns every scored item
    assert [h[2] for h in sorted(hits[104])] == [0.0, 0.0]      # zero query vector
    assert [h[1] for h in sorted(hits[104])] == [1, 2]
    status = {r.query_id: r.status for r in recommend.batch_recommend(spark, root).collect()}
    assert status == {101: "ok", 102: "empty", 103: "ok", 104: "ok", 105: "invalid", 106: "error"}


def test_alignment_report_reasons(spark):
    root = _catalogue(spark)
    got = {(r.item_id, r.reason, r.length) for r in index.vector_alignment_report(spark, root).collect()}
    assert got == {(4, "zero_vector", 32), (5, "non_finite", 32), (6, "wrong_length", 31), (9, "unknown_item", None)}


def _random_vectors(spark, n, dim, seed):
    rng = np.random.default_rng(seed)
    rows = [(int(i), [float(x) for x in rng.normal(size=dim)]) for i in range(n)]
    return spark.createDataFrame(rows, "id long, vec array<double>").select(
        "id", F.transform("vec", lambda x: x / F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, y: a + y * y))).alias("vec")
    )


def test_block_layout_does_not_change_results(spark):
    items = _random_vectors(spark, 300, 8, 1).select(F.col("id").alias("iid"), "vec")
    queries = _random_vectors(spark, 40, 8, 2).select(F.col("id").alias("qid"), "vec", F.lit(7).alias("k"))
    one = sorted(tuple(r) for r in top_k(queries, items, dim=8).collect())
    many = sorted(
        tuple(r) for r in top_k(queries, items, dim=8, queries_per_block=7, items_per_block=50).collect()
    )
    chunked = sorted(
        tuple(r) for r in top_k(queries, items, dim=8, items_per_block=120, chunk=16).collect()
    )
    assert one == many == chunked
    # brute force
    Q = {r.qid: np.array(r.vec) for r in queries.collect()}
    I = {r.iid: np.array(r.vec) for r in items.collect()}
    for qid, q in list(Q.items())[:5]:
        scored = sorted(((-round(float(q @ v), 6), iid) for iid, v in I.items()))[:7]
        assert [iid for _, iid in scored] == [r[2] for r in one if r[0] == qid]


def test_top_k_is_prefix_of_top_k_plus_one(spark):
    items = _random_vectors(spark, 120, 8, 3).select(F.col("id").alias("iid"), "vec")
    q = _random_vectors(spark, 10, 8, 4).select(F.col("id").alias("qid"), "vec")
    a = {(r.qid, r.rank, r.iid) for r in top_k(q.withColumn("k", F.lit(4)), items, dim=8).collect()}
    b = {(r.qid, r.rank, r.iid) for r in top_k(q.withColumn("k", F.lit(5)), items, dim=8).collect()}
    assert a == {x for x in b if x[1] <= 4}


def test_scaling_a_vector_keeps_its_unit_form(spark):
    rows = [(1, vec(3.0, 4.0), at(0)), (2, [x * 7.5 for x in vec(3.0, 4.0)], at(0)), (3, vec(0.0), at(0))]
    root = write_tables(spark, {"query_vectors": rows})
    got = {r.query_id: (r.embedding[:2], r.norm) for r in index.unit_query_vectors(spark, root).collect()}
    assert np.allclose(got[1][0], [0.6, 0.8]) and np.allclose(got[2][0], [0.6, 0.8])
    assert got[3] == ([0.0, 0.0], 0.0)


def test_self_retrieval_law(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = recommend.self_retrieval_check(spark, root).collect()
    assert rows and all(r.own_rank >= 1 for r in rows)
    assert all(r.own_rank == 1 or r.twin_count >= 1 for r in rows)


def test_chunked_group_and_self_modes_match_unchunked(spark):
    from lodestar.operators.scoring import score_blocks

    items = _random_vectors(spark, 150, 6, 8).select(
        F.col("id").alias("iid"), "vec", F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("grp")
    )
    queries = items.select(F.col("iid").alias("qid"), "vec", F.lit(4).alias("k"))
    a = sorted(map(tuple, top_k(queries, items, with_group=True, dim=6).collect()))
    b = sorted(map(tuple, top_k(queries, items, with_group=True, dim=6, chunk=7).collect()))
    assert a == b
    s1 = sorted(map(tuple, score_blocks(queries.drop("k"), items.drop("grp"), mode="self", dim=6).collect()))
    s2 = sorted(map(tuple, score_blocks(queries.drop("k"), items.drop("grp"), mode="self", dim=6, chunk=9).collect()))
    assert s1 == s2
