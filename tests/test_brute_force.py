"""Jobs without a SQL statement, against direct Python versions of their rules."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lodestar.plans import incremental, recommend, requests


def test_admission_matches_sequential_rule(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    req = pq.read_table(os.path.join(root, "requests.parquet")).to_pandas().drop_duplicates("query_id")
    req = req.sort_values(["user_id", "ts", "query_id"], kind="stable")
    expected = {}
    last = {}
    for q, u, t in zip(req.query_id, req.user_id, req.ts):
        ok = u not in last or (t - last[u]) >= pd.Timedelta(milliseconds=600)
        if ok:
            last[u] = t
        expected[q] = ok
    got = {r.query_id: r.accepted for r in requests.request_admission(spark, root).collect()}
    assert got == expected


def _kmeans(ids, X, k=16, rounds=100):
    order = np.argsort(ids, kind="stable")
    picks = []
    for i in order:
        if all(not np.array_equal(X[i], X[j]) for j in picks):
            picks.append(i)
        if len(picks) == k:
            break
    C = X[picks].copy()
    labels = None
    for _ in range(rounds):
        new = np.argmax(X @ C.T, axis=1)
        if labels is not None and np.array_equal(new, labels):
            break
        labels = new
        for c in range(len(C)):
            members = X[labels == c]
            if len(members):
                m = members.sum(axis=0)
                C[c] = m / np.linalg.norm(m)
    return dict(zip(ids, labels))


def test_incremental_runs_equal_one_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    cols = ["query_id", "query", "k", "status", "recommendations"]
    got = sorted(tuple(str(x) for x in r) for r in incremental.incremental_batch_recommend(spark, root).select(*cols).collect())
    exp = sorted(tuple(str(x) for x in r) for r in recommend.batch_recommend(spark, root).select(*cols).collect())
    assert got == exp
