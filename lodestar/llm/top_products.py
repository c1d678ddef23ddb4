"""Exact search for the largest inner products, with vectors in buckets by length.

Vectors of about the same length share a bucket. A first look at the longest
vectors gives every query a score that its k-th result reaches at least. In
any other bucket that score, divided by the query's and the bucket's greatest
length, is the cosine that a result there must have. If it is above 1, the
bucket is passed over. If it is high, the query's largest coordinates confine
those of any result, and few vectors remain; if it is low, only vectors that
are too short drop out. The products of what remains are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import cut_lineage, ship_package

#: Vectors in a bucket and queries in a block, at most.
BUCKET, BLOCK = 1024, 256
#: Local cosines from which coordinates are compared, and how many of them.
STEEP, FOCUS = 0.4, 3
PACKED = "size int, longest double, ids binary, vectors binary"
HIT = "array<struct<query_id:long,vec_id:long,score:long>>"


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or has a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def packed(vectors: DataFrame, most: int) -> DataFrame:
    """Rows of at most ``most`` vectors of one size and about one length, longest first."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for size, same in rows.groupby("size", sort=False):
                for at in range(0, len(same), most):
                    part = same.iloc[at : at + most]
                    matrix = np.stack(part["vector"].to_numpy()).astype("<i8") if size else np.zeros((len(part), 0), "<i8")
                    yield pd.DataFrame({"size": [size], "longest": [part["length"].max()], "ids": [part["vec_id"].to_numpy("<i8").tobytes()], "vectors": [matrix.tobytes()]})

    parts = max(1, -(-vectors.count() // most))
    in_order = [F.desc("length"), F.asc("vec_id")]
    return vectors.repartitionByRange(parts, *in_order).sortWithinPartitions(*in_order).mapInPandas(pack, PACKED)


def candidates(items: np.ndarray, lengths: np.ndarray, units: np.ndarray, query: np.ndarray, length: float, least: float) -> np.ndarray:
    """Places of the items whose product with ``query`` may reach ``least``."""
    if least <= 0 or length == 0:
        return np.arange(len(items)) if least <= 0 else np.zeros(0, int)
    slack = 1e-9
    cosine = least / (length * max(lengths[0], 1e-300)) - slack
    if cosine > 1:
        return np.zeros(0, int)
    long_enough = np.searchsorted(-lengths, -(least / length) * (1 - slack), side="right")
    if cosine < STEEP:
        return np.arange(long_enough)
    unit, near = query / length, np.ones(long_enough, bool)
    for place in np.argsort(-np.abs(unit))[:FOCUS]:
        reach = np.sqrt(max(0.0, (1 - unit[place] ** 2) * (1 - cosine**2))) + slack
        near &= np.abs(units[:long_enough, place] - unit[place] * cosine) <= reach if unit[place] ** 2 <= cosine**2 else units[:long_enough, place] * np.sign(unit[place]) >= abs(unit[place]) * cosine - reach
    return np.flatnonzero(near)


def search(bucket_ids: bytes, bucket: bytes, query_ids: bytes, queries: bytes, size: int, k: int, least: bytes | None) -> list[tuple[int, int, int]]:
    """The k best items of a bucket for each query, less those that cannot reach the query's ``least`` score."""
    ids, items = np.frombuffer(bucket_ids, "<i8"), np.frombuffer(bucket, "<i8").reshape(-1, size)
    asked, vectors = np.frombuffer(query_ids, "<i8"), np.frombuffer(queries, "<i8").reshape(-1, size)
    floats = items.astype(float)
    # Products are exact in floating point while their sums stay below 2 ** 53.
    exact = size * float(np.abs(floats).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0)) < 2.0**53
    measured = np.sqrt((floats**2).sum(axis=1))
    order = np.argsort(-measured, kind="stable")
    ids, items, floats, lengths = ids[order], items[order], floats[order], measured[order]
    units = floats / np.maximum(lengths, 1e-300)[:, None]
    bounds = np.full(len(asked), -np.inf) if least is None else np.frombuffer(least, "<f8")
    out = []
    for own, query, bound in zip(asked.tolist(), vectors, bounds):
        exact_query = query.astype(float)
        near = candidates(floats, lengths, units, exact_query, float(np.sqrt(exact_query @ exact_query)), bound)
        near = near[ids[near] != own]
        scores = (floats[near] @ exact_query).astype(np.int64) if exact else items[near] @ query
        best = np.lexsort((ids[near], -scores))[:k]
        out += [(own, i, s) for i, s in zip(ids[near][best].tolist(), scores[best].tolist()) if s >= bound]
    return out


def ranked(hits: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_products(vectors: DataFrame, is_query: Column, k: int, id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's k highest integer inner products.

    Components count as floor(``scale`` * x). Candidates are all vectors of the
    query's size but those with its own id; fewer than k give fewer rows, and
    ties go to the smaller id. Rows with a null id or a null, missing or
    non-finite component take no part, and exact repeats of a row count once.
    Queries meet the buckets in blocks, so neither side is held whole.
    """
    ship_package(vectors.sparkSession)
    whole = vectors.select(F.col(id).cast("long").alias("vec_id"), is_query.alias("asks"), whole_numbers(F.col(vector), scale).alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = cut_lineage(whole.where("vec_id is not null and vector is not null").distinct().withColumns({"size": F.size("vector"), "length": F.sqrt(square)}))
    buckets = cut_lineage(packed(usable.drop("asks"), BUCKET).withColumn("bucket", F.xxhash64("ids", "vectors")))
    blocks = packed(usable.where("asks").drop("asks"), BLOCK).select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def find(least: Column) -> Column:
        # Plain functions get few rows at a time, and each row is a block by itself.
        run = F.udf(lambda *row: search(*row[:5], k, row[5]), HIT, useArrow=False)
        return run("ids", "vectors", "query_ids", "queries", "size", least)

    def kth_scores(query_ids: bytes, hits: list) -> bytes:
        by_query: dict[int, list[int]] = {}
        for hit in hits:
            by_query.setdefault(hit["query_id"], []).append(hit["score"])
        asked = np.frombuffer(query_ids, "<i8").tolist()
        return np.array([min(s) if len(s := by_query.get(q, [])) == k else -np.inf for q in asked], "<f8").tobytes()

    longest = buckets.groupBy("size").agg(F.max_by(F.struct("ids", "vectors"), "longest").alias("first")).select("size", "first.*")
    first = blocks.join(longest, "size").withColumn("hits", find(F.lit(None).cast("binary")))
    bounded = cut_lineage(first.select("size", "query_ids", "queries", F.udf(kth_scores, "binary", useArrow=False)("query_ids", "hits").alias("least")))
    # Every block goes to every part of the buckets; a part is about one bucket.
    parts = max(1, buckets.count())
    dealt = bounded.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(buckets.withColumn("part", F.pmod("bucket", F.lit(parts)).cast("int")), ["size", "part"])
    return ranked(dealt.select(F.inline(find(F.col("least")))), k)
