"""Hashed byte n-grams and linear classifiers over them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ngram_buckets(data: bytes, orders: range, bits: int) -> np.ndarray:
    """Bucket below 2 ** bits of every byte n-gram of the given lengths, repeats included."""
    letters = np.frombuffer(data, np.uint8).astype(np.uint32)
    rolling, found = letters, []
    for n in range(1, orders.stop):
        if n > 1:
            rolling = rolling[:-1] * np.uint32(0x01000193) + letters[n - 1 :]
        if n in orders and len(rolling):
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32((n * 0x85EBCA6B) % 2**32)
            found.append(((mixed ^ (mixed >> np.uint32(13))) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def fit_hinge(rows: Sequence[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float = 1.0, epochs: int = 12, seed: int = 1) -> np.ndarray:
    """Weights of a linear classifier with hinge loss, by dual coordinate descent.

    Each row is (places, values) of a sparse vector of unit length; ``signs``
    are 1 and -1. Place ``size`` of the result is the bias. Every step solves
    one row's dual variable exactly while the others stay.
    """
    weights, dual = np.zeros(size + 1), np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            places, values = rows[i]
            slope = signs[i] * (weights[places] @ values + weights[size]) - 1
            # A unit vector and the bias have a squared length of 2.
            step = min(max(dual[i] - slope / 2, 0.0), cost) - dual[i]
            if step:
                dual[i] += step
                weights[places] += step * signs[i] * values
                weights[size] += step * signs[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights


def labelled_sample(texts: DataFrame, text: str, label: str, most: int, labels: DataFrame | None = None, id: str | None = None) -> DataFrame:
    """About ``most`` different texts of each label, drawn by the texts' hashes; all, if fewer.

    ``label`` is a column of ``texts``, or of ``labels``, which has the same
    ``id``. Copies of a text count once, with their smallest label. Null texts
    and labels are left out. Only hashes are joined and counted; the texts stay
    where they are read until the drawn hashes, about ``most`` a label, reach them.
    """
    known = texts.where(F.col(text).isNotNull())
    hashed = known.withColumn("draw", F.xxhash64(text))
    drawn = hashed.select(label, "draw") if labels is None else hashed.select(id, "draw").join(labels.select(id, label), id)
    drawn = drawn.where(F.col(label).isNotNull()).groupBy("draw").agg(F.min(label).alias("label"))
    counts = drawn.groupBy("label").agg(F.count("*").alias("there")).withColumnRenamed("label", "counted")
    place: Column = F.col("draw") / F.lit(2.0**64) + 0.5
    chosen = drawn.join(counts, F.col("label") == F.col("counted")).where(place < most / F.col("there")).select("draw", "label")
    return hashed.select(F.col(text).alias("text"), "draw").join(F.broadcast(chosen), "draw").dropDuplicates(["draw"]).select("text", "label")
