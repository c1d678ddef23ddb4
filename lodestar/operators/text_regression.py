"""An encoder learned from texts whose vectors are known.

Letters in a row, counted into buckets, are mapped to vectors by ridge
regression. The sums that it needs have a fixed size, so each partition adds up
its own, Spark adds these, and one task solves a small system of equations,
whatever the number of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lodestar.operators.encoders import LetterEncoder

BUCKETS = 512


def features(texts: list[str]) -> np.ndarray:
    """Letter counts and a constant, so that an empty text has a vector too."""
    return np.hstack([LetterEncoder(BUCKETS).load()(texts), np.ones((len(texts), 1))])


@dataclass(frozen=True, repr=False)
class LearnedEncoder:
    """``weights`` are the doubles of a matrix from features to ``dim`` numbers."""

    weights: bytes
    dim: int

    def __repr__(self) -> str:
        return f"LearnedEncoder({hashlib.sha256(self.weights).hexdigest()[:24]})"

    def load(self):
        matrix = np.frombuffer(self.weights).reshape(BUCKETS + 1, self.dim)

        def run(texts: list[str]) -> np.ndarray:
            found = features(texts) @ matrix
            norms = np.linalg.norm(found, axis=1, keepdims=True)
            return np.where(norms > 0, found / np.maximum(norms, 1e-300), np.eye(self.dim)[0])

        return run


def learn_encoder(known: DataFrame, dim: int, ridge: float = 3.0) -> LearnedEncoder:
    """The encoder that comes closest to ``vec``, a unit vector, for each ``text`` of ``known``."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BUCKETS + 1, BUCKETS + 1 + dim))
        for rows in batches:
            for at in range(0, len(rows), 1024):
                part = rows.iloc[at : at + 1024]
                counted = features(part["text"].tolist())
                total += counted.T @ np.hstack([counted, np.vstack(part["vec"].to_numpy())])
        yield pd.DataFrame({"row": np.arange(len(total)), "sums": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [np.sum(rows["sums"].to_numpy(), axis=0)]})

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.vstack(rows.sort_values("row")["sums"].to_numpy())
        squares, products = total[:, : BUCKETS + 1], total[:, BUCKETS + 1 :]
        weights = np.linalg.solve(squares + ridge * np.eye(BUCKETS + 1), products)
        return pd.DataFrame({"weights": [np.ascontiguousarray(weights).tobytes()]})

    schema = "row int, sums array<double>"
    added = known.select("text", "vec").mapInPandas(sums, schema).groupBy("row").applyInPandas(add, schema)
    # One group of a fixed number of rows.
    solved = added.groupBy().applyInPandas(solve, "weights binary").first()
    return LearnedEncoder(bytes(solved["weights"]) if solved else bytes(8 * (BUCKETS + 1) * dim), dim)
