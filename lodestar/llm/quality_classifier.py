"""A learned quality score: naive Bayes features in a support vector machine.

A text is the set of its byte n-grams, and of the lengths up to which one word
follows itself. Each of these indicators is scaled by the log ratio of its
shares in the good and in the bad texts, and a linear classifier with hinge
loss is fitted on top by dual coordinate descent. Its margin is turned into a
probability on a part of the sample that the fit has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.linear_models import fit_hinge, labelled_sample, ngram_buckets
from lodestar.session import ship_package

BITS = 16
ORDERS = range(1, 5)
#: Places after the n-grams' own: a word follows itself once, twice, and so on.
RUNS = 8
SIZE = 2**BITS + RUNS


def indicators(text: str | None) -> np.ndarray:
    """For each feature whether the text has it."""
    data = (text or "").encode()
    has = np.zeros(SIZE, bool)
    has[ngram_buckets(data, ORDERS, BITS)] = True
    words = data.split()
    same = np.fromiter(map(bytes.__eq__, words[1:], words), bool, max(0, len(words) - 1))
    run = 0
    while run < RUNS and same.any():
        has[2**BITS + run] = True
        same, run = same[1:] & same[:-1], run + 1
    return has


class Sample:
    """Texts as one bit a feature, so that their size does not depend on the texts' length."""

    def __init__(self, bits: list[bytes], scale: np.ndarray | None = None):
        self.bits, self.scale = bits, scale

    def __len__(self) -> int:
        return len(self.bits)

    def places(self, i: int) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(np.frombuffer(self.bits[i], np.uint8), count=SIZE))

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the text's features and their scaled values, of unit length."""
        places = self.places(i)
        values = self.scale[places]
        return places, values / max(np.sqrt(values @ values), 1e-9)


@dataclass
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, places: np.ndarray) -> float:
        values = self.ratios[places]
        return float(self.weights[places] @ values / max(np.sqrt(values @ values), 1e-9) + self.weights[SIZE])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(np.flatnonzero(indicators(text))) + self.offset, -30, 30))))


def fit(texts: DataFrame, text: str, label: str, most: int = 3000, labels: DataFrame | None = None, id: str | None = None) -> QualityModel:
    """Learn from ``texts``, whose ``label`` is 1 for good and 0 for bad; it may be in a table ``labels`` with the same ``id``.

    The model is fitted on the driver from at most about ``most`` texts of each
    label; their features are found on the executors, 8 KB for each text.
    """
    ship_package(texts.sparkSession)

    @F.pandas_udf("binary")
    def features(column: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(indicators(t)).tobytes() for t in column], dtype=object)

    sample = labelled_sample(texts, text, label, most, labels, id).select("label", F.crc32("text").alias("draw"), features("text").alias("bits")).orderBy("draw", "label").collect()
    rows = Sample([bytes(r["bits"]) for r in sample])
    good = np.array([r["label"] == 1 for r in sample], bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(SIZE), np.zeros(SIZE + 1), 1.0, 0.0 if not len(good) else 5.0 if good.all() else -5.0)
    counts = np.ones((2, SIZE))
    for i, is_good in enumerate(good):
        counts[int(is_good), rows.places(i)] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    model = QualityModel(np.log(shares[1] / shares[0]), np.zeros(SIZE + 1), 1.0, 0.0)
    seen = np.arange(len(rows)) % 5 > 0
    signs = np.where(good, 1.0, -1.0)
    model.weights = fit_hinge(Sample([b for b, s in zip(rows.bits, seen) if s], model.ratios), signs[seen], SIZE)
    margins = np.array([model.margin(rows.places(i)) for i in range(len(rows))])
    check = ~seen if len(set(good[~seen])) == 2 else seen | True
    model.slope, model.offset = fit_probability(margins[check], good[check])
    return model


def fit_probability(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, with targets drawn in as for few examples."""
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    target, x = np.where(good, high, low), np.stack([margins, np.ones(len(margins))], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        curve = curve - np.linalg.solve(bend, x.T @ (p - target) + 1e-3 * (curve - [1.0, 0.0]))
    return float(curve[0]), float(curve[1])


def scorer(spark: SparkSession, model: QualityModel):
    """A function from a text column to scores from 0 to 1, higher for good texts; null and empty texts too."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(t) for t in texts], dtype="float64")

    return score


def score_documents(documents: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """``documents`` with the score of each text in column ``to``; all rows and other columns stay."""
    scored: Column = scorer(documents.sparkSession, model)(F.col(text))
    return documents.withColumn(to, scored)
