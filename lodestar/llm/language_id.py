"""Language identification by error-correcting output codes.

Every language has a codeword, and for each bit a binary classifier over
letter n-grams tells on which side of the bit a text lies. Decoding adds up
each codeword's hinge losses, so a confident bit weighs more than a doubtful
one, and takes the nearest codeword. Where a second one is almost as near, the
text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.linear_models import fit_hinge, labelled_sample, ngram_buckets
from lodestar.session import ship_package

UNKNOWN = "und"
BITS = 14
ORDERS = range(1, 4)
#: ASCII digits, punctuation and controls all count as a space.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """One row of 1 and -1 for each language.

    Up to 7 languages get every way to part them in two, more get random
    codewords of ten bits for each doubling, the best apart of many draws.
    """
    if languages <= 7:
        columns = range(1, 2 ** (languages - 1)) if languages > 1 else range(1, 2)
        return np.array([[1 if c >> i & 1 else -1 for c in columns] for i in range(languages)])
    length, draw, best = int(10 * np.log2(languages)), np.random.default_rng(seed), None
    for _ in range(200):
        code = draw.choice([-1, 1], (languages, length))
        near = (code @ code.T - 2 * length * np.eye(languages)).max()
        if (best is None or near < best[0]) and (abs(code.sum(axis=0)) < languages).all():
            best = near, code
    return best[1]


def letter_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values, of unit length, of the text's n-grams."""
    data = b" ".join((text or "").lower().encode().translate(LETTERS).split())
    counts = np.bincount(ngram_buckets(data, ORDERS, BITS), minlength=2**BITS)
    places = np.flatnonzero(counts)
    values = np.sqrt(counts[places])
    return places, values / max(np.sqrt(values @ values), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None, gap: float) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another is almost as near."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        places, values = letter_ngrams(text)
        sides = values @ self.weights[places] + self.weights[-1]
        losses = np.maximum(0, 1 - self.code * sides).mean(axis=1)
        likely = np.exp(4 * (losses.min() - losses))
        nearest = int(losses.argmin())
        second = np.delete(losses, nearest).min(initial=np.inf)
        return self.languages[nearest], float(1 / likely.sum()), bool(second - losses[nearest] < gap)


def fit(texts: DataFrame, text: str, language: str, most: int = 1000) -> LanguageModel:
    """Learn every value of ``language`` from at most about ``most`` texts each.

    The sample's n-grams are found on the executors, the classifiers are fitted
    on the driver. All languages that occur are learned.
    """
    ship_package(texts.sparkSession)

    @F.pandas_udf("places binary, values binary")
    def features(column: pd.Series) -> pd.DataFrame:
        found = [letter_ngrams(t) for t in column]
        return pd.DataFrame({"places": [p.astype("<u4").tobytes() for p, _ in found], "values": [v.astype("<f4").tobytes() for _, v in found]})

    sample = labelled_sample(texts, text, language, most).select("label", F.crc32("text").alias("draw"), features("text").alias("f")).orderBy("draw", "label").collect()
    languages = sorted({r["label"] for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    rows = [(np.frombuffer(r["f"]["places"], "<u4"), np.frombuffer(r["f"]["values"], "<f4").astype(float)) for r in sample]
    own = np.array([languages.index(r["label"]) for r in sample])
    code = codewords(len(languages))
    weights = [fit_hinge(rows, code[own, bit], 2**BITS) for bit in range(code.shape[1])]
    return LanguageModel(languages, code, np.stack(weights, axis=1).astype(np.float32))


def identifier(spark: SparkSession, model: LanguageModel, gap: float = 0.1):
    """A function from a text column to struct(lang_pred, score, ambiguous).

    Null texts and texts without a letter are ``und`` with score 0.
    """
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.predict(t, gap) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return identify
