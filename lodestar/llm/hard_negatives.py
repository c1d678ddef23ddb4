"""Hard negatives: vectors of another label that score almost as high as a positive.

Scores are inner products of whole numbers, and exact. Components are taken
modulo a few small primes, so that the products of the remainders can be summed
in 32-bit floating point without rounding, which matrix hardware does fastest.
The remainders of a score name it uniquely among all scores that the vectors'
lengths allow, and the Chinese remainder theorem puts it together again.

Anchors and vectors meet in blocks. A first pass finds each anchor's positives;
a second one takes, for each positive, the best vectors of another label within
a window below the positive's score. Blocks are drawn from ids, never from
labels, so a frequent label is no heavier than a rare one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.top_products import whole_numbers
from lodestar.session import cut_lineage, ship_package

#: The largest primes below 256; the product of eight exceeds what a long holds.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
#: Remainders lie within +-125, so this many products of two stay below 2 ** 24.
EXACT_TERMS = 2**24 // 125**2
#: Vectors in a packed row, at most.
PACKED = 1024
#: Components of the vectors and of the anchors in a block, at most.
ITEM_VALUES, ANCHOR_VALUES = 4_194_304, 1_048_576
#: Anchors and vectors whose scores are held at a time.
ANCHOR_CHUNK, ITEM_CHUNK = 256, 8192
#: A longest vector beyond this may have scores that a long cannot hold.
LONGEST = math.sqrt(2.0**62)


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    return (values + prime // 2) % prime - prime // 2


def primes_for(largest: float) -> tuple[int, ...]:
    """As many primes as tell apart all scores from -largest to largest."""
    product, count = 1, 0
    while product <= 2 * largest + 1:
        product, count = product * PRIMES[count], count + 1
    return PRIMES[:count]


def remainders(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [centred(vectors, p).astype(np.float32) for p in primes]


def exact_scores(anchors: list[np.ndarray], items: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all anchors with all items, from their remainders.

    The digits of a score are found prime by prime: what the digits so far
    leave of the next remainder, divided by the product of the primes so far.
    """
    score, product, digits = None, 1, []
    for prime, left, right in zip(primes, anchors, items):
        found = np.zeros((len(left), len(right)), np.float32)
        for at in range(0, left.shape[1], EXACT_TERMS):
            part = left[:, at : at + EXACT_TERMS] @ right[:, at : at + EXACT_TERMS].T
            found = centred_floats(found + centred_floats(part, prime), prime)
        weight = 1
        for digit, earlier in digits:
            found = centred_floats(found - centred_floats(digit * np.float32(weight), prime), prime)
            weight = int(centred(np.int64(weight * earlier), prime))
        inverse = pow(product, -1, prime)
        digit = centred_floats(found * np.float32(inverse - prime if inverse > prime // 2 else inverse), prime)
        digits.append((digit, prime))
        # Sums wrap around at 64 bits and end at the score, which a long holds.
        step = np.int64((product + 2**63) % 2**64 - 2**63)
        score = digit.astype(np.int64) if score is None else score + digit.astype(np.int64) * step
        product *= prime
    return score


def centred_floats(values: np.ndarray, prime: int) -> np.ndarray:
    """``centred`` for whole numbers in floating point, below 2 ** 24."""
    return values - np.float32(prime) * np.rint(values * np.float32(1 / prime))


def packed(vectors: DataFrame, blocks: int, copies: int, is_anchor: bool) -> DataFrame:
    """Vectors in rows of up to ``PACKED``, dealt to ``blocks`` by id and sent to all ``copies`` blocks of the other side."""
    extra = [c for c in vectors.columns if c not in ("vec_id", "label", "vector", "size")]
    own, other = ("anchors", "items") if is_anchor else ("items", "anchors")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for (size, block), same in rows.groupby(["size", own], sort=False):
                for at in range(0, len(same), PACKED):
                    part = same.iloc[at : at + PACKED]
                    frame = {"size": [size], own: [block], "ids": [part["vec_id"].to_numpy("<i8").tobytes()], "labels": [part["label"].to_numpy("<i8").tobytes()]}
                    frame["vectors"] = [np.stack(part["vector"].to_numpy()).astype("<i8").tobytes() if size else b""]
                    frame |= {c: [[[list(map(int, pair)) for pair in pairs] for pairs in part[c]]] for c in extra}
                    yield pd.DataFrame(frame)

    dealt = vectors.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    schema = f"size int, {own} int, ids binary, labels binary, vectors binary" + "".join(f", {c} array<array<array<long>>>" for c in extra)
    return dealt.mapInPandas(pack, schema).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))


def opened(rows: pd.DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of packed rows, by id."""
    ids, labels = (np.frombuffer(b"".join(rows[c]), "<i8") for c in ("ids", "labels"))
    order = np.argsort(ids, kind="stable")
    return ids[order], labels[order], np.frombuffer(b"".join(rows["vectors"]), "<i8").reshape(len(ids), size)[order]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by id; ``ids`` ascend."""
    if len(scores) > 4 * k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def scored_chunks(anchors: pd.DataFrame, items: pd.DataFrame, primes: tuple[int, ...], size: int) -> Iterator[tuple]:
    """For each anchor: its place, id, label, and ids, labels and scores of some items at a time."""
    asked, asked_labels, asked_vectors = opened(anchors, size)
    ids, labels, vectors = opened(items, size)
    for at in range(0, len(ids), ITEM_CHUNK):
        right = remainders(vectors[at : at + ITEM_CHUNK], primes)
        for first in range(0, len(asked), ANCHOR_CHUNK):
            scores = exact_scores(remainders(asked_vectors[first : first + ANCHOR_CHUNK], primes), right, primes)
            for row, own in enumerate(scores):
                place = first + row
                yield place, asked[place], asked_labels[place], ids[at : at + ITEM_CHUNK], labels[at : at + ITEM_CHUNK], own


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
    id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components count as floor(``scale`` * x), and a score is the inner product
    with the anchor. An anchor's positives are its highest scoring other rows
    of the same label; each is given the highest scoring rows of other labels
    whose score is from ``least`` to ``most`` percent of the positive's. Ties go
    to the smaller id, and where there are fewer, fewer are returned.

    Rows with a null id, label or vector, or with a null or non-finite
    component take no part, and exact repeats of a row count once. Vectors of
    different sizes do not meet. Vectors so long that a long cannot hold their
    scores stop the job.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = vectors.select(F.col(id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), is_anchor.alias("asks"), whole_numbers(F.col(vector), scale).alias("vector"))
    usable = cut_lineage(whole.where("vec_id is not null and label is not null and vector is not null").distinct().withColumn("size", F.size("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    asks = F.coalesce("asks", F.lit(False))
    found = usable.agg(F.count("*").alias("items"), F.count_if(asks).alias("anchors"), F.max(length).alias("longest"), F.max("size").alias("size")).first()
    longest, size = found["longest"] or 0.0, max(1, found["size"] or 1)
    if longest > LONGEST:
        raise ValueError(f"vectors of length {longest:.3g} have scores beyond 64 bits")
    primes = primes_for(longest**2 * (1 + 1e-9))
    # Enough blocks for every core, and never more vectors in one than fit.
    item_blocks = max(1, -(-found["items"] * size // ITEM_VALUES), min(4 * spark.sparkContext.defaultParallelism, found["items"] // PACKED))
    anchor_blocks = max(1, -(-found["anchors"] * size // ANCHOR_VALUES))
    items = packed(usable.drop("asks"), item_blocks, anchor_blocks, False).groupBy("size", "items", "anchors")
    anchors = usable.where(asks).drop("asks")

    def same_label(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            for _, own, own_label, ids, labels, scores in scored_chunks(left, right, primes, key[0]):
                near = np.flatnonzero((labels == own_label) & (ids != own))
                near = near[best(scores[near], ids[near], positives)]
                out += zip([own] * len(near), ids[near], scores[near])
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")

    def other_labels(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            order = np.argsort(np.frombuffer(b"".join(left["ids"]), "<i8"), kind="stable")
            listed = [[(int(i), int(s)) for i, s in pairs] for rows in left["positives"] for pairs in rows]
            wanted = [listed[i] for i in order]
            for place, own, own_label, ids, labels, scores in scored_chunks(left, right, primes, key[0]):
                bounds = wanted[place]
                low, high = -(-least * min(s for _, s in bounds) // 100), most * max(s for _, s in bounds) // 100
                near = np.flatnonzero((scores >= low) & (scores <= high) & (labels != own_label))
                ids, scores = ids[near], scores[near]
                for positive, score in bounds:
                    fits = np.flatnonzero((scores >= -(-least * score // 100)) & (scores <= most * score // 100))
                    fits = fits[best(scores[fits], ids[fits], negatives)]
                    out += zip([own] * len(fits), [positive] * len(fits), [score] * len(fits), ids[fits], scores[fits])
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], dtype="int64")

    def first(rows: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), F.asc(other))
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    meet = packed(anchors, anchor_blocks, item_blocks, True).groupBy("size", "items", "anchors")
    same = meet.cogroup(items).applyInPandas(same_label, "anchor_id long, positive_id long, positive_score long")
    chosen = first(same, ["anchor_id"], "positive_score", "positive_id", positives)
    by_anchor = cut_lineage(chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.array("positive_id", "positive_score")).alias("positives")))
    meet = packed(anchors.join(by_anchor, "vec_id"), anchor_blocks, item_blocks, True).groupBy("size", "items", "anchors")
    other = meet.cogroup(items).applyInPandas(other_labels, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = first(other, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
