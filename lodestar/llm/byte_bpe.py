"""Byte-level BPE encoding and decoding of text columns.

A text is cut by the split pattern, and each piece is merged on its own: a
segment tree over the piece's byte positions holds, for every live token, the
rank of the pair it forms with its right neighbour. The root names the
leftmost pair of the lowest rank; a merge changes three leaves, each in a
logarithmic number of steps. Short pieces of a batch are merged side by side
in one array of trees, long ones alone, so a run of letters of any length
costs n log n.

Ids are kept as packed little-endian unsigned 32-bit integers, the layout of
token files for training.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import ship_package

#: Contractions, words, numbers, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s++"""

#: Pieces of up to this many bytes are merged side by side.
SHORT = 64
#: Encoded pieces that a Python worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Characters of text that are cut into pieces at a time.
CHUNK = 2_000_000
NONE = np.iinfo(np.int64).max


class Vocabulary:
    """Tokens by rank, and the rank of every pair of tokens that makes another."""

    def __init__(self, lines: bytes):
        rows = (line.split() for line in lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        pairs = [
            (left << 32 | right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        pairs.sort()
        self.pair_keys = np.array([key for key, _ in pairs] + [NONE], np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs] + [NONE], np.int64)
        self.pair_rank = dict(pairs)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.encoded: dict[str, bytes] = {}

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NONE where the two make no token."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NONE)

    def encode(self, texts: list[str], pattern: regex.Pattern) -> list[bytes]:
        """Packed ids of each text."""
        cut = [pattern.findall(text) for text in texts]
        if len(self.encoded) > REMEMBERED:
            self.encoded.clear()
        new = list(set().union(*cut).difference(self.encoded))
        self.encoded.update(zip(new, self._encode_pieces([piece.encode() for piece in new])))
        return [b"".join(map(self.encoded.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(piece) > SHORT:
                out[i] = np.array(merge_one(piece, self), "<u4").tobytes()
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            for i, ids in zip(members, merge_many([pieces[i] for i in members], width, self)):
                out[i] = ids
        return out


def merge_one(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """Token ids of one piece, by a segment tree over its byte positions."""
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    rank_of, none = vocabulary.pair_rank.get, NONE
    token = [int(vocabulary.of_byte[b]) for b in piece]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def leaf(i: int) -> int:
        j = after[i]
        rank = rank_of(token[i] << 32 | token[j]) if j < n else None
        return none if rank is None else rank * width + i

    tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != none:
        rank, i = divmod(tree[1], width)
        gone = after[i]
        token[i], after[i] = rank, after[gone]
        if after[i] < n:
            before[after[i]] = i
        token[gone] = -1
        for at, value in ((gone, none), (i, leaf(i)), *([(before[i], leaf(before[i]))] if before[i] >= 0 else [])):
            node = width + at
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
    return [t for t in token if t >= 0]


def merge_many(pieces: list[bytes], width: int, vocabulary: Vocabulary) -> list[bytes]:
    """Packed ids of pieces of at most ``width`` bytes: one tree each, merged in step."""
    count = len(pieces)
    sizes = np.fromiter(map(len, pieces), np.int64, count)
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
    places = np.arange(width)
    # One spare column takes what is written beyond either end of a piece.
    token = np.full((count, width + 1), -1, np.int64)
    token[:, :width] = np.where(places < sizes[:, None], vocabulary.of_byte[raw], -1)
    after = np.minimum(np.tile(places + 1, (count, 1)), sizes[:, None])
    after = np.where(after >= sizes[:, None], width, after)
    before = np.tile(np.append(np.arange(-1, width - 1), 0), (count, 1))
    before[:, 0] = width

    def keys(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        rank = vocabulary.pairs(np.maximum(left, 0), np.maximum(right, 0))
        return np.where((left >= 0) & (right >= 0) & (rank != NONE), np.where(rank == NONE, 0, rank) * width + at, NONE)

    tree = np.full((count, 2 * width), NONE, np.int64)
    tree[:, width : 2 * width - 1] = keys(token[:, : width - 1], token[:, 1:width], places[:-1])
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    live = np.flatnonzero(tree[:, 1] != NONE)
    while len(live):
        rank, i = np.divmod(tree[live, 1], width)
        gone = after[live, i]
        follower, leader = after[live, gone], before[live, i]
        token[live, i], token[live, gone] = rank, -1
        after[live, i], before[live, follower] = follower, i
        left, right = token[live, leader], token[live, follower]
        for at, value in ((gone, np.full(len(live), NONE)), (i, keys(rank, right, i)), (leader, keys(left, rank, leader))):
            # Without a leader the spare place is named; the last leaf never holds a pair and stands in for it.
            node = width + np.minimum(at, width - 1)
            tree[live, node] = value
            while node[0] > 1:
                node >>= 1
                tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
        live = live[tree[live, 1] != NONE]
    token = token[:, :width]
    kept = token >= 0
    packed = token[kept].astype("<u4").tobytes()
    ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def vocabulary_of(lines: bytes) -> Vocabulary:
    """Built once in each Python worker."""
    return Vocabulary(lines)


def _lines(spark: SparkSession, path: str):
    ship_package(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(spark: SparkSession, vocabulary: str, pattern: str = SPLIT_PATTERN):
    """A function from a text column to its packed ids.

    ``vocabulary`` is the path of a rank file on the submitting machine: a
    token in base64 and its rank on each line. The file is sent to the
    executors; its size does not depend on the data. Null and empty texts have
    no ids. Strings of special tokens are ordinary text.
    """
    lines = _lines(spark, vocabulary)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        words, split = vocabulary_of(lines.value), regex.compile(pattern)
        out: list[bytes] = []
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size > CHUNK:
                out += words.encode(part, split)
                part, size = [], 0
        return pd.Series(out + words.encode(part, split), dtype=object)

    return encode


def decoder(spark: SparkSession, vocabulary: str):
    """A function from packed ids to the bytes of the text; null for null."""
    lines = _lines(spark, vocabulary)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        words = vocabulary_of(lines.value)
        return pd.Series([None if x is None else words.decode(x) for x in ids], dtype=object)

    return decode


def encode_documents(documents: DataFrame, vocabulary: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``documents`` with the packed ids of each text in column ``to``.

    All rows and other columns stay; a column that is already called ``to`` is
    replaced.
    """
    return documents.withColumn(to, encoder(documents.sparkSession, vocabulary)(F.col(text)))


def token_count(ids: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
