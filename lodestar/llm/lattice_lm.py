"""Likelihood of texts under a subword unigram model, over all segmentations.

The pieces are those of an existing tokeniser. Every way to cut a word into
pieces is a path through a lattice; the word's probability is the sum over all
paths, by a forward recursion in log space. The pieces' probabilities come from
how often the tokeniser uses them in the training texts.

A text's words are looked up by parts of the corpus: a part lists its distinct
words once, the corpus counts and scores each distinct word once, and the
scores return to the parts. No word list has to fit in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.session import cut_lineage, scratch_path, ship_package

#: Begins every word in the tokeniser's pieces.
WORD_START = "▁"
#: Bytes of text in a part of the corpus, about.
PART = 24_000_000
#: The step of the polynomial by which substrings are hashed.
STEP = np.uint64(0x9E3779B97F4A7C15)
PARTS = "part long, ids binary, null_ids binary, held_out binary, sizes binary, places binary, times binary, words array<string>, trained array<long>"


class Pieces:
    """A tokeniser's pieces, and the hashes by which they are found in words."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.count = self.tokenizer.get_piece_size()
        own = [i for i in range(self.count) if not (self.tokenizer.is_control(i) or self.tokenizer.is_unknown(i) or self.tokenizer.is_byte(i))]
        texts = [self.tokenizer.id_to_piece(i) for i in own]
        self.longest = max(map(len, texts))
        hashes = np.array([hashed(np.array([[*map(ord, t)]], np.uint64))[0, -1] for t in texts], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(own)[order]
        self.byte_ids = np.array([self.tokenizer.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of each hash; -1 for none."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ids[at], -1)


def hashed(letters: np.ndarray) -> np.ndarray:
    """Hash of every beginning of each row, the empty one first."""
    out = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    for j in range(letters.shape[1]):
        out[:, j + 1] = out[:, j] * STEP + letters[:, j] + np.uint64(1)
    return out


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Pieces:
    """Loaded once in each Python worker."""
    return Pieces(model)


def word_log_probabilities(words: list[str], pieces: Pieces, log_p: np.ndarray) -> np.ndarray:
    """Natural log of the summed probability of all segmentations of each word."""
    out = np.zeros(len(words))
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word) + 1, []).append(i)
    powers = np.cumprod(np.append(np.uint64(1), np.full(pieces.longest, STEP, np.uint64)))
    for length, members in by_length.items():
        for at in range(0, len(members), 20_000):
            some = members[at : at + 20_000]
            text = "".join(WORD_START + words[i] for i in some)
            letters = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(some), length)
            out[some] = forward(letters, pieces, log_p, powers)
    return out


def forward(letters: np.ndarray, pieces: Pieces, log_p: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """The forward recursion over words of equal length, side by side.

    Only as many places are kept as the longest piece has letters.
    """
    starts = [np.zeros(len(letters))]
    hashes = [np.zeros(len(letters), np.uint64)]
    for j in range(letters.shape[1]):
        hashes.append(hashes[-1] * STEP + letters[:, j].astype(np.uint64) + np.uint64(1))
        total = np.full(len(letters), -np.inf)
        for back in range(1, len(starts) + 1):
            found = pieces.find(hashes[-1] - hashes[-1 - back] * powers[back])
            weight = np.where(found >= 0, log_p[found], -np.inf)
            if back == 1 and (found < 0).any():
                # A letter without a piece is written in bytes.
                unknown, where = np.unique(letters[found < 0, j], return_inverse=True)
                weight[found < 0] = np.array([log_p[pieces.byte_ids[list(chr(c).encode())]].sum() for c in unknown])[where]
            total = np.logaddexp(total, starts[-back] + weight)
        starts = [*starts, total][-pieces.longest :]
        hashes = hashes[-pieces.longest :]
    return starts[-1]


def parts_of(documents: DataFrame, text: str, id: str, held_out: Column) -> DataFrame:
    """Parts of the corpus: which words of its list each document has, and how often."""

    def listed(part: int, rows: list[tuple]) -> pd.DataFrame:
        place: dict[bytes, int] = {}
        trained: Counter = Counter()
        places, times, sizes = [], [], []
        for _, out, words in rows:
            counts = Counter(words)
            new = [w for w in counts if w not in place]
            place.update(zip(new, range(len(place), len(place) + len(new))))
            places.append(np.fromiter(map(place.__getitem__, counts), "<i4", len(counts)))
            times.append(np.fromiter(counts.values(), "<i4", len(counts)))
            sizes.append(len(counts))
            if not out:
                trained.update(counts)
        ids = [0 if pd.isna(r[0]) else int(r[0]) for r in rows]
        return pd.DataFrame({
            "part": [part], "ids": [np.array(ids, "<i8").tobytes()], "null_ids": [np.array([bool(pd.isna(r[0])) for r in rows]).tobytes()],
            "held_out": [np.array([r[1] for r in rows], bool).tobytes()], "sizes": [np.array(sizes, "<i8").tobytes()],
            "places": [b"".join(p.tobytes() for p in places)], "times": [b"".join(t.tobytes() for t in times)],
            "words": [[w.decode() for w in place]], "trained": [[trained[w] for w in place]],
        })

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size, part = [], 0, 0
        for batch in batches:
            for number, own, out, text in zip(batch["number"], batch["id"].astype(object), batch["out"], batch["text"]):
                data = (text or "").encode().lower()
                # A part is named after its first row's number, which no other has.
                part = part if rows else int(number)
                rows.append((own, bool(out), data.split()))
                size += len(data)
                if size > PART:
                    yield listed(part, rows)
                    rows, size = [], 0
        if rows:
            yield listed(part, rows)

    numbered = documents.select(F.monotonically_increasing_id().alias("number"), F.col(id).cast("long").alias("id"), held_out.alias("out"), F.col(text).alias("text"))
    return numbered.mapInPandas(collect, PARTS)


def score_documents(documents: DataFrame, model: str, held_out: Column, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Log10 probability of every text, and that of a plain word model beside it.

    Returns ``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, one row for each document. Tokens are the
    words between ASCII white space, with A-Z in lower case, and an end; null
    texts have an end alone. Both models learn from the documents that are not
    ``held_out``. ``model`` is the path of a sentencepiece model with byte
    fallback on the submitting machine.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(model, "rb") as file:
        sent = spark.sparkContext.broadcast(file.read())
    folder = scratch_path(spark, "word-parts")
    parts_of(documents, text, id, held_out).write.option("compression", "zstd").parquet(folder)
    parts = spark.read.schema(PARTS).parquet(folder)

    listed = parts.select("part", F.posexplode(F.arrays_zip("words", "trained"))).select("part", F.col("pos").alias("place"), "col.*")
    words = cut_lineage(listed.groupBy(F.col("words").alias("word")).agg(F.sum("trained").alias("c")))

    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = pieces_of(sent.value)
        total = np.zeros(pieces.count)
        for batch in batches:
            cut = pieces.tokenizer.encode(batch["word"].tolist(), num_threads=1)
            lengths = np.fromiter(map(len, cut), np.int64, len(cut))
            total += np.bincount(np.fromiter((i for ids in cut for i in ids), np.int64), np.repeat(batch["c"].to_numpy(float), lengths), minlength=pieces.count)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"piece": used, "uses": total[used]})

    known = words.where("c > 0")
    sums = known.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    learned = documents.where(~held_out).count()
    train_tokens, distinct = sums["n"] + learned, sums["v"] + (learned > 0)
    # One row for each piece of the tokeniser, whatever the size of the corpus.
    counted = known.mapInPandas(uses, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect()
    by_piece = {r["piece"]: r["uses"] for r in counted}

    def log_probabilities(size: int) -> np.ndarray:
        uses = np.array([by_piece.get(i, 0.0) for i in range(size)]) + 0.1
        return np.log(uses / (uses.sum() + learned + 1))

    end = float(np.log10((learned + 1) / (sum(by_piece.values()) + learned + 1)))

    @F.pandas_udf("double")
    def lattice(column: pd.Series) -> pd.Series:
        pieces = pieces_of(sent.value)
        return pd.Series(word_log_probabilities(column.tolist(), pieces, log_probabilities(pieces.count)) / np.log(10))

    scored = words.select("word", "c", lattice("word").alias("log_p"))
    back = listed.select("part", "place", "words").join(scored, F.col("words") == F.col("word")).select(F.col("part").alias("of_part"), "place", "c", "log_p")
    floor, end_base = np.log10(train_tokens + distinct + 1.0), float(np.log10(learned + 1))

    def add_up(documents: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        out = []
        counts, logs = np.zeros(len(words)), np.zeros(len(words))
        counts[words["place"]], logs[words["place"]] = words["c"], words["log_p"]
        base = np.log10(counts + 1)
        for row in documents.itertuples():
            places, times = np.frombuffer(row.places, "<i4"), np.frombuffer(row.times, "<i4")
            sizes = np.frombuffer(row.sizes, "<i8")
            owner = np.repeat(np.arange(len(sizes)), sizes)
            total = lambda values: np.bincount(owner, values, minlength=len(sizes))
            tokens = total(times) + 1
            ids = pd.array(np.frombuffer(row.ids, "<i8"), "Int64")
            ids[np.frombuffer(row.null_ids, bool)] = pd.NA
            out.append(pd.DataFrame({
                "id": ids, "held_out": np.frombuffer(row.held_out, bool), "n_tokens": tokens.astype(np.int64),
                "n_known": (total(times * (counts[places] > 0)) + (learned > 0)).astype(np.int64), "train_tokens": train_tokens,
                "base_score": total(times * base[places]) + end_base - tokens * floor, "score": total(times * logs[places]) + end,
            }))
        return pd.concat(out) if out else pd.DataFrame()

    result = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = parts.select("part", "ids", "null_ids", "held_out", "sizes", "places", "times")
    return texts.groupBy("part").cogroup(back.groupBy("of_part")).applyInPandas(add_up, result).withColumnRenamed("id", id)
