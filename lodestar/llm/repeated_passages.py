"""Removing passages that repeat anywhere in a corpus, to the byte.

Equal windows of ``length`` bytes have the same smallest hash among their short
substrings, so each text is cut into stretches of windows that share it, and
only stretches with the same smallest hash are compared. A stretch that occurs
twice as a whole is settled by its digest. What is left, the surroundings of
edits and of passages' ends, goes through a suffix order built by columns:
round by round two more symbols of every window join on the left, a stable sort
by them updates the order of all windows, as in a Burrows-Wheeler
transform, and neighbours keep the mark whether they agree so far. Where one passage stands in
so many surroundings that they would not fit a task, their windows are dealt out
by digests of the whole window instead.

Texts are named by their hash, so ids may repeat or be null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.columns import set_aside
from lodestar.session import scratch_path, ship_package

#: Bytes of the short substrings whose smallest hash names a stretch.
GRAM = 32
#: Windows in a stretch, at most, and in a group that is sorted together, about: few enough for a core's cache.
STRETCH, GROUP = 200, 80_000
#: Windows of one smallest hash that are still sorted in one task: about 100 MB.
MOST_SORTED = 2_000_000
STEP, OTHER_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
RUNS = "text_hash long, start int, windows int, anchor long, digest long, again boolean"
COVERED = "anchor long, digest long, first int, last int"


def gram_hashes(data: np.ndarray, base: int = STEP) -> np.ndarray:
    """Hash of every substring of GRAM bytes, doubling the length in each step."""
    hashes, length = data.astype(np.uint64) + np.uint64(1), 1
    while length < GRAM:
        hashes = hashes[:-length] * np.uint64(pow(base, length, 2**64)) + hashes[length:]
        length *= 2
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def stretches(text: bytes, length: int) -> pd.DataFrame | None:
    """The text's windows in stretches: start, windows, anchor, digest, and whether the anchor occurs again in the text."""
    if len(text) < length:
        return None
    hashes = gram_hashes(np.frombuffer(text, np.uint8))
    least = smallest_of(hashes, length - GRAM + 1)
    new = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    sizes = np.diff(np.append(new, len(least)))
    pieces = -(-sizes // STRETCH)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(new, pieces) + within * STRETCH
    windows = np.minimum(STRETCH, np.repeat(sizes, pieces) - within * STRETCH)
    ordered = np.sort(hashes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    digests = [xxhash.xxh3_64_intdigest(text[s : s + w + length - 1]) for s, w in zip(starts.tolist(), windows.tolist())]
    anchors = least[starts]
    again = np.isin(anchors, repeated) if len(repeated) else np.zeros(len(anchors), bool)
    return pd.DataFrame({"start": starts, "windows": windows, "anchor": anchors.view(np.int64), "digest": np.array(digests, np.uint64).view(np.int64), "again": again})


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, whether each of its windows occurs twice or more among all."""
    symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16)
    pairs = symbols << 8 | np.append(symbols[1:], np.uint16(0))
    counts = np.array([max(0, len(t) - length + 1) for t in texts])
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    windows = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    order, differs = np.arange(len(windows)), np.zeros(len(windows), bool)
    for column in [*range(length - 2, -1, -2)] + [0] * (length % 2):
        added = pairs[windows[order] + column]
        by_symbol = np.argsort(added, kind="stable")
        # Neighbours agree if their new symbols do and nothing between them differed before.
        group = np.cumsum(differs, dtype=np.int32)[by_symbol]
        order, added = order[by_symbol], added[by_symbol]
        differs = np.append(False, (added[1:] != added[:-1]) | (group[1:] != group[:-1]))[: len(order)]
    same = ~differs[1:]
    found = np.zeros(len(windows), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return np.split(found, np.cumsum(counts)[:-1])


def window_digests(text: bytes, length: int, base: int) -> np.ndarray:
    """Hash of every window, from those of the substrings that cover it."""
    grams = gram_hashes(np.frombuffer(text, np.uint8), base)
    count = len(text) - length + 1
    digests = np.zeros(count, np.uint64)
    for at in [*range(0, length - GRAM, GRAM), length - GRAM]:
        digests = (digests ^ grams[at : at + count]) * np.uint64(base)
        digests ^= digests >> np.uint64(32)
    return digests.view(np.int64)


def dealt_windows(texts: DataFrame, length: int) -> DataFrame:
    """What ``repeated_windows`` finds, as COVERED, for groups of any size.

    ``texts`` has anchor, digest and passage. Counts are summed up before they
    move, so a window that all passages share costs one row a task. Windows
    count as equal if 128 bits of hashes and their smallest substring's agree.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                found, checks = ([window_digests(passage, length, base) for passage in part["passage"]] for base in (STEP, OTHER_STEP))
                sizes = [len(f) for f in found]
                yield pd.DataFrame({
                    "anchor": np.repeat(part["anchor"].to_numpy(), sizes), "digest": np.repeat(part["digest"].to_numpy(), sizes),
                    "place": np.concatenate([np.arange(n) for n in sizes]), "window": np.concatenate(found), "check": np.concatenate(checks),
                })

    windows = stored(texts.mapInPandas(digests, "anchor long, digest long, place int, window long, check long"))
    repeated = windows.groupBy("anchor", "window", "check").agg(F.count("*").alias("copies")).where("copies > 1").drop("copies")
    found = windows.join(repeated, ["anchor", "window", "check"], "left_semi")
    # Places in a row differ from their row numbers by the same amount.
    run = F.col("place") - F.row_number().over(Window.partitionBy("anchor", "digest").orderBy("place"))
    return found.withColumn("run", run).groupBy("anchor", "digest", "run").agg(F.min("place").alias("first"), F.max("place").alias("last")).drop("run")


def spans_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return edges[::2], edges[1::2] - 1


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder, well compressed, and read again."""
    folder = scratch_path(rows.sparkSession, "passages")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repeated_spans(documents: DataFrame, text: str, length: int, most_sorted: int = MOST_SORTED) -> DataFrame:
    """``text_hash`` and ``first`` and ``last``: runs of window starts whose windows occur elsewhere too."""
    ship_package(documents.sparkSession)
    named = documents.where(F.octet_length(text) >= length).select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                yield pd.concat([stretches(t.encode(), length).assign(text_hash=h) for h, t in zip(part["text_hash"], part["text"])])

    every = stored(named.mapInPandas(cut, RUNS))
    # Most stretches are unlike any other: they leave before anything else moves.
    shared = every.groupBy("anchor").agg(F.count("*").alias("stretches"), F.max("again").alias("again")).where("stretches > 1 or again").select("anchor")
    runs = stored(every.join(shared, "anchor", "left_semi"))
    contents = stored(runs.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.max("again").alias("again"), F.min(F.struct("text_hash", "start", "windows")).alias("place")))
    several = contents.groupBy(F.col("anchor").alias("open_anchor")).agg(F.count("*").alias("kinds"), F.max("again").alias("repeats"), F.sum(F.col("place.windows")).alias("size")).where("kinds > 1 or repeats")
    whole = contents.where("copies > 1").select("anchor", "digest", F.lit(0).alias("first"), (F.col("place.windows") - 1).alias("last"))

    total, largest = several.agg(F.sum("size"), F.max("size")).first()
    groups = max(1, -(-(total or 0) // GROUP))
    passage = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("windows") + length - 1)

    def passages(anchors: DataFrame) -> DataFrame:
        opened = contents.join(anchors, F.col("anchor") == F.col("open_anchor")).select("anchor", "digest", "place.*")
        return opened.join(named, "text_hash").select("anchor", "digest", passage.alias("passage")).groupBy("anchor", "digest").agg(F.first("passage").alias("passage"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for anchor, digest, flags in zip(group["anchor"], group["digest"], repeated_windows(group["passage"].tolist(), length)):
            out += [(anchor, digest, a, b) for a, b in zip(*spans_of(flags))]
        return pd.DataFrame(out, columns=["anchor", "digest", "first", "last"])

    sortable = several.where(F.col("size") <= most_sorted)
    covered = whole.union(passages(sortable).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group")).applyInPandas(compare, COVERED))
    if (largest or 0) > most_sorted:
        covered = covered.unionByName(dealt_windows(passages(several.where(F.col("size") > most_sorted)), length))
    covered = covered.withColumnsRenamed({"anchor": "in_anchor", "digest": "in_digest"})
    places = runs.select("text_hash", "start", "anchor", "digest").distinct()
    return places.join(covered, (F.col("anchor") == F.col("in_anchor")) & (F.col("digest") == F.col("in_digest"))).select(
        "text_hash", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")
    )


def remove_repeated_passages(documents: DataFrame, text: str = "text", length: int = 200, to: str = "kept", most_sorted: int = MOST_SORTED) -> DataFrame:
    """``documents`` with struct ``to``: n_bytes, n_removed, n_spans (removed runs) and the remaining bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another. All rows and columns stay; null
    counts as empty, and texts shorter than ``length`` stay whole. Of windows
    with the same smallest hash, up to ``most_sorted`` are sorted in one task.
    """
    columns = [c for c in documents.columns if c != to]
    documents, own = set_aside(documents)
    text = own[text]
    spans = repeated_spans(documents, text, length, most_sorted).groupBy("text_hash").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("repeated_spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, remaining binary")
    def remove(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        out = []
        for value, first, last in zip(texts, firsts, lasts):
            data, kept, at, runs = (value or "").encode(), [], 0, 0
            if first is not None:
                for a, b in zip(first.tolist(), last.tolist()):
                    runs += a > at or not runs
                    kept.append(data[at:a])
                    at = max(at, b + length)
            kept.append(data[at:])
            rest = b"".join(kept)
            out.append((len(data), len(data) - len(rest), runs, rest))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "remaining"])

    joined = documents.withColumn("repeated_hash", F.xxhash64(text)).join(spans.withColumnRenamed("text_hash", "spans_hash"), F.col("repeated_hash") == F.col("spans_hash"), "left")
    removed: Column = remove(F.col(text), F.col("repeated_spans.first"), F.col("repeated_spans.last"))
    return joined.select(*(F.col(own[c]).alias(c) for c in columns), removed.alias(to))
