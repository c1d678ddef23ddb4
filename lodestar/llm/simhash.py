"""SimHash near-duplicates, found by covering locality-sensitive hashing.

A text's fingerprint has bit i set if more than half of its word shingles'
64-bit hashes have it. Two texts are linked if their fingerprints differ in at
most ``distance`` bits.

Candidates come from 2^(distance + 1) - 1 tables. Each bit position carries a
nonzero vector of distance + 1 bits, and table v compares the positions whose
vector has an odd product with v. Any ``distance`` positions span less than
the whole space, so some v is orthogonal to all of them: in that table, two
fingerprints that differ only there agree. No linked pair is missed.

Equal fingerprints count once. Within a table's group, fingerprints are
visited from neighbour to neighbour, and each one found leaves the search, so
a dense group of near copies costs about its size, and gives one link for
each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.columns import set_aside
from lodestar.llm.components import smallest_reachable
from lodestar.session import cut_lineage, ship_package

BITS = 64
#: Fingerprints that are compared with all others of their group at a time.
BLOCK = 256


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """Fingerprint as a signed 64-bit integer; 0 for a text without words.

    Upper-case ASCII counts as lower case; words end at ASCII white space; a
    text of fewer words than a shingle has one, all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), seed)]
    else:
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = [xxhash.xxh64_intdigest(s, seed) for s in joined]
    values = np.array(hashes, "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(values), 4096):
        part = values[start : start + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view("<i8")[0])


def table_masks(distance: int) -> list[int]:
    """The positions that each table compares, as signed 64-bit masks."""
    vectors = 2 ** (distance + 1) - 1
    masks = [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def links_within(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what ``prints`` connects within ``distance``: (first found, other)."""
    rest, links = prints.view(np.uint64), []
    while len(rest) > 1:
        first, ahead, rest = rest[0], rest[:1], rest[1:]
        while len(ahead) and len(rest):
            block, ahead = ahead[:BLOCK], ahead[BLOCK:]
            near = np.zeros(len(rest), bool)
            for x in block:
                near |= np.bitwise_count(rest ^ x) <= distance
            found, rest = rest[near], rest[~near]
            links += [(int(first.view(np.int64)), other) for other in found.view(np.int64).tolist()]
            ahead = np.concatenate([ahead, found])
    return links


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of column ``print`` within
    ``distance`` bits: not every pair, but enough to connect all that are linked."""
    masks = table_masks(distance)
    keyed = prints.select("print", F.posexplode(F.array(*map(F.lit, masks)))).select("print", F.col("pos").alias("table"), F.col("print").bitwiseAND(F.col("col")).alias("part"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            table, part, values = (rows[c].to_numpy() for c in ("table", "part", "print"))
            starts = np.flatnonzero(np.append(True, (table[1:] != table[:-1]) | (part[1:] != part[:-1])))
            held = rows.iloc[starts[-1] :]
            yield linked(values, starts)
        if held is not None:
            yield linked(held["print"].to_numpy(), np.array([0, len(held)]))

    def linked(values: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
        several = np.flatnonzero(np.diff(bounds) > 1)
        found = [x for i in several for x in links_within(values[bounds[i] : bounds[i + 1]], distance)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    dealt = keyed.repartition("table", "part").sortWithinPartitions("table", "part", "print")
    return dealt.mapInPandas(link, "a long, b long")


def grouped(documents: DataFrame, id: str, text: str, shingle: int, distance: int) -> DataFrame:
    """``id``, ``text_hash``, ``print``, ``component_id`` and ``root``, which names the group for certain."""
    ship_package(documents.sparkSession)
    width = shingle

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    printed = cut_lineage(documents.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), prints(F.col(text)).alias("print")))
    distinct = printed.groupBy("print").agg(F.min("id").alias("least_id"))
    roots = smallest_reachable(close_fingerprints(distinct, distance))
    linked = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return printed.join(linked.join(smallest, "root").select("print", "root", "component_id"), "print")


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` (a long) and ``component_id`` of every document:
    the smallest id that links reach from it, its own included.

    Texts without words have fingerprint 0 and are linked like any other. Rows
    with the same id stay apart; null ids are grouped but never name a group
    that has another id.
    """
    found = grouped(documents, id, text, shingle, distance)
    return found.select(F.col("id").alias(id), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Of several rows with that id one stays. Null ids count as one id that is
    larger than all others.
    """
    columns = documents.columns
    documents, names = set_aside(documents)
    id, text = names[id], names[text]
    own = F.col("id").eqNullSafe(F.col("component_id"))
    first = grouped(documents, id, text, shingle, distance).where(own).groupBy("root").agg(F.min(F.struct("id", "text_hash")).alias("kept")).select("kept.*")
    named = documents.withColumn("kept_hash", F.xxhash64(text))
    kept = named.join(first, named[id].eqNullSafe(first["id"]) & (F.col("kept_hash") == F.col("text_hash")), "left_semi")
    return kept.dropDuplicates([id, "kept_hash"]).drop("kept_hash").toDF(*columns)
