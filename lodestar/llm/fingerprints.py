"""SimHash fingerprints of texts, and those that differ in a few bits only.

Every pair of neighbouring words is hashed, and each bit of the hash votes for
or against that bit of the fingerprint, with the pair's length as its weight:
long words say more about a text than short ones. Two texts agree in about
half of the 64 bits by chance, and in more the more they share.

All votes of a text are sums, so Spark adds them up before and after the
shuffle. One long holds the votes on two bits.

Fingerprints within a radius are found by tables over blocks of bits. With
``radius`` + 3 blocks at least three agree in any such pair, and each choice of
three is a table in which the pair meets. A pair counts in the first of its
tables only.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
AGREEING = 3
#: Votes of one long: bit i in its lower half, bit i + 32 in its upper half.
PAIR_OF_BITS = (1 << 32) + 1
#: Letters of writing systems without spaces; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """Words in lower case, as an array."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    # Only letters of three bytes and more can belong to such a system.
    unspaced = F.octet_length(plain) > 2 * F.length(plain)
    return F.split(F.btrim(F.when(unspaced, F.regexp_replace(plain, UNSPACED, " $1 ")).otherwise(plain), F.lit(WHITE_SPACE)), f"[{WHITE_SPACE}]+")


def fingerprints(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, and its ``fingerprint``, a long.

    Equal texts have equal fingerprints. Null texts and texts without words
    have fingerprint 0. Repeated rows stay. ``keep`` may hold any columns but
    maps; another one named ``fingerprint`` cannot be among them.
    """
    groups = [f"kept_{i}" for i in range(len(keep))]
    kept = [F.col(c).alias(g) for c, g in zip(keep, groups)]
    split = documents.select(*kept, F.xxhash64(text).alias("text_key"), words(F.col(text)).alias("words"))
    following = F.slice("words", F.lit(2), F.size("words"))
    paired = split.select(*groups, "text_key", F.arrays_zip(F.sequence(F.lit(1), F.size("words")).alias("place"), F.col("words").alias("word"), following.alias("next")).alias("pairs"))
    # An inner form would have each text split again to see whether it has words.
    terms = paired.select(*groups, "text_key", F.inline_outer("pairs"))
    weight = F.length("word") + F.coalesce(F.length("next"), F.lit(0))
    votes = terms.select(*groups, "text_key", "place", F.xxhash64("word", "next").alias("hash"), weight.cast("long").alias("weight"))
    sums = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(PAIR_OF_BITS)) * F.col("weight")).alias(f"votes_{i}") for i in range(BITS // 2)]
    # A repeated row adds its votes again, which changes no majority; its first words are counted.
    counted = votes.groupBy(*groups, "text_key").agg(*sums, F.sum("weight").alias("total"), F.count_if(F.col("place") == 1).cast("int").alias("rows"))

    def bit(i: int) -> Column:
        lane = F.col(f"votes_{i % 32}")
        ones = lane.bitwiseAND(F.lit((1 << 32) - 1)) if i < 32 else F.shiftrightunsigned(lane, 32)
        return F.when(2 * ones > F.col("total"), F.lit((1 << i) - (1 << BITS if i == BITS - 1 else 0))).otherwise(F.lit(0).cast("long"))

    fingerprint = reduce(Column.bitwiseOR, map(bit, range(BITS)))
    each = counted.select(*groups, fingerprint.alias("fingerprint"), F.explode(F.array_repeat(F.lit(1), F.col("rows"))))
    return each.select(*[F.col(g).alias(c) for g, c in zip(groups, keep)], "fingerprint")


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def table_masks(radius: int) -> list[int]:
    """The bits that each table compares, as signed longs."""
    count = radius + AGREEING
    edges = [BITS * i // count for i in range(count + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, AGREEING)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_fingerprints(prints: DataFrame, radius: int, column: str = "fingerprint") -> DataFrame:
    """``a`` < ``b`` and ``bits``: all pairs of different values within ``radius`` bits.

    Equal values count once, however many documents have them. Null values
    take no part.
    """
    masks = table_masks(radius)
    distinct = prints.select(F.col(column).alias("print")).where("print is not null").distinct()
    dealt = distinct.select("print", F.posexplode(F.array(*map(F.lit, masks))).alias("table", "mask")).select("print", "table", F.col("print").bitwiseAND(F.col("mask")).alias("part"))
    other = dealt.select(F.col("print").alias("b"), "table", "part")
    pairs = dealt.select(F.col("print").alias("a"), "table", "part").join(other, ["table", "part"]).where("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(masks)])
    return pairs.where((F.bit_count(differing) <= radius) & (F.col("table") == first)).select("a", "b", F.bit_count(differing).alias("bits"))


def near_counts(prints: DataFrame, radius: int, column: str = "fingerprint") -> DataFrame:
    """Each different ``column`` value and ``near``: how many rows lie within ``radius`` bits, its own included."""
    sizes = prints.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("print")).agg(F.count("*").alias("rows"))
    pairs = near_fingerprints(sizes, radius, "print")
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("print")), F.struct(F.col("b").alias("own"), F.col("a").alias("print")))).alias("pair")).select("pair.*")
    others = both.join(sizes, "print").select("own", "rows")
    return sizes.select(F.col("print").alias("own"), "rows").union(others).groupBy(F.col("own").alias(column)).agg(F.sum("rows").alias("near"))
