"""Mixing sources to target weights.

Every document gets a hash-random key. Within a source the documents are
ordered by it in ranges of about equal size; sums over the ranges, then over
the documents of each range, give each document its place in the source's
running count of words. A source gives whole passes over its documents, and
then those before its budget's end, the last of them in part. A source of any size spreads over as many
ranges as its rows ask for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.columns import set_aside
from lodestar.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a range, about.
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``ranges`` and ``target`` from one row for each source.

    Sources by code point, null last, take ``weights`` in turn and divide
    ``share`` times all words. No target exceeds ``most`` times its source;
    what is cut off goes to the others by weight, until none is above.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place + 1).cast("int")))
    # Sources meet their limit in the order of limit per weight: find how far that goes.
    by_limit = Window.orderBy((F.col("source_size") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    limited = F.col("level") * F.col("weight") >= most * F.col("source_size")
    return (
        weighted.withColumn("level", level)
        # Levels fall from the first source below its limit on, so the largest is the one that holds.
        .withColumn("open_level", F.max(F.when(~limited, F.col("level"))).over(whole))
        .withColumn("target", F.least(F.coalesce(F.col("open_level") * F.col("weight"), F.lit(float("inf"))), most * F.col("source_size")))
        .select("source", "source_size", "ranges", "target")
    )


def mix(
    documents: DataFrame, size: Column, id: str = "doc_id", source: str = "source",
    weights: list[float] = (1.0,), share: float = 1.0, most: float = 2.0, keep: list[str] = (),
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id``, the columns ``keep``, ``size``, ``source_size``, ``target``
    (of the document's source), ``times`` and ``part``, one row for each row of
    ``documents``. ``size`` counts a document's words or tokens; ``share`` sets
    the mix's size against all documents, and ``most`` how often a document may
    be taken. The document is taken whole ``times`` times. Where a budget ends
    within it, the first ``part`` of its words are taken once more, so a
    source's sum is its target, rounded. Documents of equal keys follow their
    id and size. Reruns give the same mix. Empty documents are taken in every
    whole pass.
    """
    sized = cut_lineage(
        documents.select(F.col(id).alias("id"), F.col(source).alias("source"), size.alias("size"), *keep)
        .withColumn("key", F.xxhash64(F.lit("mix"), "id"))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / RANGE_ROWS).alias("ranges"))
    targets = source_targets(sizes, list(weights), share, most).withColumnRenamed("source", "of_source")
    # Keys are spread evenly, so equal cuts of their span hold about equal numbers of rows.
    span = (F.col("key") / F.lit(2.0**64) + 0.5) * F.col("ranges")
    ranged = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("range", F.least(F.floor(span), F.col("ranges") - 1))
    sums = ranged.groupBy("of_source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("of_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("of_source").alias("start_source"), F.col("range").alias("start_range"), F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long") - F.col("start") - F.col("within")
    whole = (F.col("size") > 0) & (rest >= F.col("size"))
    return (
        ranged.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("start_source")) & (F.col("range") == F.col("start_range")))
        .withColumns({"times": passes.cast("long") + whole.cast("long"), "part": F.when(whole, 0).otherwise(F.greatest(rest, F.lit(0))).cast("long")})
        .select(F.col("id").alias(id), *keep, "size", "source_size", "target", "times", F.least("part", "size").alias("part"))
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count``."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), count.cast("int")), "")


def take(documents: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source", **weights) -> DataFrame:
    """The mix itself, by words: each row of ``documents`` as often as ``mix`` takes it.

    Where a budget ends within a document, one more row has its text up to
    there. Rows that share an id are taken alike, as often as the most wanted
    of them. All columns stay.
    """
    plain, own = set_aside(documents)
    mixed = mix(plain, word_count(F.col(own[text])), own[id], own[source], **weights)
    most = F.max(F.struct("times", "part")).alias("most")
    wanted = mixed.where("times > 0 or part > 0").groupBy(F.col(own[id]).alias("wanted_id")).agg(most).select("wanted_id", "most.*")
    found = plain.join(wanted, F.col(own[id]).eqNullSafe(F.col("wanted_id")))
    whole = F.array_repeat(F.lit(0).cast("long"), F.col("times").cast("int"))
    repeated = found.withColumn("words", F.explode(F.when(F.col("part") > 0, F.array_append(whole, F.col("part"))).otherwise(whole)))
    kept = F.when(F.col("words") > 0, first_words(F.col(own[text]), F.col("words"))).otherwise(F.col(own[text]))
    return repeated.withColumn(own[text], kept).select(plain.columns).toDF(*documents.columns)
