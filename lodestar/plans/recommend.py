"""Batch recommendation: requests in, ranked hits and responses out.

This is the server's one query ("embed the text, cosine against every item,
keep the best k, return the titles") run over a whole request table:

1. intake parses and validates the raw bodies (``operators.intake``);
2. each valid request takes its stored query vector;
3. each catalogue item takes its latest usable vector; the scorer scales both;
4. blocked exact scoring keeps at most k candidates per query and item block,
   and one window ranks them per query (``operators.scoring``);
5. titles and categories come along with the items, and the scorer returns
   each request's hits in one row, so responses need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.category import canonical_group
from lodestar.functions.text import first_set, first_upper, is_set
from lodestar.functions.vectors import DIMENSION, scale_to_unit
from lodestar.operators import item_vectors as iv
from lodestar.operators.intake import parse_requests
from lodestar.operators.scoring import answer_lists, named_top_k, score_blocks, top_k
from lodestar.operators.telemetry import touches
from lodestar.session import cut_lineage, scratch_path
from lodestar.sources.catalog import Tables

HIT = "struct<rank:int,item_id:bigint,track_name:string,score:double>"


def bounds(tables: Tables) -> dict:
    """Upper bounds of scored queries and items: one query vector row per
    scored request and one vector row per scored item at least."""
    return {
        "max_queries": tables.rows("query_vectors"),
        "max_items": tables.rows("track_vectors"),
    }


def item_bounds(tables: Tables) -> dict:
    """Bounds when items are scored against items."""
    n = tables.rows("track_vectors")
    return {"max_queries": n, "max_items": n}


def scoring_items(tracks: DataFrame, track_vectors: DataFrame) -> DataFrame:
    """``iid, vec``: stored vector of each catalogue item's latest usable row."""
    return iv.latest_usable_vectors(tracks, track_vectors).select(
        F.col("item_id").alias("iid"), F.col("embedding").alias("vec")
    )


def scoring_queries(intake: DataFrame, query_vectors: DataFrame) -> DataFrame:
    """``qid, vec, k``: valid requests that have a usable query vector, as it is stored."""
    qv = iv.usable_query_vectors(query_vectors)
    return (
        intake.filter("valid")
        .select(F.col("query_id").alias("qid"), "k")
        .join(qv.select(F.col("query_id").alias("qid"), F.col("embedding").alias("vec")), "qid")
    )


def scaled(rows: DataFrame) -> DataFrame:
    """``rows`` with ``vec`` scaled to unit length."""
    return rows.withColumn("vec", scale_to_unit("vec"))


def hits(intake: DataFrame, tables: Tables, items: DataFrame | None = None) -> DataFrame:
    """Long-form hits ``query_id, rank, item_id, score``.

    ``items`` (``iid, vec``) may be passed in when the item side is prepared
    once and reused, as in the streaming and scheduled jobs.
    """
    queries = scoring_queries(intake, tables.query_vectors)
    if items is None:
        items = scoring_items(tables.tracks, tables.track_vectors)
    ranked = top_k(queries, items, dim=DIMENSION, **bounds(tables))
    return ranked.select(
        F.col("qid").alias("query_id"), "rank", F.col("iid").alias("item_id"), "score"
    )


def named_hits(tables: Tables, *about: Column) -> DataFrame:
    """``hits`` of all requests with the columns ``about`` of the catalogue, which come along with the items."""
    items = scoring_items(tables.tracks, tables.track_vectors).join(tables.tracks.select(F.col("item_id").alias("iid"), *about), "iid")
    found = named_top_k(scoring_queries(parse_requests(tables.requests), tables.query_vectors), items, dim=DIMENSION, **bounds(tables))
    return found.withColumnsRenamed({"qid": "query_id", "iid": "item_id"})


def recommend_hits(spark: SparkSession, root: str) -> DataFrame:
    """Ranked hits with the item's stored title and category."""
    t = Tables(spark, root)
    return named_hits(t, F.col("track_name"), F.col("category")).select(
        "query_id", "rank", "item_id", "score", "track_name", "category"
    )


def titled_items(tables: Tables) -> DataFrame:
    """``scoring_items`` with ``track_name`` and the ``category`` group."""
    about = tables.tracks.select(F.col("item_id").alias("iid"), "track_name", canonical_group("category").alias("category"))
    return scoring_items(tables.tracks, tables.track_vectors).join(about, "iid")


def answers(intake: DataFrame, tables: Tables, items: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """``query_id, query, k, status, found`` of each distinct request, and its columns ``kept``.

    Requests take their text through the scorer, and items their further columns
    into ``found`` (see ``answer_lists``), so hits are neither joined nor grouped.
    """
    asked = scoring_queries(intake, tables.query_vectors).join(intake.select(F.col("query_id").alias("qid"), F.col("text").alias("query"), *kept), "qid")
    found = answer_lists(asked, items, dim=DIMENSION, **bounds(tables))
    # A scored request has hits unless k = 0 or no item is scorable.
    status = F.when(F.size("found") == 0, "empty").otherwise("ok")
    answered = found.select(F.col("qid").alias("query_id"), "query", "k", status.alias("status"), "found", *kept)
    scored = iv.unit_query_vectors(tables.query_vectors).select("query_id", F.lit(True).alias("scored"))
    others = intake.join(scored, "query_id", "left").filter("not valid or scored is null").select(
        "query_id",
        F.when(F.col("valid"), F.col("text")).alias("query"),
        F.when(F.col("valid"), F.col("k")).alias("k"),
        F.when(F.col("valid"), "error").otherwise("invalid").alias("status"),
        F.array().cast(found.schema["found"].dataType).alias("found"),
        *kept,
    )
    return answered.unionByName(others)


def responses(intake: DataFrame, tables: Tables, items: DataFrame | None = None, kept: tuple[str, ...] = ()) -> DataFrame:
    """One response row per distinct request with status and nested hits.

    ``items`` are ``titled_items``, if they were prepared before; ``kept`` names
    columns of ``intake`` that the responses get too.
    """
    if items is None:
        items = titled_items(tables)
    hit = F.transform("found", lambda h: F.struct(h["rank"].alias("rank"), h["iid"].alias("item_id"), h["track_name"].alias("track_name"), h["score"].alias("score")))
    return answers(intake, tables, items.select("iid", "vec", "track_name"), kept).select(
        "query_id", "query", "k", "status", hit.cast(f"array<{HIT}>").alias("recommendations"), *kept
    )


def run_batch_recommend(spark: SparkSession, root: str, quarantine: str, hit_table: str, response_table: str) -> None:
    """Write rejected requests with their reason, one response for each
    request, and the ranked hits. A rerun replaces the three tables."""
    t = Tables(spark, root)
    intake = cut_lineage(parse_requests(t.requests))
    intake.filter("not valid").write.mode("overwrite").parquet(quarantine)
    responses(intake, t).write.mode("overwrite").parquet(response_table)
    ranked = spark.read.parquet(response_table).select("query_id", F.inline("recommendations"))
    ranked.select("query_id", "rank", "item_id", "score").write.mode("overwrite").parquet(hit_table)


def batch_recommend(spark: SparkSession, root: str) -> DataFrame:
    """The responses of ``run_batch_recommend``, with its tables in the work folder."""
    folder = scratch_path(spark, "recommend")
    run_batch_recommend(spark, root, f"{folder}/quarantine", f"{folder}/hits", f"{folder}/responses")
    return spark.read.parquet(f"{folder}/responses")


def recommend_responses(spark: SparkSession, root: str) -> DataFrame:
    """Display-ready responses: echoed text, status, category group of the
    first hit, and the ordered titles."""
    t = Tables(spark, root)
    return answers(parse_requests(t.requests), t, titled_items(t)).select(
        "query_id",
        "query",
        "status",
        F.try_element_at("found", F.lit(1))["category"].alias("category"),
        F.transform("found", lambda h: F.struct(h["track_name"].alias("track_name"))).alias("recommendations"),
    )


def cosine_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every valid request with a usable vector against every scorable item."""
    t = Tables(spark, root)
    queries = scoring_queries(parse_requests(t.requests), t.query_vectors)
    items = scoring_items(t.tracks, t.track_vectors)
    scores = score_blocks(queries, items, mode="all", dim=DIMENSION, **bounds(t))
    return scores.select(
        F.col("qid").alias("query_id"), F.col("iid").alias("item_id"), "score"
    )


def category_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Top k per request within each canonical category group."""
    t = Tables(spark, root)
    queries = scoring_queries(parse_requests(t.requests), t.query_vectors)
    items = scoring_items(t.tracks, t.track_vectors).join(
        t.tracks.select(F.col("item_id").alias("iid"), canonical_group("category").alias("grp")),
        "iid",
    )
    ranked = top_k(queries, items, with_group=True, dim=DIMENSION, **bounds(t))
    return ranked.select(
        F.col("qid").alias("query_id"),
        F.col("grp").alias("category"),
        "rank",
        F.col("iid").alias("item_id"),
        "score",
    )


def similar_items(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For every scorable item, its ``n`` most similar other items."""
    t = Tables(spark, root)
    items = scoring_items(t.tracks, t.track_vectors)
    queries = items.select(F.col("iid").alias("qid"), "vec", F.lit(n).alias("k"))
    ranked = top_k(queries, items, dim=DIMENSION, exclude_self=True, **item_bounds(t))
    return ranked.select(
        F.col("qid").alias("item_id"),
        "rank",
        F.col("iid").alias("neighbour_id"),
        "score",
    )


def self_retrieval_check(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each item when its own (non-zero) vector is the query."""
    t = Tables(spark, root)
    items = scoring_items(t.tracks, t.track_vectors)
    queries = items.filter(F.exists("vec", lambda x: x != 0.0)).select(
        F.col("iid").alias("qid"), "vec"
    )
    parts = score_blocks(queries, items, mode="self", dim=DIMENSION, **item_bounds(t))
    return parts.groupBy("qid").agg(
        (F.sum("better") + 1).cast("int").alias("own_rank"),
        F.sum("twins").cast("int").alias("twin_count"),
    ).select(F.col("qid").alias("item_id"), "own_rank", "twin_count")


def _hits_with_groups(spark: SparkSession, root: str):
    t = Tables(spark, root)
    h = hits(parse_requests(t.requests), t)
    groups = t.tracks.select("item_id", canonical_group("category").alias("category"))
    return t, h, groups


def recommend_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per category group: scorable items, how many were ever recommended."""
    t, h, groups = _hits_with_groups(spark, root)
    scorable = scoring_items(t.tracks, t.track_vectors).select(F.col("iid").alias("item_id"))
    per_item = h.groupBy("item_id").agg(F.count("*").alias("n_hits"))
    return (
        scorable.join(groups, "item_id")
        .join(per_item, "item_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("items"),
            F.count("n_hits").alias("recommended"),
            F.coalesce(F.sum("n_hits"), F.lit(0)).cast("long").alias("hits"),
        )
        .select(
            "category",
            "items",
            "recommended",
            (F.col("recommended") / F.col("items")).alias("share"),
            "hits",
        )
    )


def popular_recommended_items(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` items recommended most often, with their first-place count."""
    t, h, _ = _hits_with_groups(spark, root)
    counts = h.groupBy("item_id").agg(
        F.count("*").alias("times"),
        F.count(F.when(F.col("rank") == 1, True)).alias("firsts"),
    )
    best = counts.orderBy(F.col("times").desc(), F.col("item_id").asc()).limit(top)
    w = Window.orderBy(F.col("times").desc(), F.col("item_id").asc())
    return (
        best.withColumn("position", F.row_number().over(w).cast("int"))
        .join(t.tracks.select("item_id", "track_name"), "item_id", "left")
        .select("position", "item_id", "track_name", "times", "firsts")
    )


def recommend_with_cards(spark: SparkSession, root: str) -> DataFrame:
    """One display card per hit, from the item's catalogue row."""
    cards = named_hits(
        Tables(spark, root),
        first_set("track_name", default="Untitled").alias("title"),
        first_set("overview", "artist", default="").alias("description"),
        first_set("img", default="").alias("image"),
        first_set("url").alias("link"),
        F.when(is_set("category"), first_upper("category")).alias("label"),
    )
    return cards.drop("score")


def recommend_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Per answered request: hits, distinct groups, share of the main group."""
    t = Tables(spark, root)
    queries = scoring_queries(parse_requests(t.requests), t.query_vectors)
    found = answer_lists(queries, titled_items(t).drop("track_name"), dim=DIMENSION, **bounds(t))
    groups = found.select(F.col("qid").alias("query_id"), F.explode("found.category").alias("category"))
    per_group = groups.groupBy("query_id", "category").agg(F.count("*").alias("n"))
    return per_group.groupBy("query_id").agg(
        F.sum("n").cast("int").alias("hits"),
        F.count("*").cast("int").alias("groups"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )


def open_card_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per opened card: was the item among the request's hits, at what rank."""
    t = Tables(spark, root)
    opens = touches(t.ui_events.filter(F.col("query_id").isNotNull()), "open_card").select(
        "event_id", "query_id", "item_id", F.col("rank").alias("shown_rank")
    )
    # Only requests with an opened card are scored.
    asked = parse_requests(t.requests.join(opens.select("query_id"), "query_id", "left_semi"))
    h = hits(asked, t).select(
        "query_id", "item_id", F.col("rank").alias("hit_rank")
    )
    return opens.join(h, ["query_id", "item_id"], "left").select(
        "event_id",
        "query_id",
        "item_id",
        "shown_rank",
        F.col("hit_rank").isNotNull().alias("in_hits"),
        "hit_rank",
    )
