"""Jobs over client telemetry: engagement, trends, segments and sessions,
taste vectors and personal recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.category import canonical_group
from lodestar.functions.time import utc_day, utc_hour
from lodestar.functions.vectors import DIMENSION, scale_to_unit
from lodestar.operators import sequence as S
from lodestar.operators.item_vectors import latest_usable_vectors
from lodestar.operators.scoring import unseen_top_k
from lodestar.operators.telemetry import distinct_events, engagements, touches, with_action
from lodestar.sources.catalog import Tables

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def _events(spark: SparkSession, root: str) -> DataFrame:
    return with_action(distinct_events(Tables(spark, root).ui_events))


def seen_items(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, item): opens, likes, dismisses, first and last touch."""
    e = with_action(distinct_events(Tables(spark, root).ui_events.filter(F.col("item_id").isNotNull())))
    return e.groupBy("user_id", "item_id").agg(
        F.count(F.when(F.col("act") == "open_card", True)).alias("opens"),
        F.count(F.when(F.col("act") == "like", True)).alias("likes"),
        F.count(F.when(F.col("act") == "dismiss", True)).alias("dismisses"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def item_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue item: opens, likes, dismisses, users and like rate."""
    t = Tables(spark, root)
    e = touches(t.ui_events, "open_card", "like", "dismiss")
    per_item = e.groupBy("item_id").agg(
        F.count(F.when(F.col("act") == "open_card", True)).alias("opens"),
        F.count(F.when(F.col("act") == "like", True)).alias("likes"),
        F.count(F.when(F.col("act") == "dismiss", True)).alias("dismisses"),
        F.countDistinct("user_id").alias("users"),
    )
    j = t.tracks.select("item_id").join(per_item, "item_id", "left")
    z = F.lit(0).cast("long")
    return j.select(
        "item_id",
        F.coalesce("opens", z).alias("opens"),
        F.coalesce("likes", z).alias("likes"),
        F.coalesce("dismisses", z).alias("dismisses"),
        F.coalesce("users", z).alias("users"),
        F.when(F.col("opens") > 0, F.col("likes") / F.col("opens")).alias("like_rate"),
    )


def open_rank_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of card opens at each shown position."""
    opens = with_action(Tables(spark, root).ui_events.filter(F.col("rank").isNotNull())).filter(F.col("act") == "open_card")
    e = distinct_events(opens)
    per_rank = e.groupBy("rank").agg(F.count("*").alias("opens"), F.countDistinct("user_id").alias("users"))
    total = Window.partitionBy()
    return per_rank.select(
        "rank", "opens", "users", (F.col("opens") / F.sum("opens").over(total)).alias("share")
    )


def trending_items(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per UTC hour, the ``top`` items opened or liked most."""
    e = engagements(Tables(spark, root).ui_events)
    counts = e.groupBy(utc_hour("ts").alias("hour"), "item_id").agg(
        F.count("*").alias("engagements")
    )
    w = Window.partitionBy("hour").orderBy(F.col("engagements").desc(), F.col("item_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("hour", F.col("rank").cast("int"), "item_id", "engagements")
    )


def conversation_segments(spark: SparkSession, root: str) -> DataFrame:
    """Tag every event with the number of the user's new-chat resets so far."""
    e = S.with_bucket(_events(spark, root), "ts")
    seg = S.running_count(
        e, ["user_id"], ["ts", "event_id"], F.col("act") == "new_chat", "segment"
    )
    return seg.select("event_id", "user_id", "ts", "action", "segment")


def sessions(events: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Gap sessions per user: a new session starts after more than ``gap``.

    Returns the events with ``session`` (per-user number) added.
    """
    e = S.with_bucket(events, "ts")
    e = S.previous_value(e, ["user_id"], ["ts", "event_id"], "ts", "_prev_ts")
    starts = F.col("_prev_ts").isNull() | (
        (F.unix_micros("ts") - F.unix_micros("_prev_ts")) > F.lit(gap_micros)
    )
    return S.running_count(e, ["user_id"], ["ts", "event_id"], starts, "session").drop("_prev_ts")


def session_conversations(spark: SparkSession, root: str) -> DataFrame:
    """30-minute-gap sessions per user with event and send counts."""
    e = distinct_events(Tables(spark, root).ui_events)
    s = sessions(e)
    return s.groupBy("user_id", "session").agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("events"),
        F.count(F.when(F.lower("action") == "send", True)).alias("sends"),
    ).drop("session")


def approx_daily_active_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day and client.

    Repeated deliveries cannot change a distinct count, so no de-duplication
    shuffle is needed before the sketch.
    """
    e = Tables(spark, root).ui_events
    return e.groupBy(utc_day("ts").alias("day"), "client").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    )


def approx_trending_items(
    spark: SparkSession, root: str, tracked: int = 10_000, share: float = 0.0075
) -> DataFrame:
    """Daily heavy-hitter items among opens and likes.

    Each day's most frequent items come from a sketch that tracks ``tracked``
    items. Those whose estimate reaches ``share`` of the day's engagements are
    reported, which keeps every item at 1 % or more and drops every item below
    0.5 %. No more than ``1 / share`` items can reach it.
    """
    most = int(1 / share) + 1
    e = engagements(Tables(spark, root).ui_events).select(utc_day("ts").alias("day"), "item_id")
    days = e.groupBy("day").agg(F.count("*").alias("n"), F.expr(f"approx_top_k(item_id, {most}, {tracked})").alias("top"))
    return days.select("day", "n", F.inline("top")).where(F.col("count") >= F.col("n") * share).select(
        "day", F.col("item").alias("item_id"), F.col("count").alias("estimate")
    )


def user_taste(events: DataFrame, tracks: DataFrame, track_vectors: DataFrame) -> DataFrame:
    """``user_id, taste, items``: mean vector of the items a user opened or liked."""
    touched = (
        engagements(events).select("user_id", "item_id").dropDuplicates(["user_id", "item_id"])
    )
    vec = latest_usable_vectors(tracks, track_vectors).select("item_id", "embedding")
    elems = touched.join(vec, "item_id").select(
        "user_id", "item_id", F.posexplode("embedding").alias("pos", "x")
    )
    means = elems.groupBy("user_id", "pos").agg(
        F.avg(F.col("x").cast("double")).alias("m"), F.count("*").alias("n")
    )
    return means.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "m"))), lambda s: s["m"]).alias("taste"),
        F.max("n").alias("items"),
    )


def user_taste_vectors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return user_taste(t.ui_events, t.tracks, t.track_vectors)


def personal_recommend(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """``n`` unseen items per user by cosine with the user's taste vector.

    The scorer leaves out what each user has seen, so it keeps no more than
    ``n`` items a user, however much was seen.
    """
    t = Tables(spark, root)
    taste = user_taste(t.ui_events, t.tracks, t.track_vectors)
    seen = touches(t.ui_events, "open_card", "like", "dismiss").groupBy("user_id").agg(F.collect_set("item_id").alias("seen"))
    queries = taste.join(seen, "user_id", "left").select(
        F.col("user_id").alias("qid"), scale_to_unit("taste").alias("vec"), F.lit(n).alias("k"),
        F.coalesce("seen", F.array().cast("array<long>")).alias("seen"),
    )
    vec = latest_usable_vectors(t.tracks, t.track_vectors)
    items = vec.select(F.col("item_id").alias("iid"), F.col("embedding").alias("vec"))
    return unseen_top_k(queries, items, dim=DIMENSION).select(
        F.col("qid").alias("user_id"), "rank", F.col("iid").alias("item_id"), "score"
    )


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per 30-minute session: sends, card opens, likes, dismisses and resets,
    and whether a send was followed by an open or like in the same session."""
    e = with_action(distinct_events(Tables(spark, root).ui_events))
    s = sessions(e)
    t = F.unix_micros("ts")
    agg = s.groupBy("user_id", "session").agg(
        F.min("ts").alias("start"),
        F.count(F.when(F.col("act") == "send", True)).alias("sends"),
        F.count(F.when(F.col("act") == "open_card", True)).alias("opens"),
        F.count(F.when(F.col("act") == "like", True)).alias("likes"),
        F.count(F.when(F.col("act") == "dismiss", True)).alias("dismisses"),
        F.count(F.when(F.col("act") == "new_chat", True)).alias("resets"),
        F.min(F.when(F.col("act") == "send", t)).alias("_first_send"),
        F.max(F.when(F.col("act").isin("open_card", "like"), t)).alias("_last_engaged"),
    )
    return agg.select(
        "user_id", "start", "sends", "opens", "likes", "dismisses", "resets",
        F.coalesce(F.col("_last_engaged") > F.col("_first_send"), F.lit(False)).alias("engaged_after_send"),
    )


def category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per category group of the touched item: opens, likes, dismisses,
    distinct users and like rate."""
    t = Tables(spark, root)
    e = touches(t.ui_events, "open_card", "like", "dismiss")
    groups = t.tracks.select("item_id", canonical_group("category").alias("category"))
    return (
        e.join(groups, "item_id")
        .groupBy("category")
        .agg(
            F.count(F.when(F.col("act") == "open_card", True)).alias("opens"),
            F.count(F.when(F.col("act") == "like", True)).alias("likes"),
            F.count(F.when(F.col("act") == "dismiss", True)).alias("dismisses"),
            F.countDistinct("user_id").alias("users"),
        )
        .withColumn("like_rate", F.when(F.col("opens") > 0, F.col("likes") / F.col("opens")))
    )


def category_click_through(spark: SparkSession, root: str) -> DataFrame:
    """Per category group and shown position, how many shown cards were opened.

    A card is an item at a position of one answer; it counts once, however
    often it was shown or opened.
    """
    t = Tables(spark, root)
    card = ["query_id", "rank", "item_id"]
    shown = t.read("card_views").filter(F.col("item_id").isNotNull()).select(*card).distinct()
    opened = with_action(t.ui_events.filter(F.col("item_id").isNotNull())).filter(F.col("act") == "open_card").select(*card).distinct()
    groups = t.tracks.select("item_id", canonical_group("category").alias("category"))
    cards = shown.join(opened.withColumn("opened", F.lit(1)), card, "left").join(groups, "item_id", "left")
    counts = cards.groupBy(F.coalesce("category", F.lit("discover")).alias("category"), "rank").agg(
        F.count("*").alias("shown"), F.count("opened").alias("opened")
    )
    return counts.withColumn("share", F.col("opened") / F.col("shown"))
