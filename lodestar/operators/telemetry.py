"""Client telemetry (``ui_events``): normalised actions and engagement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import normalise_action

KNOWN_ACTIONS = (
    "page_view",
    "send",
    "open_card",
    "like",
    "dismiss",
    "scroll",
    "new_chat",
    "voice_click",
)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (double deliveries are copies)."""
    return events.dropDuplicates(["event_id"])


def with_action(events: DataFrame, name: str = "act") -> DataFrame:
    return events.withColumn(name, normalise_action("action"))


def touches(events: DataFrame, *actions: str) -> DataFrame:
    """Distinct events with one of ``actions``, as ``act``, that name an item."""
    return distinct_events(with_action(events.filter(F.col("item_id").isNotNull())).filter(F.col("act").isin(*actions)))


def engagements(events: DataFrame) -> DataFrame:
    """Open and like events that name an item."""
    return touches(events, "open_card", "like")


def first_engagements(events: DataFrame) -> DataFrame:
    """``user_id``, ``item_id`` and ``ts`` of the first open or like for each user and item."""
    wanted = with_action(events.filter(F.col("item_id").isNotNull())).filter(F.col("act").isin("open_card", "like"))
    return wanted.groupBy("user_id", "item_id").agg(F.min("ts").alias("ts"))
