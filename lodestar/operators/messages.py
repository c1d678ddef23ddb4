"""Client message log: the chat list the client keeps, as a table.

Rows are ``(conv_id, seq)`` positions of the client's list: user rows carry
the typed text, answer rows (``type = 'ai'``) the category and the cards
shown. Neighbour lookups run in per-(conversation, position block) windows;
every other step is a map or a key aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators import sequence as S

from lodestar.functions.text import first_set, is_blank


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(conv_id, seq)``; repeated log rows are copies."""
    return messages.dropDuplicates(["conv_id", "seq"])


def n_cards(items: Column | str = "items") -> Column:
    """Number of cards, with a null list counting as none."""
    c = F.col(items) if isinstance(items, str) else items
    return F.coalesce(F.size(c), F.lit(0)).cast("int")


def drop_blank_questions(messages: DataFrame) -> DataFrame:
    """Remove user rows whose text is blank; answers always stay."""
    return messages.filter(~((F.col("type") == "user") & is_blank("text")))


SEQ_BUCKET = 4096


def with_neighbours(messages: DataFrame) -> DataFrame:
    """Add the previous and next message's type, seq, ts and card count.

    Windows run per (conversation, block of ``SEQ_BUCKET`` positions) and the
    neighbours across block edges are carried from a per-block summary, so
    even an unusually long conversation is spread over several tasks.
    """
    m = messages.withColumn("_bucket", F.floor(F.col("seq") / F.lit(SEQ_BUCKET))).withColumn(
        "_nb",
        F.struct(
            F.col("type").alias("type"),
            F.col("seq").alias("seq"),
            F.col("ts").alias("ts"),
            n_cards("items").alias("items"),
        ),
    )
    m = S.previous_value(m, ["conv_id"], ["seq"], "_nb", "_prev")
    m = S.next_value(m, ["conv_id"], ["seq"], "_nb", "_next")
    return m.select(
        *[c for c in messages.columns],
        F.col("_prev.type").alias("prev_type"),
        F.col("_next.type").alias("next_type"),
        F.col("_next.seq").alias("next_seq"),
        F.col("_next.ts").alias("next_ts"),
        F.col("_next.items").alias("next_items"),
    )


def card_titles(items: Column | str = "items") -> Column:
    """Title shown per card: title, else track_name, else 'Untitled'."""
    c = F.col(items) if isinstance(items, str) else items
    titles = F.transform(c, lambda card: first_set(card["title"], card["track_name"], default="Untitled"))
    return F.coalesce(titles, F.array().cast("array<string>"))
