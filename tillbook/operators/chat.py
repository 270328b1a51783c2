"""Assistant chat history kept as a message table.

Messages are ``conv_id, turn, role, text`` (plus ``ts`` where idle expiry matters);
system prompts are not part of the history. History is bounded per conversation and
conversations idle for over an hour are dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import to_ts_lit
from tillbook.functions.text import is_blank, utf16_length

# Longest accepted message, in UTF-16 code units, and the idle time before a
# conversation is dropped.
MAX_MESSAGE_UNITS = 500
IDLE_LIMIT = dt.timedelta(hours=1)


def chat_messages(conversations: DataFrame) -> DataFrame:
    """The user and assistant messages of a conversation log (system prompts left out)."""
    return conversations.where(~F.col("role").eqNullSafe(F.lit("system")))


def trim_history(messages: DataFrame, max_pairs: int = 15) -> DataFrame:
    """Keep the ``2 * max_pairs`` most recent messages of each conversation.

    ``row_number() <= n`` over a per-conversation window is planned as a group limit, so
    each map task forwards at most ``n`` rows per conversation before the shuffle.
    """
    w = Window.partitionBy("conv_id").orderBy(F.desc_nulls_last("turn"), F.desc_nulls_last("text"))
    return (messages.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= 2 * max_pairs)
            .select("conv_id", "turn", "role", "text"))


def pair_turns(messages: DataFrame) -> DataFrame:
    """Pair messages by position (1-2, 3-4, ...) into user and assistant halves."""
    w = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), F.asc_nulls_first("text"))
    pos = messages.select("conv_id", F.coalesce(F.col("text"), F.lit("")).alias("t"),
                          F.row_number().over(w).alias("pos"))
    pairs = (pos.withColumn("pair_no", ((F.col("pos") + 1) / 2).cast("int"))
             .groupBy("conv_id", "pair_no")
             .agg(F.max(F.when(F.col("pos") % 2 == 1, F.col("t"))).alias("user_text"),
                  F.coalesce(F.max(F.when(F.col("pos") % 2 == 0, F.col("t"))), F.lit("")).alias("assistant_text")))
    return pairs.withColumn("n_pairs", F.max("pair_no").over(Window.partitionBy("conv_id")).cast("int"))


def evict_conversations(messages: DataFrame, cleared: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Drop cleared conversations and those idle for more than an hour at ``as_of``.

    A conversation's last activity is its latest message at or before ``as_of``; kept
    conversations keep all their messages.
    """
    now = to_ts_lit(as_of)
    active = (messages.where(F.col("ts") <= now).groupBy("conv_id")
              .agg(F.max("ts").alias("_last"))
              .where(F.col("_last") >= now - F.expr(f"INTERVAL {int(IDLE_LIMIT.total_seconds())} SECONDS"))
              .join(cleared.select("conv_id"), "conv_id", "left_anti")
              .select("conv_id"))
    return messages.join(active, "conv_id", "left_semi")


def validate_messages(messages: DataFrame, max_units: int = MAX_MESSAGE_UNITS) -> DataFrame:
    """Blank text, a missing conversation id, then text over ``max_units`` UTF-16 units."""
    error = (F.when(is_blank("text"), F.lit("EMPTY_MESSAGE"))
             .when(F.col("conv_id").isNull(), F.lit("MISSING_SESSION"))
             .when(utf16_length("text") > max_units, F.lit("MESSAGE_TOO_LONG")))
    return messages.select("conv_id", "turn", error.alias("error_code"))
