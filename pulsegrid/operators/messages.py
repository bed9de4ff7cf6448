"""Business text messages: '~'-separated `sender~received~text` lines.

The analysis finds senders whose messages never mention an amount of
money and groups them by the exact set of texts they send.  Per-sender
work is always pre-aggregated per (sender, text) or per (sender, block
of lines) first, so one sender holding a large share of all lines is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.sources.lines import bind_fields

MESSAGE_FIELDS = ("sender", "received", "text")

# A money mention: a maximal run of ASCII digits directly followed by 元.
MONEY_PATTERN = "[0-9]+元"

# Lines per block when joining a sender's texts in two levels.
JOIN_BLOCK = 1 << 16


def bind_message_lines(lines: DataFrame) -> DataFrame:
    """Bind raw lines, keeping empty fields; a '~' in a text cuts it."""
    return bind_fields(lines, "~", MESSAGE_FIELDS, keep_trailing_empty=True)


def parse_messages(lines: DataFrame) -> DataFrame:
    """Accepted messages: line_id, sender, text."""
    bound = bind_message_lines(lines)
    return bound.where(F.col("outcome") == "accepted").select("line_id", "sender", "text")


def money_mentions(text: Column, pattern: str = MONEY_PATTERN) -> Column:
    """Number of non-overlapping money mentions in a text."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def money_mention_counts(messages: DataFrame, pattern: str = MONEY_PATTERN) -> DataFrame:
    """Money mentions per sender over all its texts, repeats included."""
    return (messages.groupBy("sender")
            .agg(F.sum(money_mentions(F.col("text"), pattern)).alias("n_matches")))


def message_templates(messages: DataFrame) -> DataFrame:
    """Texts that differ only in their ASCII digits, as one template each."""
    return (messages.withColumn("template", F.regexp_replace("text", "[0-9]+", "#"))
            .groupBy("template").agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("text").alias("texts"),
                                     F.countDistinct("sender").alias("senders")))


def _ordered_join(pairs: Column, sep: str) -> Column:
    """Join the `.v` fields of (order, v) structs in order."""
    return F.array_join(F.transform(F.sort_array(pairs), lambda p: p["v"]), sep)


def joined_texts(messages: DataFrame, sep: str = "~", pattern: str = MONEY_PATTERN,
                 order_col: str = "line_id", block: int = JOIN_BLOCK) -> DataFrame:
    """Each sender's texts in line order joined by `sep`, duplicates kept.

    Texts are first joined per block of `block` consecutive line ids,
    then the block pieces per sender, so sorting a busy sender's lines is
    shared by many tasks.  Also returns the text count and the number of
    money mentions (equal to the count in the joined text, since the
    separator cannot be part of a mention).
    """
    pieces = (messages
              .withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
              .groupBy("sender", "_block")
              .agg(_ordered_join(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                         F.col("text").alias("v"))), sep)
                   .alias("_piece"),
                   F.count(F.lit(1)).alias("_n"),
                   F.sum(money_mentions(F.col("text"), pattern)).alias("_m")))
    return (pieces.groupBy("sender")
            .agg(_ordered_join(F.collect_list(F.struct(F.col("_block").alias("o"),
                                                       F.col("_piece").alias("v"))), sep)
                 .alias("joined"),
                 F.sum("_n").alias("n_texts"),
                 F.sum("_m").alias("n_matches")))


def money_free_messages(messages: DataFrame, pattern: str = MONEY_PATTERN) -> DataFrame:
    """The messages of senders that never mention money.

    Senders are picked by their counts, so nobody's texts are gathered only
    to be thrown away."""
    spenders = messages.where(money_mentions(F.col("text"), pattern) > 0).select("sender").distinct()
    return messages.join(spenders, "sender", "left_anti")


def money_free_senders(messages: DataFrame, pattern: str = MONEY_PATTERN) -> DataFrame:
    """Senders with no money mention in any text, with their joined texts."""
    return (joined_texts(money_free_messages(messages, pattern), pattern=pattern)
            .select("sender", "joined", F.col("n_matches").cast("int").alias("n_matches")))


def sender_token_sets(messages: DataFrame, pattern: str = MONEY_PATTERN) -> DataFrame:
    """The sorted set of distinct texts of each money-free sender.

    Empty texts after a sender's last non-empty text are ignored, as a
    split of the joined text drops trailing empty pieces; a single empty
    text is a piece of its own.  Work runs on distinct (sender, text) pairs, which bounds each sender's row by its
    number of distinct texts.
    """
    pairs = (money_free_messages(messages, pattern).groupBy("sender", "text")
             .agg(F.min("line_id").alias("_first"), F.max("line_id").alias("_last"),
                  F.count(F.lit(1)).alias("_n")))
    empty = F.col("text") == ""
    per_sender = pairs.groupBy("sender").agg(
        F.sort_array(F.collect_list(F.when(~empty, F.col("text")))).alias("_texts"),
        F.min(F.when(empty, F.col("_first"))).alias("_first_empty"),
        F.max(F.when(~empty, F.col("_last"))).alias("_last_text"),
        F.sum("_n").alias("_n"))
    # '' sorts before every other text, so prepending keeps the order.
    alone = F.col("_last_text").isNull() & (F.col("_n") == 1)
    tokens = F.when(alone | (F.col("_first_empty") < F.col("_last_text")),
                    F.concat(F.array(F.lit("")), F.col("_texts"))).otherwise(F.col("_texts"))
    return per_sender.select("sender", tokens.alias("tokens"))


def tokens_from_joined(joined: Column, sep: str = "~") -> Column:
    """Sorted distinct pieces of a joined text, trailing empty pieces ignored."""
    stripped = F.regexp_replace(joined, f"(?:{sep})+\\z", "")
    pieces = F.split(stripped, sep, -1)
    return F.when((stripped == "") & (joined != ""), F.array().cast("array<string>")).otherwise(
        F.sort_array(F.array_distinct(pieces)))


def signature_counts(token_sets: DataFrame, sep: str = "~") -> DataFrame:
    """Senders per identical token set; signature = the set joined by `sep`.

    Texts never contain the separator, so equal signatures mean equal
    sets.
    """
    return (token_sets.select(F.array_join("tokens", sep).alias("signature"))
            .groupBy("signature").agg(F.count(F.lit(1)).alias("n_senders")))
