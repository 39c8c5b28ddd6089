"""Conversations from messages that quote each other.

Lines that start with ``>`` are quoted, one level for every mark.  Quoted lines are
normalised, hashed and joined to the messages that wrote them, which shows what a message
answers even where no reply header is left.  The result are the messages without quotes,
each with the one it answers, the start of its conversation and its place in reply order,
formatted as chat turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.session import cut_lineage

MARKS = r"^(?:[ \t]*>)+"
#: A line that announces a quotation, such as "On Monday, Kim wrote:".
ANNOUNCEMENT = r"^\s*On\b.*\bwrote:\s*$"


def _lines(text: Column) -> Column:
    """Lines as (level, line): level 0 is the message's own text, -1 an announcement."""
    raw = F.split(F.coalesce(text, F.lit("")), "\r?\n")
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))
    following = lambda i: F.get(raw, i + 1)
    return F.transform(raw, lambda line, i: F.struct(
        F.when(line.rlike(ANNOUNCEMENT) & F.coalesce(following(i).rlike(MARKS), F.lit(False)), -1)
        .otherwise(level(line)).alias("level"),
        F.regexp_replace(line, MARKS + " ?", "").alias("line")))


def _passage(line: Column) -> Column:
    """Hash of a line without regard to case, spacing and punctuation at its ends."""
    return F.xxhash64(F.regexp_replace(F.lower(line), r"^[\W_]+|[\W_]+$|(\s)\s+", "$1"))


def reply_links(messages: DataFrame) -> DataFrame:
    """What each message answers: conv_id, turn and parent, the turn of the answered message.

    A quoted passage counts for the last message before the quoting one that wrote it.
    Quotes of a lower level decide, then the number of quoted lines that only one earlier
    message wrote, then that of the others, each divided by its writers, then the later turn.
    """
    lines = messages.where("conv_id IS NOT NULL AND turn IS NOT NULL").select(
        "conv_id", "turn", F.explode(_lines(F.col("text"))).alias("l")).select(
        "conv_id", "turn", "l.level", _passage(F.col("l.line")).alias("passage"), (F.trim("l.line") != "").alias("filled")
    ).where("filled AND level >= 0")
    # One row for each writer and each quote of a passage.  In order of turn, with quotes before the
    # writers of the same turn, the writers met so far are the earlier ones.
    met = lines.groupBy("conv_id", "passage", "turn", "level").count()
    so_far = Window.partitionBy("conv_id", "passage").orderBy("turn", F.col("level").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    writer = F.when(F.col("level") == 0, F.col("turn"))
    quoted = met.select("conv_id", "turn", "level", "count", F.max(writer).over(so_far).alias("parent"),
                        F.count(writer).over(so_far).alias("writers")).where("level > 0 AND parent IS NOT NULL")
    votes = quoted.groupBy("conv_id", "turn", "parent", "level").agg(
        F.sum(F.when(F.col("writers") == 1, F.col("count")).otherwise(0)).alias("sure"),
        F.round(F.sum(F.col("count") / F.col("writers")), 6).alias("lines"))
    best = F.max(F.struct(-F.col("level"), "sure", "lines", "parent"))
    return votes.groupBy("conv_id", "turn").agg(best.alias("best")).select("conv_id", "turn", "best.parent")


def reply_order(keys: DataFrame, links: DataFrame) -> DataFrame:
    """Start and depth of every message of ``keys`` (conv_id, turn) along ``links``.

    Each round doubles the steps a message has followed, so long chains take few rounds.
    Returns conv_id, turn, parent, start and depth (0 for the start itself).
    """
    first = keys.join(links, ["conv_id", "turn"], "left")
    state = cut_lineage(first.select(
        "conv_id", "turn", "parent", F.coalesce("parent", "turn").alias("start"),
        F.col("parent").isNotNull().cast("int").alias("depth"), F.col("parent").isNotNull().alias("open")))
    while not state.where("open").isEmpty():
        # Only messages that have not reached their start yet go on.
        above = state.select("conv_id", F.col("turn").alias("start"), F.col("start").alias("higher"),
                             F.col("depth").alias("more"), F.col("open").alias("further"))
        moved = state.where("open").drop("open").join(above, ["conv_id", "start"]).select(
            "conv_id", "turn", "parent", F.col("higher").alias("start"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("further").alias("open"))
        state = cut_lineage(state.where("NOT open").unionByName(moved))
    return state.drop("open")


def chat_turns(messages: DataFrame) -> DataFrame:
    """Turn ``messages`` (conv_id, turn, role, text) into chat turns in reply order.

    Returns conv_id, turn, role, parent, start, depth, text (the message's own lines) and
    chat (role and text between turn marks).  Reading a conversation by start, depth and
    turn shows every message after the one it answers.  Every row comes back once:
    messages that share conv_id and turn answer the same message, and those without
    either start a conversation.  A message of quotes only has an empty text, and a NULL
    role is read as user.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    keys = messages.select("conv_id", "turn").where("conv_id IS NOT NULL AND turn IS NOT NULL").distinct()
    placed = messages.join(reply_order(keys, reply_links(messages)), ["conv_id", "turn"], "left")
    own = F.array_join(F.transform(F.filter(_lines(F.col("text")), lambda l: l["level"] == 0), lambda l: l["line"]), "\n")
    turns = placed.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), "parent",
                          F.coalesce("start", "turn").alias("start"), F.coalesce("depth", F.lit(0)).alias("depth"),
                          F.regexp_replace(own, r"^\s+|\s+$", "").alias("text"))
    return turns.withColumn("chat", F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n")))
