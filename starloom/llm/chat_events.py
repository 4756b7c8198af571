"""Conversations rebuilt from the log of a chat service and rendered for training.

The log holds events: whole messages, streamed pieces of them, edits and regenerations.
Each conversation's events are folded in their order into the messages that its users
saw last, which are then written as one text with marks around every turn::

    <turn>assistant
    All pieces of the answer
    </turn>

A mark that occurs inside a text gets a backslash in front, and loses it again when the text is
read back; the real marks never follow a backslash.  The rendered text comes in segments that say whether a
model should learn from them, so no positions have to be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<turn>", "\n</turn>\n"
LEARNT_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    """``text`` with a backslash before each mark."""
    return F.regexp_replace(text, "(</?turn>)", r"\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(</?turn>)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """The messages that remain of ``events`` (conv_id, seq, message, kind, role, text).

    ``message`` numbers the messages of a conversation and ``seq`` its events.  By ``kind``, an event

    * ``message`` writes the whole message anew, with its role,
    * ``delta`` adds its text at the end,
    * ``edit`` replaces the text so far and keeps the role,
    * ``regenerate`` removes the message and all later ones written so far.

    Returns conv_id, message, role and text.  A NULL text is empty; the role is the last one
    named, NULL if none is.  A repeated event counts once, and events of one ``seq`` apply in
    the order of their kind and text.  Events with another kind, or without ``conv_id``, ``message`` or
    ``seq``, are left out.

    Pieces are first joined for each message, so only whole messages meet by conversation.
    """
    known = events.where("conv_id is not null and message is not null and seq is not null"
                         " and kind in ('message', 'delta', 'edit', 'regenerate')")
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    messages = known.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set(F.when(F.col("kind") != "regenerate", event))).alias("events"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("removed"),
        F.max(F.when(F.col("kind").isin("message", "edit"), F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))).alias("whole"))
    # A message loses all events up to the last removal of itself or of an earlier message.
    messages = messages.selectExpr("conv_id", "message", "events", "whole", """
        max(removed) over (partition by conv_id order by message
                           rows between unbounded preceding and current row) as removed""")
    kept = F.filter("events", lambda e: F.col("removed").isNull() | (e.seq > F.col("removed")))
    text = F.filter("kept", lambda e: F.col("whole").isNull() | (F.struct(e.seq, e.kind, e.text) >= F.col("whole")))
    roles = F.filter("kept", lambda e: e.role.isNotNull())
    return messages.withColumn("kept", kept).where(F.size("kept") > 0).select(
        "conv_id", "message", F.try_element_at(roles, F.lit(-1)).role.alias("role"),
        F.array_join(F.transform(text, lambda e: e.text), "").alias("text"))


def render_conversations(messages: DataFrame, learnt_roles: tuple[str, ...] = LEARNT_ROLES) -> DataFrame:
    """One row per conversation with its messages (conv_id, message, role, text) as marked ``segments``.

    The segments' texts, joined, are the rendered conversation; those with ``learn`` hold
    the texts of ``learnt_roles``, one each.  NULL roles and texts count as empty.  Line
    ends within a role become spaces.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("message", F.translate(escape(role), "\r\n", "  ").alias("role"), escape(text).alias("text"),
                    role.isin(*learnt_roles).alias("learn"))

    def segments(turn: Column) -> Column:
        return F.array(F.struct(F.concat(F.lit(START), turn.role, F.lit("\n")).alias("text"), F.lit(False).alias("learn")),
                       F.struct(turn.text.alias("text"), turn.learn.alias("learn")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))

    return messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def rendered_text(segments: Column) -> Column:
    """The whole text of rendered segments."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(rendered: Column) -> Column:
    """The turns (role, text) of a rendered text, as they were before rendering."""
    parts = F.filter(F.split(rendered, END), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(unescape(F.substr(role, F.lit(len(START) + 1))).alias("role"),
                        unescape(F.substr(part, F.length(role) + 2)).alias("text"))

    return F.transform(parts, turn)


def learnt_texts(segments: Column) -> Column:
    """The texts that a model learns from, as they were before rendering."""
    return F.transform(F.filter(segments, lambda s: s.learn), lambda s: unescape(s.text))
