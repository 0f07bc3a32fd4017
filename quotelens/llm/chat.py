"""Rebuilding chats from event logs and rendering them for training.

A chat service logs what happens, not what a conversation finally says: a
message starts, its text streams in as deltas, the user edits it, the assistant
writes it anew. Per conversation and message the events are put in order of
their sequence number and folded into the final text: an edit replaces all
text so far, a regeneration drops it, a delta adds to it. The final messages
are then rendered with markers around each turn and a mask of what to train on.

Everything runs as built-in functions. The fold is done per message before a
conversation comes together, so discarded drafts are gone by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Begins of control strings in common chat templates; a backslash after the first character disarms them.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"

EVENT_KINDS = ("start", "delta", "edit", "regenerate")


def escaped(text: Column) -> Column:
    """Text in which no control string of a chat template occurs; ``unescaped`` undoes it."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into one row per message: conv_id, turn, role, text.

    ``events`` has conv_id, turn (a message's place), seq (order within a message), kind
    (one of ``EVENT_KINDS``), role and text. Null texts count as empty, unknown kinds add
    nothing, and the role is that of the message's last event with one, else empty. Events
    with equal seq are ordered by kind and text. A repeated event is applied again.
    """
    kind = F.coalesce(F.col("kind"), F.lit(""))
    event = F.struct(
        F.col("seq"),
        kind.alias("kind"),
        F.when(kind.isin("delta", "edit", "start"), F.coalesce(F.col("text"), F.lit(""))).otherwise("").alias("text"),
        F.col("role"),
    )
    folded = events.select("conv_id", "turn", event.alias("event")).groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_list("event")).alias("events")
    )
    fresh = F.transform("events", lambda e: e.kind.isin("edit", "regenerate"))
    since = F.greatest(F.lit(1), F.size("events") + 1 - F.array_position(F.reverse(fresh), True).cast("int"))
    since = F.when(F.array_contains(fresh, True), since).otherwise(1)
    said = F.expr("filter(events, e -> e.role is not null)")
    return folded.withColumn("since", since).select(
        "conv_id",
        "turn",
        F.coalesce(F.try_element_at(said, F.lit(-1)).role, F.lit("")).alias("role"),
        F.array_join(F.transform(F.slice("events", F.col("since"), F.size("events")), lambda e: e.text), "").alias("text"),
    )


def rendered_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, n_turns and ``segments`` of the formatted chat.

    The segments, joined, are the formatted text; ``trained`` marks those that count for the
    loss: the escaped text of each message of ``trained_role``, without its markers. Turns come
    in order; messages that share one are ordered by role and text. A conversation becomes one
    value, as its reader needs it whole.
    """
    turns = messages.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    parts = F.transform(
        "turns",
        lambda t: F.array(
            segment(F.concat(F.lit(START), escaped(t.role), F.lit(MIDDLE)), F.lit(False)),
            segment(escaped(t.text), t.role == trained_role),
            segment(F.lit(END + "\n"), F.lit(False)),
        ),
    )
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.flatten(parts).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.trained), lambda s: unescaped(s.text)), "")


def parsed_turns(formatted: Column) -> Column:
    """Read a formatted chat back into its turns: array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    halves = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|im_sep\|>"))
    return F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(h[1]).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader of the formatted chats gets back, as counts and digests to compare with the source."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = chats.select("conv_id", formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained"))
    return read.withColumn("turns", parsed_turns(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
