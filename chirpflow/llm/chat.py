r"""Training texts from conversation logs.

A log holds events of messages: pieces of a streamed answer, edits that replace
a message, regenerations that start it anew. ``fold_events`` puts each message's
events in order and keeps its final text; ``render`` writes the messages of a
conversation in one template::

    ### role: text</turn>

Backslashes and the template's own control strings inside a text are escaped
with backslashes, so ``read_back`` recovers every role and text. Each piece of
the output says whether it counts for the loss, which only assistant texts do.

Null texts and roles count as empty, rows with a null conversation form one, and
events with equal sequence numbers are ordered by their content. Everything is
DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kinds of events.
PIECE, EDIT, REGENERATION = "piece", "edit", "regeneration"
ASSISTANT = "assistant"

_START, _AFTER_ROLE, _END = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    """Put a backslash before each backslash and into each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(text, "#(?=##)", r"#\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """``conversation, message, role, text``: the final state of every message.

    ``events`` has ``conversation, message, sequence, kind, role, text``.
    Messages are folded one by one, so a long conversation spreads over tasks.
    """
    event = F.struct("sequence", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    log = events.groupBy("conversation", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    # What came before the last edit or regeneration no longer counts.
    starts = F.transform("log", lambda e, k: F.when(e["kind"].isin(EDIT, REGENERATION), k).otherwise(0))
    last = F.slice("log", F.array_max(starts) + 1, F.size("log"))
    return log.select("conversation", "message", F.col("log")[0]["role"].alias("role"), F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conversation, pieces``: each conversation as pieces of ``text`` with the flag ``loss``.

    The pieces joined together are the formatted conversation; messages follow
    each other in order of ``message``.
    """
    # A colon and blank inside a role would end it.
    role = F.replace(escape(F.col("role")), F.lit(_AFTER_ROLE), F.lit(":\\ "))
    pieces = F.array(
        F.struct(F.concat(F.lit(_START), role, F.lit(_AFTER_ROLE)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == ASSISTANT).alias("loss")),
        F.struct(F.lit(_END).alias("text"), F.lit(False).alias("loss")),
    )
    ordered = F.sort_array(F.collect_list(F.struct("message", pieces.alias("pieces"))))
    return messages.groupBy("conversation").agg(F.flatten(F.transform(ordered, lambda m: m["pieces"])).alias("pieces"))


def formatted(pieces: Column) -> Column:
    """The whole text of a rendered conversation."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def loss_text(pieces: Column) -> Column:
    """All text that counts for the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def read_back(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    turns = F.filter(F.split(text, _END), lambda t: t != "")
    body = F.transform(turns, lambda t: F.substr(t, F.lit(len(_START) + 1)))

    def role(turn: Column) -> Column:
        return F.substring_index(turn, _AFTER_ROLE, 1)

    return F.transform(body, lambda t: F.struct(unescape(role(t)).alias("role"), unescape(F.substr(t, F.length(role(t)) + len(_AFTER_ROLE) + 1)).alias("text")))


def events_of_turns(conversations: DataFrame) -> DataFrame:
    """Events of a table of whole turns (``conv_id, turn, role, text``): one for each row.

    Rows that share a turn number stay separate messages, ordered by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    return conversations.select(
        F.col("conv_id").alias("conversation"), F.struct("turn", place.alias("place")).alias("message"), F.lit(0).alias("sequence"), F.lit(PIECE).alias("kind"), "role", "text"
    )
