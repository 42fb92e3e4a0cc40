r"""Render conversations as training text that can be read back without loss.

A turn is rendered as

    ### role
    text
    </turn>

Rendered turns are read back by the parser below.  Where the result differs from the
source, the text holds something that the format uses itself; a backslash then goes in
front of each such string (also of one that already follows backslashes), and the turn is
read back again.  A turn that still came out different would stop the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
CONTROL = rf"({OPEN}|{CLOSE})"

#: In the role's line: character and what stands for it. A backslash comes first.
ROLE_CODES = (("\\", "\\b"), ("\n", "\\n"), ("#", "\\h"), ("<", "\\l"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*){CONTROL}", r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*){CONTROL}", "$1$2")


def _header(role: Column) -> Column:
    for plain, code in ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def _role(line: Column) -> Column:
    for plain, code in reversed(ROLE_CODES):
        line = F.replace(line, F.lit(code), F.lit(plain))
    return line


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text).

    The text of a turn that isn't closed exactly once, at its end, is null.
    """
    def turn(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        body = F.split(piece.substr(F.length(line) + 2, F.length(piece)), rf"(?<!\\){CLOSE}", -1)
        closed = (F.size(body) == 2) & (body[1] == "\n") & body[0].endswith("\n")
        text = F.when(closed, unescape(body[0].substr(F.lit(1), F.length(body[0]) - 1)))
        return F.struct(_role(line).alias("role"), text.alias("text"))

    pieces = F.split(formatted, rf"(?<!\\){OPEN}", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def render_turn(role: Column, text: Column) -> Column:
    """One rendered turn: plain if it reads back as it was, else escaped."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))

    def framed(content: Column) -> Column:
        return F.concat(_header(role), content, F.lit(f"\n{CLOSE}\n"))

    plain, escaped = framed(text), framed(escape(text))
    return (F.when(parse(plain).eqNullSafe(source), plain)
            .when(parse(escaped).eqNullSafe(source), escaped)
            .otherwise(F.raise_error(F.concat(F.lit("turn can't be read back: "), role))))


def format_conversations(turns: DataFrame, conversation: str = "conv_id",
                         trained_role: str = "assistant") -> DataFrame:
    """(conversation, formatted, loss): one training text per conversation.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are in order of ``turn``, null last, ties by role and text; repeated rows
    stay.
    Null roles and texts are empty ones.  ``loss`` holds the spans of ``formatted``, in code
    points, end exclusive, that a model is to learn: the texts of ``trained_role``.
    """
    def text(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    rendered = turns.select(
        conversation, F.struct(F.isnull("turn"), "turn", text("role").alias("role"), text("text").alias("text"),
                               render_turn(text("role"), text("text")).alias("out")).alias("t"))
    grouped = rendered.groupBy(conversation).agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def add(state: Column, t: Column) -> Column:
        end = state["end"] + F.length(t["out"])
        span = F.struct((state["end"] + F.length(_header(t["role"]))).alias("start"),
                        (end - len(f"\n{CLOSE}\n")).alias("end"))
        return F.struct(end.alias("end"), F.when(
            t["role"] == trained_role, F.concat(state["loss"], F.array(span)))
            .otherwise(state["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return grouped.select(
        conversation, F.array_join(F.transform("turns", lambda t: t["out"]), "").alias("formatted"),
        F.aggregate("turns", nothing, add)["loss"].alias("loss"))


def loss_text(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        formatted.substr(s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe each by what its training text reads back as."""
    out = format_conversations(turns).withColumns(
        {"turns": parse(F.col("formatted")), "learned": loss_text(F.col("formatted"), F.col("loss"))})
    text = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(text, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
