"""Text rendering for note metadata, context blocks and prompts."""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

NO_NOTES_SUMMARY = "No clinical notes available for this patient."

# The fixed retrieval query used to pick each patient's most relevant notes.
HOUSING_QUERY = ("Patient history including housing status, social determinants of health, "
                 "psychiatric conditions, substance use, emergency visits, and discharge planning")

# The default summarisation request wrapped around each patient's note context.
PROMPT_HEAD = (
    "Based on the following clinical notes, generate a concise summary \n"
    "focusing on:\n"
    "1. Housing status and homelessness risk factors\n"
    "2. Social determinants of health\n"
    "3. Psychiatric and substance use history\n"
    "4. Recent emergency department visits\n"
    "5. Discharge planning and follow-up needs\n"
    "\n"
    "Clinical Notes:\n"
)
PROMPT_TAIL = "\n\nProvide a structured summary highlighting key risk factors:"


SPACES = " \u00a0"


def passages(text: str) -> Column:
    """The sentences and lines of a text, without the spaces around them.

    A sentence ends after a full stop, exclamation or question mark that a space follows.
    """
    parts = F.split(F.col(text), rf"(?<=[.!?])(?=[{SPACES}])|[\r\n]")
    return F.transform(parts, lambda part: F.btrim(part, F.lit(SPACES)))


def render_timestamp(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss', plus '.ffffff' when the microseconds are non-zero.

    Built from the timestamp's fields rather than ``date_format``, which would
    pass a zone-less value through the session time zone and move wall-clock
    times that fall in a daylight-saving gap.
    """
    sec = F.date_part(F.lit("SECOND"), ts)
    whole = F.floor(sec).cast("int")
    micros = ((sec - whole) * F.lit(1_000_000)).cast("int")
    base = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(ts), F.month(ts),
                           F.dayofmonth(ts), F.hour(ts), F.minute(ts), whole)
    return (F.when(ts.isNull(), F.lit(None).cast("string"))
            .when(micros == 0, base)
            .otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))


def or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def note_block(note_type: Column, note_date: Column, note_text: Column) -> Column:
    """One note's context block: type, date and content lines."""
    return F.concat(F.lit("Note Type: "), or_empty(note_type), F.lit("\nDate: "),
                    or_empty(note_date), F.lit("\nContent: "), or_empty(note_text))


_SENTENCE_END = regex.compile(r"[.!?](?=\s|$)")


def first_sentence(text: str | None) -> str:
    """The stripped text up to and including the first '.', '!' or '?' that is
    followed by white space or the end; the whole stripped text without one."""
    if text is None:
        return ""
    stripped = text.strip()
    m = _SENTENCE_END.search(stripped)
    return stripped[: m.end()] if m else stripped
