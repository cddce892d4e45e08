"""Downtime-reason cells: numbered headings followed by free text.

Two readings are provided. The *display* reading follows the daily report:
each heading's text runs from its label to the first ``digit.`` (so
``換線1.5H`` reads as ``換線``) and stays on the label's line. The *full*
reading takes everything up to the next heading label, across lines; it
decides whether a run has a problem and feeds the reasons table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taktline.functions.text import strip_text
from taktline.profiles import NO_ANOMALY, REASON_HEADINGS, reason_template

# (?d): only '\n' ends a line for '.'; (?U): Unicode \s and \d.
_FLAGS = "(?dU)"


def _quote(text: str) -> str:
    return r"\Q" + text + r"\E"


def _display_pattern(dept: str, index: int) -> str:
    headings = REASON_HEADINGS[dept]
    label = _quote(headings[index].label)
    if dept == "EOL":
        return _FLAGS + label + r"\s*(.*?)(?=\s*\d\.)"
    if index == len(headings) - 1:
        return _FLAGS + label + r"(.*)"
    return _FLAGS + label + r"(.*?)(?=\s*\d\.)"


def _full_pattern(dept: str, index: int) -> str:
    headings = REASON_HEADINGS[dept]
    label = _quote(headings[index].label)
    later = [_quote(h.label) for h in headings[index + 1:]]
    stop = "|".join(later + [r"\z"])
    return "(?sU)" + label + r"(.*?)(?=" + stop + ")"


def _full_texts(text: Column, dept: str) -> list[Column]:
    """Per heading, the full text with line breaks as spaces, trimmed."""
    out = []
    for i in range(len(REASON_HEADINGS[dept])):
        raw = F.regexp_extract(text, _full_pattern(dept, i), 1)
        out.append(strip_text(F.regexp_replace(raw, r"\r\n|\r|\n", " ")))
    return out


def display_reasons(text: Column, dept: str) -> Column:
    """``key:text`` for each heading with display text, joined by ``, ``.

    Null or the untouched template gives ``''``; a filled cell with no
    heading text gives the no-anomaly marker.
    """
    parts = []
    for i, heading in enumerate(REASON_HEADINGS[dept]):
        found = strip_text(F.regexp_extract(text, _display_pattern(dept, i), 1))
        parts.append(F.when(found != "", F.concat(F.lit(heading.category + ":"), found)))
    joined = F.concat_ws(", ", *parts)
    return (F.when(text.isNull(), F.lit(""))
            .when(strip_text(text) == reason_template(dept), F.lit(""))
            .when(joined == "", F.lit(NO_ANOMALY))
            .otherwise(joined))


def has_reason(text: Column, dept: str) -> Column:
    """True when some heading carries text under the full reading."""
    cond = F.lit(False)
    for found in _full_texts(text, dept):
        cond = cond | (found != "")
    return F.coalesce(cond, F.lit(False))


def reason_entries(text: Column, dept: str) -> Column:
    """Array of (category, reason) structs for headings with full text."""
    structs = [
        F.struct(F.lit(h.category).alias("category"), found.alias("reason"))
        for h, found in zip(REASON_HEADINGS[dept], _full_texts(text, dept))
    ]
    return F.filter(F.array(*structs), lambda s: s["reason"] != "")
