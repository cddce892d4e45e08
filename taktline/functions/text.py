"""Text and number cell normalisation as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (and str.strip() removes):
# ASCII white space and separators, NEL, no-break space, the Unicode space
# separators, line and paragraph separators and the ideographic space.
# Spark's trim() alone removes only ' '.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip_text(col: Column) -> Column:
    """Trim Unicode white space (newlines, ideographic space) at both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalize_clock(col: Column) -> Column:
    """Render a clock cell the way the daily report shows it.

    ``1900…`` (a time of 24:00 read as a date) becomes ``00:00``; five
    characters (``08:00``) stay; anything else loses its last three
    characters (``08:00:00`` -> ``08:00``, ``8:00`` -> ``8``). Null gives ``''``.
    """
    return (F.when(col.isNull(), F.lit(""))
            .when(col.startswith("1900"), F.lit("00:00"))
            .when(F.length(col) == 5, col)
            .otherwise(col.substr(F.lit(1), F.length(col) - 3)))


def adaptive_round(col: Column) -> Column:
    """Half-even rounding to 4 decimals below 2 (negatives included), else 2."""
    return F.when(col < 2, F.bround(col, 4)).otherwise(F.bround(col, 2))


def order_class(work_order: Column) -> Column:
    """Order class from the leading digit: 1 mass production, 3 trial."""
    return (F.when(work_order.startswith("1"), F.lit("mass"))
            .when(work_order.startswith("3"), F.lit("trial"))
            .otherwise(F.lit("other")))


def work_order_text(col: Column, dept: str) -> Column:
    """Clean a work-order cell into its text form.

    SMT drops every leading quote, EOL one leading quote, ASSY every quote
    anywhere. A number read as a decimal (``300012345678.0``) is written
    back as integer text. Null gives ``''``.
    """
    if dept == "SMT":
        text = F.regexp_replace(col, r"^['\"]+", "")
        text = F.regexp_replace(text, r"\.0$", "")
    elif dept == "EOL":
        text = F.regexp_replace(col, r"^['\"]", "")
        text = F.regexp_replace(text, r"\.0$", "")
    else:
        text = F.regexp_replace(col, r"['\"]", "")
        text = F.regexp_replace(text, r"^([+-]?\d+)\.\d*$", "$1")
    return F.coalesce(text, F.lit(""))


def integer_text(col: Column) -> Column:
    """Minutes written as ``15`` or ``15.0`` -> ``15`` (other text unchanged)."""
    return F.regexp_replace(strip_text(col), r"^([+-]?\d+)\.\d*$", "$1")


def matches_all_words(columns: list[Column], search: str) -> Column:
    """True when every white-space separated word of ``search`` occurs,
    ignoring case, in at least one of ``columns`` (not necessarily the same
    one for every word). An empty search matches everything."""
    cond = F.lit(True)
    lowered = [F.lower(F.coalesce(c.cast("string"), F.lit(""))) for c in columns]
    for word in search.split():
        needle = F.lit(word.lower())
        hit = F.lit(False)
        for low in lowered:
            hit = hit | F.contains(low, needle)
        cond = cond & hit
    return cond
