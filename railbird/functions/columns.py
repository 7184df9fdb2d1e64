"""Column expressions shared by the jobs.  All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railbird.functions import patterns as P

# Money is computed exactly in decimal and returned as double.
MONEY = T.DecimalType(22, 6)


def normalise_line_ends(text: Column) -> Column:
    """CRLF pairs, then any remaining lone CR, become LF."""
    return F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def strip_white(text: Column) -> Column:
    """Remove Unicode white space from both ends (the byte-order mark stays)."""
    return F.btrim(text, F.lit(P.WHITE_SPACE))


def extract(text: Column, pattern: str, group: int) -> Column:
    """First match of ``pattern``'s group, or NULL when there is no match."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def money(text: Column) -> Column:
    """Parse a dollar amount written as digits into exact decimal."""
    return text.try_cast(MONEY)


def position_label(seat_number: Column, button_seat: Column) -> Column:
    """Position from seat and button, always assuming six seats (floor modulo)."""
    labels = F.array(*[F.lit(p) for p in P.POSITIONS])
    return F.try_element_at(labels, (F.pmod(seat_number - button_seat, F.lit(6)) + 1).cast("int"))


def street_ordinal(stage: Column) -> Column:
    """0..3 for preflop..river, NULL for any other stage."""
    out = F
    for i, s in enumerate(P.STREETS):
        out = out.when(stage == s, F.lit(i))
    return out.otherwise(F.lit(None).cast("int"))


def street_name(ordinal: Column) -> Column:
    """Inverse of :func:`street_ordinal`; NULL stays NULL."""
    out = F
    for i, s in enumerate(P.STREETS):
        out = out.when(ordinal == i, F.lit(s))
    return out.otherwise(F.lit(None).cast("string"))


def action_flags(action: Column) -> list[Column]:
    """Five 0/1 flags for case-sensitive substrings of the action text."""
    return [
        F.when(action.contains(word), F.lit(1)).otherwise(F.lit(0)).alias(flag)
        for flag, word in P.ACTION_WORDS
    ]
