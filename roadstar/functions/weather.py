"""Expressions that read the free-text weather log.

A well-formed line reads
``Report for the district <code> dated <d/M/yyyy> time <H:mm> reads: <text>``.
Split on single spaces, token 4 is the authority code and tokens 6 and 8 the
date and time (zero-based).  The time holds the first colon, so the weather text
is what follows the second colon.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_TIME_FORMAT = "d/M/yyyy H:mm"


def tokens(value: str = "value") -> Column:
    """The line split on single spaces; empty tokens count."""
    return F.split(F.col(value), " ", -1)


def authority(value: str = "value") -> Column:
    """Token 4, the authority code; NULL when the line is shorter."""
    return F.get(tokens(value), 4)


def report_timestamp(value: str = "value") -> Column:
    """Tokens 6 and 8 read as ``d/M/yyyy H:mm`` (UTC session); NULL if invalid."""
    t = tokens(value)
    text = F.concat(F.get(t, 6), F.lit(" "), F.get(t, 8))
    return F.try_to_timestamp(text, F.lit(REPORT_TIME_FORMAT))


def report_epoch(value: str = "value") -> Column:
    """Report time in epoch seconds; NULL if the tokens do not form a time."""
    return F.unix_timestamp(report_timestamp(value))


def fact_description(value: str = "value") -> Column:
    """The third ``:`` field, spaces trimmed; NULL with fewer than three fields.

    This is how the fact load reads a report, so a description holding a colon
    is cut at it.
    """
    return F.trim(F.get(F.split(F.col(value), ":", -1), 2))


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def dimension_description(value: str = "value") -> Column:
    """The last non-empty ``:`` field, stripped: how the weather dimension reads a line.

    Trailing empty fields are dropped first, so ``Fine:`` gives ``Fine``; a line
    without a colon is taken whole and a line of colons gives ``''``.
    """
    trimmed = F.regexp_replace(F.col(value), ":+$", "")
    return strip_control(F.substring_index(trimmed, ":", -1))


def colon_count(value: str = "value") -> Column:
    return F.length(F.col(value)) - F.length(F.regexp_replace(F.col(value), ":", ""))


def after_second_colon(value: str = "value") -> Column:
    """Everything after the second ``:`` (may hold more colons); NULL with fewer than two."""
    rest = F.regexp_extract(F.col(value), r"(?s)^[^:]*:[^:]*:(.*)$", 1)
    return F.when(colon_count(value) >= 2, rest)


def observation_description(value: str = "value") -> Column:
    """Everything after the second ``:``, whitespace trimmed."""
    return F.regexp_replace(after_second_colon(value), r"^\s+|\s+$", "")


def normalised_description(description: Column) -> Column:
    """Lower case with runs of whitespace folded to one space."""
    return F.regexp_replace(F.lower(description), r"\s+", " ")


def is_observation(value: str = "value") -> Column:
    """A line the ingest accepts: authority present, valid time, two colons."""
    code = authority(value)
    return (
        code.isNotNull() & (code != "")
        & report_timestamp(value).isNotNull()
        & (colon_count(value) >= 2)
    )


def line_class(value: str = "value") -> Column:
    """Why a line fails to parse, or ``ok``: the first class that applies."""
    t = tokens(value)
    return (
        F.when(F.regexp_replace(F.col(value), r"^\s+|\s+$", "") == "", "blank")
        .when(F.size(t) < 9, "short")
        .when(report_timestamp(value).isNull(), "bad_time")
        .when(colon_count(value) < 2, "no_description")
        .when(F.instr(F.regexp_extract(F.col(value), r"(?s)^[^:]*:[^:]*:(.*)$", 1), ":") > 0,
              "description_with_colon")
        .otherwise("ok")
    )
