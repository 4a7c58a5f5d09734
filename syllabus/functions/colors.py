"""Accent colours: default value and split into red, green and blue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour used when a course has no accent or an empty one.
DEFAULT_ACCENT = "#7ff0d5"


def resolved_accent(accent: Column) -> Column:
    """The stored accent, or the default when it is NULL or empty."""
    return F.coalesce(F.nullif(accent, F.lit("")), F.lit(DEFAULT_ACCENT))


def _hex6(accent: Column) -> Column:
    """Six hex digits of an accent, or NULL when it is malformed.

    The first '#' is removed wherever it stands; the rest must be three or six
    hex digits, and three are doubled.
    """
    digits = F.regexp_replace(accent, r"^([^#]*)#", "$1")
    return (F.when(digits.rlike(r"^[0-9a-fA-F]{6}\z"), digits)
            .when(digits.rlike(r"^[0-9a-fA-F]{3}\z"),
                  F.regexp_replace(digits, "(.)", "$1$1")))


def rgb_channels(accent: Column) -> tuple[Column, Column, Column]:
    """Red, green and blue (0-255) of an accent; NULL when malformed."""
    hex6 = _hex6(accent)
    return tuple(
        F.conv(F.substring(hex6, start, 2), 16, 10).cast("int")
        for start in (1, 3, 5)
    )
