"""Search-text handling: trimming and the literal, case-insensitive match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a browser's String.prototype.trim removes from both ends: tab,
# line feed, vertical tab, form feed, carriage return, every Unicode space
# separator (Zs), line and paragraph separators, and the byte-order mark.
TRIM_CLASS = r"[\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
_TRIM_PATTERN = rf"^{TRIM_CLASS}+|{TRIM_CLASS}+\z"


def trim_term(col: Column | str) -> Column:
    """Strip leading and trailing white space the way a browser trims input.

    Spark's ``trim`` only removes ASCII spaces, so tabs, no-break and
    ideographic spaces need this pattern instead.
    """
    return F.regexp_replace(_col(col), _TRIM_PATTERN, "")


def field_contains(field: Column, needle: Column) -> Column:
    """Literal substring test after lowercasing; NULL fields never match."""
    return F.coalesce(F.lower(field).contains(needle), F.lit(False))


def assignment_matches(assignment: Column, lowered_term: Column) -> Column:
    """True when an assignment matches an already trimmed and lowered term.

    The title, the summary and each tag are tested on their own, so a term
    never matches across two fields.  An empty term matches everything.
    ``lower`` applies the full Unicode mapping, including final sigma.
    """
    tag_hit = F.coalesce(
        F.exists(assignment["tags"], lambda t: F.lower(t).contains(lowered_term)),
        F.lit(False),
    )
    return (
        (lowered_term == F.lit(""))
        | field_contains(assignment["title"], lowered_term)
        | field_contains(assignment["summary"], lowered_term)
        | tag_hit
    )


def lowered_texts(assignment: Column) -> Column:
    """The lowered title, summary and tags of an assignment, for :func:`texts_match`."""
    return F.concat(F.array(F.lower(assignment["title"]), F.lower(assignment["summary"])),
                    F.coalesce(F.transform(assignment["tags"], lambda t: F.lower(t)),
                               F.array().cast("array<string>")))


def texts_match(texts: Column, lowered_term: Column) -> Column:
    """:func:`assignment_matches` for texts that are lowered already."""
    return (lowered_term == F.lit("")) | F.coalesce(
        F.exists(texts, lambda t: t.contains(lowered_term)), F.lit(False))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
