"""Searching the catalog and resolving selections with the page's fallbacks.

A search term is trimmed like browser input and matched as a lowercased
literal substring of an assignment's title, summary or any single tag.  A
course id that matches nothing falls back to the first course; a selected
assignment that a search hides falls back to the first match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syllabus.functions.text import assignment_matches, trim_term


def _lowered_term(term: str | None) -> Column:
    return F.lower(trim_term(F.lit(term if term is not None else "")))


def resolve_course(catalog: DataFrame, course_id: str | None) -> DataFrame:
    """The course a selected id resolves to: one row, or none for no courses.

    The least ``course_pos`` whose id equals ``course_id`` exactly wins; when no
    id matches, the least ``course_pos`` overall.  One global aggregation with
    ``min_by``: every task reduces its rows to one candidate before the
    shuffle, so nothing is sorted.
    """
    miss = ~F.col("id").eqNullSafe(F.lit(course_id)) if course_id is not None else F.lit(True)
    best = catalog.select(
        "course_pos", "id", miss.alias("is_fallback")
    ).agg(F.min_by(F.struct("course_pos", "id", "is_fallback"),
                   F.struct(F.col("is_fallback"), F.col("course_pos"))).alias("c"))
    return best.filter(F.col("c").isNotNull()).select(
        F.col("c.course_pos").alias("course_pos"),
        F.col("c.id").alias("course_id"),
        F.col("c.is_fallback").alias("is_fallback"))


def search_assignments(catalog: DataFrame, assignments: DataFrame, term: str | None,
                       course_id: str | None = None) -> DataFrame:
    """Assignments matching ``term``, in one resolved course or in all courses.

    The match is a filter on the flat assignment table; scoping to a course is
    a join with the one-row result of :func:`resolve_course`, which Spark
    broadcasts.
    """
    lowered = _lowered_term(term)
    matched = assignments.filter(assignment_matches(F.struct(
        F.col("title"), F.col("summary"), F.col("tags")), lowered))
    if course_id is not None:
        target = resolve_course(catalog, course_id).select(
            F.col("course_pos").alias("_target"))
        matched = matched.join(F.broadcast(target),
                               F.col("course_pos") == F.col("_target")).drop("_target")
    return matched.select("course_pos", "assignment_pos", "course_id",
                          "assignment_id", "title")


def menu_status(catalog: DataFrame, term: str | None) -> DataFrame:
    """Per course: how many assignments a term shows, and the menu status.

    Counting runs on each course row with ``filter`` over its array, so no
    unnesting or shuffle is needed.  The status depends on the term, not on why
    the menu is empty: an empty course with a non-empty term is 'no_results'.
    """
    lowered = _lowered_term(term)
    n = F.size(F.filter("assignments", lambda a: assignment_matches(a, lowered))).cast("bigint")
    return catalog.select(
        "course_pos", F.col("id").alias("course_id"), n.alias("n_matches")
    ).withColumn(
        "status",
        F.when(F.col("n_matches") > 0, F.lit("ok"))
        .when(lowered != F.lit(""), F.lit("no_results"))
        .otherwise(F.lit("no_assignments")))


def filtered_menu(catalog: DataFrame, term: str | None) -> DataFrame:
    """The filtered menu of every course with each entry's menu position.

    Positions are ranks among a course's matches; they are computed on the
    course row (filter the array of positions, then explode it), so a course
    with many assignments never becomes a shuffled window partition.
    """
    lowered = _lowered_term(term)
    indexed = F.transform("assignments", lambda a, i: F.struct(
        i.cast("bigint").alias("assignment_pos"), a["id"].alias("assignment_id"),
        a["title"].alias("title"), assignment_matches(a, lowered).alias("hit")))
    hits = F.filter(indexed, lambda x: x["hit"])
    return catalog.select(
        "course_pos", F.posexplode(hits).alias("menu_pos", "m")
    ).select("course_pos", F.col("m.assignment_pos").alias("assignment_pos"),
             F.col("menu_pos").cast("bigint").alias("menu_pos"),
             F.col("m.assignment_id").alias("assignment_id"),
             F.col("m.title").alias("title"))


def resolve_assignment(catalog: DataFrame, term: str | None,
                       assignment_id: str | None) -> DataFrame:
    """Per course with matches: the kept selection, else the first match."""
    lowered = _lowered_term(term)
    indexed = F.transform("assignments", lambda a, i: F.struct(
        i.cast("bigint").alias("assignment_pos"), a["id"].alias("assignment_id"),
        assignment_matches(a, lowered).alias("hit")))
    hits = F.filter(indexed, lambda x: x["hit"])
    wanted = F.lit(assignment_id).cast("string")
    kept = F.filter(hits, lambda x: x["assignment_id"].eqNullSafe(wanted))
    chosen = F.coalesce(F.get(kept, 0), F.get(hits, 0))
    out = catalog.select(
        "course_pos", chosen.alias("c"), (F.size(kept) > 0).alias("kept"))
    return out.filter(F.col("c").isNotNull()).select(
        "course_pos", F.col("c.assignment_pos").alias("assignment_pos"),
        F.col("c.assignment_id").alias("assignment_id"), "kept")
