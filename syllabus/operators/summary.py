"""Counts, cards, defaults and duplicate reports over the catalog.

Course-level results are projections of the course rows (sizes and first
elements of arrays), so they need no shuffle.  "First course" is a scalar
subquery (``DataFrame.scalar``): Spark computes it once as a global minimum with
partial aggregation, and no table data reaches the Python driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syllabus.functions.colors import resolved_accent, rgb_channels


def n_assignments() -> Column:
    """Size of the assignments array; reads only the nested ``id`` field."""
    return F.coalesce(F.size(F.col("assignments.id")), F.lit(0)).cast("bigint")


def first_course_pos(catalog: DataFrame) -> Column:
    """Least ``course_pos`` of the catalog, as a scalar subquery column."""
    return catalog.select(F.min("course_pos")).scalar()


def first_course_id(catalog: DataFrame) -> Column:
    """Id of the course with the least ``course_pos``, as a scalar subquery."""
    return catalog.select(F.min_by("id", "course_pos")).scalar()


def catalog_totals(catalog: DataFrame) -> DataFrame:
    """Exactly one row: number of courses and of assignments (zeros when empty)."""
    return catalog.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_courses"),
        F.coalesce(F.sum(n_assignments()), F.lit(0)).cast("bigint").alias("n_assignments"))


def assignments_per_course(catalog: DataFrame) -> DataFrame:
    """Assignment count of every course, zero for courses with none."""
    return catalog.select("course_pos", F.col("id").alias("course_id"),
                          n_assignments().alias("n_assignments"))


def empty_courses(catalog: DataFrame) -> DataFrame:
    """Courses whose assignments array is empty."""
    return (catalog.filter(F.size(F.col("assignments.id")) == 0)
            .select("course_pos", F.col("id").alias("course_id"), "code", "name"))


def course_cards(catalog: DataFrame, course_id: str | None) -> DataFrame:
    """One card per course; cards whose id equals ``course_id`` are active.

    No fallback applies here: an unknown or NULL id leaves every card inactive.
    """
    active = (F.col("id") == F.lit(course_id)) if course_id is not None else F.lit(False)
    return catalog.select(
        "course_pos", F.col("id").alias("course_id"), "code", "name", "summary",
        n_assignments().alias("n_assignments"),
        F.coalesce(active, F.lit(False)).alias("is_active"))


def default_selection(catalog: DataFrame) -> DataFrame:
    """Each course's opening assignment and the course a fresh visit starts on."""
    return catalog.select(
        "course_pos", F.col("id").alias("course_id"),
        F.get(F.col("assignments.id"), 0).alias("first_assignment_id"),
        (F.col("course_pos") == first_course_pos(catalog)).alias("is_initial"))


def resolve_accents(catalog: DataFrame) -> DataFrame:
    """Accent with its default, split into red, green and blue."""
    accent = resolved_accent(F.col("accent"))
    r, g, b = rgb_channels(accent)
    return catalog.select("course_pos", accent.alias("accent"),
                          r.alias("r"), g.alias("g"), b.alias("b"))


def page_load_summary(catalog: DataFrame) -> DataFrame:
    """Everything a fresh visit shows for every course.

    The visit starts on the least ``course_pos``; every course sharing its id
    is active.
    """
    accent = resolved_accent(F.col("accent"))
    r, g, b = rgb_channels(accent)
    return catalog.select(
        "course_pos", F.col("id").alias("course_id"), "code", "name", "summary",
        n_assignments().alias("n_assignments"),
        F.coalesce(F.col("id") == first_course_id(catalog), F.lit(False)).alias("is_active"),
        (F.col("course_pos") == first_course_pos(catalog)).alias("is_initial"),
        F.get(F.col("assignments.id"), 0).alias("first_assignment_id"),
        accent.alias("accent"), r.alias("r"), g.alias("g"), b.alias("b"))


def course_id_duplicates(catalog: DataFrame) -> DataFrame:
    """Course ids held by two or more courses, with the one lookups reach."""
    return (catalog.filter(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("course_id"))
            .agg(F.count(F.lit(1)).alias("n_courses"),
                 F.min("course_pos").alias("first_pos"),
                 F.sort_array(F.collect_list("course_pos")).alias("positions"))
            .filter("n_courses > 1"))


def assignment_id_duplicates(catalog: DataFrame) -> DataFrame:
    """Assignment ids repeated inside one course.

    Computed on each course row: group its positions by id with
    ``array_distinct``/``filter``, so duplicates are found without a shuffle.
    """
    ids = F.col("assignments.id")
    indexed = F.transform(ids, lambda x, i: F.struct(x.alias("id"), i.cast("bigint").alias("pos")))
    distinct_ids = F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))
    groups = F.transform(distinct_ids, lambda d: F.struct(
        d.alias("assignment_id"),
        F.transform(F.filter(indexed, lambda e: e["id"] == d), lambda e: e["pos"]).alias("positions")))
    exploded = catalog.select("course_pos", F.explode(groups).alias("g"))
    return exploded.select(
        "course_pos", F.col("g.assignment_id").alias("assignment_id"),
        F.size("g.positions").cast("bigint").alias("n_assignments"),
        F.get(F.col("g.positions"), 0).alias("first_pos"),
        F.col("g.positions").alias("positions"),
    ).filter("n_assignments > 1")


def _first_occurrence_flags(values: Column) -> Column:
    """Elements of an array paired with "this is its first occurrence"."""
    return F.transform(values, lambda v, i: F.struct(
        v.alias("value"),
        (F.array_position(values, v) == i + 1).alias("first")))


def _value_counts(rows: DataFrame, values: Column, holder_name: str,
                  value_name: str) -> DataFrame:
    """Count holders containing each value and total occurrences.

    One explode and one aggregation; partial aggregation before the shuffle
    keeps a very common value from landing all its rows on one task.
    """
    exploded = rows.select(F.explode(_first_occurrence_flags(values)).alias("e"))
    return (exploded.filter(F.col("e.value").isNotNull())
            .groupBy(F.col("e.value").alias(value_name))
            .agg(F.sum(F.col("e.first").cast("bigint")).alias(holder_name),
                 F.count(F.lit(1)).alias("n_occurrences")))


def course_tag_counts(catalog: DataFrame) -> DataFrame:
    """Per exact course tag: courses carrying it and total occurrences."""
    return _value_counts(catalog, F.col("tags"), "n_courses", "tag").select(
        "tag", "n_courses", "n_occurrences")


def assignment_tag_counts(assignments: DataFrame) -> DataFrame:
    """Per exact assignment tag: assignments carrying it and occurrences."""
    return _value_counts(assignments, F.col("tags"), "n_assignments", "tag").select(
        "tag", "n_assignments", "n_occurrences")


def command_catalog(assignments: DataFrame) -> DataFrame:
    """Every distinct command with how many assignments and blocks offer it."""
    commands = F.flatten(F.transform(
        F.coalesce("run", F.array().cast("array<struct<label:string,commands:array<string>>>")),
        lambda b: F.coalesce(b["commands"], F.array().cast("array<string>"))))
    return _value_counts(assignments, commands, "n_assignments", "command").select(
        "command", "n_assignments", "n_occurrences")
