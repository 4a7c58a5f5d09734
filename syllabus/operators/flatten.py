"""Unnesting the catalog while keeping every array position.

Positions are zero-based indexes in the stored arrays, taken before any
filtering, and together with ``course_pos`` they are the row keys of the flat
tables.  Every function here is a narrow transformation (``posexplode`` plus
projections): no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Display label of a run block whose label is missing or empty ("run").
DEFAULT_RUN_LABEL = "실행"

_ASSIGNMENT_FIELDS = ["title", "date", "summary", "tags", "preview", "run", "files"]


def flatten_assignments(catalog: DataFrame) -> DataFrame:
    """One row per assignment with its course key and position, as stored."""
    exploded = catalog.select(
        "course_pos", F.col("id").alias("course_id"),
        F.posexplode("assignments").alias("assignment_pos", "a"))
    return exploded.select(
        "course_pos", "course_id",
        F.col("assignment_pos").cast("bigint").alias("assignment_pos"),
        F.col("a.id").alias("assignment_id"),
        *[F.col(f"a.{name}").alias(name) for name in _ASSIGNMENT_FIELDS],
    )


def flatten_course_tags(catalog: DataFrame) -> DataFrame:
    """One row per course tag in stored order; repeats and NULL elements kept."""
    return catalog.select(
        "course_pos", F.posexplode("tags").alias("tag_pos", "tag")
    ).select("course_pos", F.col("tag_pos").cast("bigint").alias("tag_pos"), "tag")


def flatten_assignment_tags(assignments: DataFrame) -> DataFrame:
    """One row per assignment tag in stored order; repeats and NULLs kept."""
    return assignments.select(
        "course_pos", "assignment_pos", F.posexplode("tags").alias("tag_pos", "tag")
    ).select("course_pos", "assignment_pos",
             F.col("tag_pos").cast("bigint").alias("tag_pos"), "tag")


def flatten_files(assignments: DataFrame) -> DataFrame:
    """One row per file link: position, label and raw path."""
    return assignments.select(
        "course_pos", "assignment_pos", F.posexplode("files").alias("file_pos", "f")
    ).select("course_pos", "assignment_pos",
             F.col("file_pos").cast("bigint").alias("file_pos"),
             F.col("f.label").alias("label"), F.col("f.path").alias("path"))


def flatten_run_commands(assignments: DataFrame) -> DataFrame:
    """One row per command of each run block, with the block's display label.

    A block with no commands keeps one row with NULL position and command.
    Commands are text and are never executed.
    """
    blocks = assignments.select(
        "course_pos", "assignment_pos", F.posexplode("run").alias("block_pos", "b"))
    commands = blocks.select(
        "course_pos", "assignment_pos",
        F.col("block_pos").cast("bigint").alias("block_pos"),
        F.coalesce(F.nullif(F.col("b.label"), F.lit("")),
                   F.lit(DEFAULT_RUN_LABEL)).alias("label"),
        F.posexplode_outer("b.commands").alias("command_pos", "command"))
    return commands.select(
        "course_pos", "assignment_pos", "block_pos", "label",
        F.col("command_pos").cast("bigint").alias("command_pos"), "command")


def assignment_details(assignments: DataFrame) -> DataFrame:
    """Detail fields with display defaults and flags for run, files and preview."""
    return assignments.select(
        "course_pos", "assignment_pos", "assignment_id", "title",
        F.coalesce("date", F.lit("")).alias("date"),
        F.coalesce("summary", F.lit("")).alias("summary"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        F.coalesce(F.size("run") > 0, F.lit(False)).alias("has_run"),
        F.coalesce(F.size("files") > 0, F.lit(False)).alias("has_files"),
        F.col("preview").isNotNull().alias("has_preview"),
    )


def searchable_assignments(catalog: DataFrame) -> DataFrame:
    """One row per assignment with only the fields a search reads.

    Zipping the extracted field arrays (instead of exploding whole assignment
    structs) lets the Parquet scan read just ``id``, ``title``, ``summary`` and
    ``tags`` of each assignment.
    """
    zipped = F.arrays_zip(
        F.col("assignments.id").alias("assignment_id"), F.col("assignments.title").alias("title"),
        F.col("assignments.summary").alias("summary"), F.col("assignments.tags").alias("tags"))
    exploded = catalog.select("course_pos", F.col("id").alias("course_id"),
                              F.posexplode(zipped).alias("assignment_pos", "a"))
    return exploded.select(
        "course_pos", "course_id",
        F.col("assignment_pos").cast("bigint").alias("assignment_pos"),
        F.col("a.assignment_id").alias("assignment_id"), F.col("a.title").alias("title"),
        F.col("a.summary").alias("summary"), F.col("a.tags").alias("tags"))
