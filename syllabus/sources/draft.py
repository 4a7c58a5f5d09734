"""Drafting a catalog from a folder of linked files.

A path reads course folder / assignment folder / file, with any folders in between.
Every course folder becomes a course and every assignment folder an assignment that
links its files, so uploaded coursework appears before anyone has described it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus.operators.ranks import global_ranks
from syllabus.schema import ASSIGNMENT_DDL, CATALOG_SCHEMA


def _parts(paths: DataFrame) -> DataFrame:
    return paths.select("path", F.split("path", "/", -1).alias("_parts"))


def unplaced_files(blobs: DataFrame) -> DataFrame:
    """Paths with fewer than three parts, which belong to no assignment folder."""
    return _parts(blobs).filter(F.size("_parts") < 3).select("path")


def draft_catalog(blobs: DataFrame) -> DataFrame:
    """A catalog with the courses, assignments and files that the folder's paths describe.

    Courses and assignments stand in order of their folders' names, by code point.  A
    course folder's name up to its first ``_`` is the code and the rest the name; without
    one, both are the whole name.  What a folder can't tell stays empty.  Positions are
    global ranks, an assignment's less that of its course's first, so neither all courses
    nor a course with very many assignments are numbered by one task.
    """
    files = _parts(blobs).filter(F.size("_parts") >= 3).select(
        F.col("_parts")[0].alias("course"), F.col("_parts")[1].alias("folder"),
        F.struct("path", F.element_at("_parts", -1).alias("label")).alias("_file"))
    folders = files.groupBy("course", "folder").agg(F.sort_array(F.collect_list("_file")).alias("_files"))
    ranked = global_ranks(folders, ["course", "folder"], "_rank")
    links = F.transform("_files", lambda f: F.struct(f["label"].alias("label"), f["path"].alias("path")))
    known = {"id": F.col("folder"), "title": F.col("folder"), "files": links}
    assignment = F.struct(*[known.get(name, F.lit(None)).alias(name) for name in
                            ("id", "title", "date", "summary", "tags", "preview", "run", "files")])
    courses = ranked.groupBy("course").agg(F.sort_array(F.collect_list(
        F.struct("_rank", assignment.cast(ASSIGNMENT_DDL).alias("a")))).alias("_ranked"))
    name = F.col("course")
    cut = F.instr(name, "_")
    known = {"course_pos": F.col("course_pos"), "id": name,
             "code": F.when(cut > 0, F.substring_index(name, "_", 1)).otherwise(name),
             "name": F.when(cut > 0, F.substring(name, cut + 1, F.length(name))).otherwise(name),
             "summary": F.lit(""), "assignments": F.col("_ranked.a")}
    return global_ranks(courses, ["course"], "course_pos").select(*[
        known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields])


def drafted_assignments(catalog: DataFrame) -> DataFrame:
    """One row per assignment of a drafted catalog, with its course and files."""
    return catalog.select(
        "course_pos", F.col("id").alias("course_id"), "code", "name",
        F.posexplode("assignments").alias("assignment_pos", "a")).select(
        "course_pos", "course_id", "code", "name", F.col("assignment_pos").cast("bigint"),
        F.col("a.id").alias("assignment_id"), F.col("a.files").alias("files"))
