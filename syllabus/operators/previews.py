"""Links and previews: classification, encoding, file checks and loading.

Paths are compared byte for byte everywhere: no case folding and no Unicode
normalization, the way a static file server looks a path up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus.functions.links import encode_uri, path_extension, preview_type


def link_occurrences(assignments: DataFrame) -> DataFrame:
    """Every file link and every present preview as one row.

    ``kind`` is 'file' (with ``file_pos``) or 'preview' (``file_pos`` NULL).
    Built as a union of two projections of the same scan; no shuffle.
    """
    files = assignments.select(
        "course_pos", "assignment_pos", F.posexplode("files").alias("file_pos", "f")
    ).select("course_pos", "assignment_pos", F.lit("file").alias("kind"),
             F.col("file_pos").cast("bigint").alias("file_pos"),
             F.col("f.label").alias("label"), F.col("f.path").alias("path"))
    previews = assignments.filter(F.col("preview").isNotNull()).select(
        "course_pos", "assignment_pos", F.lit("preview").alias("kind"),
        F.lit(None).cast("bigint").alias("file_pos"),
        F.col("preview.label").alias("label"), F.col("preview.path").alias("path"))
    return files.unionByName(previews)


def distinct_paths(assignments: DataFrame) -> DataFrame:
    """Distinct non-NULL paths used by files or previews."""
    return (link_occurrences(assignments).filter(F.col("path").isNotNull())
            .select("path").distinct())


def classify_paths(paths: DataFrame, path_col: str = "path") -> DataFrame:
    """Adds ``ext`` and ``preview_type`` to a table of paths."""
    p = F.col(path_col)
    return paths.withColumn("ext", path_extension(p)).withColumn("preview_type", preview_type(p))


def encode_links(paths: DataFrame, path_col: str = "path") -> DataFrame:
    """Adds the browser-encoded ``href`` of a path column."""
    return paths.withColumn("href", encode_uri(F.col(path_col)))


def file_manifest(assignments: DataFrame) -> DataFrame:
    """Every file link with position, label, raw path and encoded address."""
    files = assignments.select(
        "course_pos", "assignment_pos", F.posexplode("files").alias("file_pos", "f"))
    return files.select(
        "course_pos", "assignment_pos", F.col("file_pos").cast("bigint").alias("file_pos"),
        F.col("f.label").alias("label"), F.col("f.path").alias("path"),
        encode_uri(F.col("f.path")).alias("href"))


def link_export(assignments: DataFrame) -> DataFrame:
    """File and preview links with their encoded address and preview class."""
    links = link_occurrences(assignments)
    return links.select(
        "course_pos", "assignment_pos", "kind", "file_pos", "label", "path",
        encode_uri(F.col("path")).alias("href"),
        preview_type(F.col("path")).alias("preview_type"))


def extension_breakdown(assignments: DataFrame) -> DataFrame:
    """Per extension: file links, previews and the extension's preview class."""
    links = link_occurrences(assignments).filter(F.col("path").isNotNull())
    return (links.select(path_extension(F.col("path")).alias("ext"), "kind")
            .groupBy("ext")
            .agg(F.count(F.when(F.col("kind") == "file", 1)).alias("n_file_links"),
                 F.count(F.when(F.col("kind") == "preview", 1)).alias("n_previews"))
            # An extension holds no '.', so classifying it as a path gives its class.
            .select("ext", preview_type(F.col("ext")).alias("preview_type"),
                    "n_file_links", "n_previews"))


def resolve_previews(assignments: DataFrame) -> DataFrame:
    """For every assignment: preview class, visibility, label, path and href.

    A missing or empty label falls back to the path.  A preview of unknown
    class is hidden; there is no fallback to one of the assignment's files.
    """
    path = F.col("preview.path")
    ptype = preview_type(path)
    visible = ptype.isNotNull()
    return assignments.select(
        "course_pos", "assignment_pos",
        ptype.alias("preview_type"),
        visible.alias("visible"),
        F.when(visible, F.coalesce(F.nullif(F.col("preview.label"), F.lit("")), path)).alias("label"),
        F.when(visible, path).alias("path"),
        F.when(visible, encode_uri(path)).alias("href"))


def attach_preview_text(previews: DataFrame, contents: DataFrame) -> DataFrame:
    """Adds ``load_status`` and ``text`` to resolved previews.

    Only 'code' previews are looked up.  The lookup is a left join on the exact
    path, so a missing file marks its row 'failed' and drops nothing; row count
    equals the input's because ``contents`` holds each path once.  Spark picks
    broadcast or shuffled join from the size of ``contents`` at run time, and
    adaptive execution splits a path that a large share of previews point to.
    """
    lookup = contents.select(F.col("path").alias("_cpath"), F.col("text").alias("_text"))
    joined = previews.join(
        lookup,
        (F.col("preview_type") == F.lit("code")) & (F.col("path") == F.col("_cpath")),
        "left")
    status = (F.when(F.col("preview_type") != F.lit("code"), F.lit("not_applicable"))
              .when(F.col("preview_type").isNull(), F.lit("not_applicable"))
              .when(F.col("_cpath").isNotNull(), F.lit("loaded"))
              .otherwise(F.lit("failed")))
    return joined.select(
        *[c for c in previews.columns],
        F.coalesce(status, F.lit("not_applicable")).alias("load_status"),
        F.when(F.col("_cpath").isNotNull(), F.col("_text")).alias("text"))


def failed_previews(assignments: DataFrame, contents: DataFrame) -> DataFrame:
    """Code previews whose file is missing, with the stored preview path."""
    loaded = attach_preview_text(resolve_previews(assignments), contents)
    ids = assignments.select("course_pos", "assignment_pos", "assignment_id")
    return (loaded.filter(F.col("load_status") == "failed")
            .join(ids, ["course_pos", "assignment_pos"])
            .select("course_pos", "assignment_pos", "assignment_id", "path"))


def preview_status_by_course(catalog: DataFrame, assignments: DataFrame,
                             contents: DataFrame) -> DataFrame:
    """Per course: hidden, embedded, loaded and failed previews; zeros kept.

    Aggregates the flat preview rows by course (partial aggregation before the
    shuffle), then joins the course list so empty courses report zeros.
    """
    loaded = attach_preview_text(resolve_previews(assignments), contents)
    counts = loaded.groupBy("course_pos").agg(
        F.count(F.when(F.col("preview_type").isNull(), 1)).alias("n_hidden"),
        F.count(F.when(F.col("preview_type") == "iframe", 1)).alias("n_iframe"),
        F.count(F.when(F.col("load_status") == "loaded", 1)).alias("n_loaded"),
        F.count(F.when(F.col("load_status") == "failed", 1)).alias("n_failed"))
    courses = catalog.select("course_pos")
    out = courses.join(counts, "course_pos", "left")
    return out.select("course_pos", *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("n_hidden", "n_iframe", "n_loaded", "n_failed")])


def file_link_check(assignments: DataFrame, blob_paths: DataFrame) -> DataFrame:
    """Every file link with a path, and whether the folder holds that path."""
    files = file_manifest(assignments).filter(F.col("path").isNotNull())
    present = blob_paths.select(F.col("path").alias("_bpath")).distinct()
    joined = files.join(present, F.col("path") == F.col("_bpath"), "left")
    return joined.select("course_pos", "assignment_pos", "file_pos", "path",
                         F.col("_bpath").isNotNull().alias("exists"))


def orphan_contents(assignments: DataFrame, blobs: DataFrame) -> DataFrame:
    """Files in the folder that no file link or preview points to.

    An anti join against the distinct linked paths.
    """
    linked = distinct_paths(assignments)
    return (blobs.join(linked, "path", "left_anti")
            .select("path", "size_bytes", "modified_at"))
