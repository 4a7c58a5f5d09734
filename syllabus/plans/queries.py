"""Ready-made jobs over a folder of input tables.

Every function takes a session and the folder holding ``courses.parquet``,
``course_json.parquet``, ``file_blobs.parquet`` and ``interactions.parquet``,
and returns a DataFrame.  Jobs whose purpose is to produce a table (the
validated catalog, the contents table, the per-action replay, ...) write it
under the session's checkpoint root and return it read back, so the returned
rows are exactly what was stored.

Queries that take a parameter (a search term, a selected id) use the defaults
below; the operators in :mod:`syllabus.operators` accept any value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.operators import (file_search, flatten, previews, search, sessions, summary,
                                visits)
from syllabus.operators.replay import replay_selection
from syllabus.session import materialize, scratch_path
from syllabus.sources import catalog as catalog_src
from syllabus.sources import contents as contents_src
from syllabus.sources import draft
from syllabus.sources import interactions as interactions_src

# Parameters of the parameterised queries.
DEFAULT_TERM = "urgent"
DEFAULT_COURSE_ID = None
DEFAULT_ASSIGNMENT_ID = None


# --- inputs -----------------------------------------------------------------

def table_path(sf_dir: str, name: str) -> str:
    """Location of one input table inside the folder."""
    return os.path.join(sf_dir, f"{name}.parquet")


def valid_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The validated catalog: every course that has all required fields."""
    return catalog_src.valid_courses(catalog_src.read_catalog(spark, table_path(sf_dir, "courses")))


def assignment_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flat assignments of the validated catalog."""
    return flatten.flatten_assignments(valid_catalog(spark, sf_dir))


def file_blobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return contents_src.read_file_blobs(spark, table_path(sf_dir, "file_blobs"))


def contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded text of every linked file, keyed by path."""
    return contents_src.contents_table(file_blobs(spark, sf_dir))


def actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The action log with delivered copies removed."""
    return interactions_src.dedupe_actions(
        interactions_src.read_interactions(spark, table_path(sf_dir, "interactions")))


def replay(spark: SparkSession, sf_dir: str, keep_actions: bool = False) -> DataFrame:
    """Replayed selection state after every action of every session."""
    log = interactions_src.read_interactions(spark, table_path(sf_dir, "interactions"))
    return replay_selection(valid_catalog(spark, sf_dir), log, keep_actions=keep_actions)


def _written(spark: SparkSession, df: DataFrame, name: str,
             partition_by: list[str] | None = None) -> DataFrame:
    """Write a result under the checkpoint root and read it back."""
    path = scratch_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


# --- loading ------------------------------------------------------------------

def catalog_load_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the Parquet catalog; write valid courses and the quarantine."""
    return catalog_src.load_catalog(
        spark, table_path(sf_dir, "courses"),
        scratch_path(spark, "catalog"), scratch_path(spark, "catalog_rejects"))


def catalog_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quarantine of invalid courses, written and read back."""
    raw = catalog_src.read_catalog(spark, table_path(sf_dir, "courses"))
    return _written(spark, catalog_src.catalog_rejects(raw), "catalog_rejects")


def catalog_load_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the JSON-lines export; write accepted courses and rejects."""
    lines = catalog_src.read_course_json(spark, table_path(sf_dir, "course_json"))
    return catalog_src.load_catalog_json(
        lines, scratch_path(spark, "catalog_json"), scratch_path(spark, "json_rejects"))


def json_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of the JSON export that are not accepted, written and read back."""
    lines = catalog_src.read_course_json(spark, table_path(sf_dir, "course_json"))
    _, rejected = catalog_src.split_course_lines(lines)
    return _written(spark, rejected, "json_rejects")


def catalog_export_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the validated catalog as JSON lines and load it back."""
    out = scratch_path(spark, "catalog_export")
    catalog_src.export_catalog_json(valid_catalog(spark, sf_dir), out)
    lines = catalog_src.read_json_lines(spark, out)
    accepted, _ = catalog_src.split_course_lines(lines)
    return catalog_src.catalog_summary(accepted)


def contents_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every linked file and write the contents table."""
    return contents_src.load_contents(file_blobs(spark, sf_dir), scratch_path(spark, "contents"))


def contents_decode_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return contents_src.decode_report(file_blobs(spark, sf_dir))


def interactions_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicated action log with the ``known`` flag, written and read back."""
    raw = interactions_src.read_interactions(spark, table_path(sf_dir, "interactions"))
    return _written(spark, interactions_src.clean_interactions(raw), "interactions_clean")


# --- catalog views --------------------------------------------------------------

def flatten_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return assignment_rows(spark, sf_dir)


def flatten_course_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flatten.flatten_course_tags(valid_catalog(spark, sf_dir))


def flatten_assignment_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flatten.flatten_assignment_tags(assignment_rows(spark, sf_dir))


def flatten_run_commands(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flatten.flatten_run_commands(assignment_rows(spark, sf_dir))


def assignment_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flatten.assignment_details(assignment_rows(spark, sf_dir))


def file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return previews.file_manifest(assignment_rows(spark, sf_dir))


def catalog_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.catalog_totals(valid_catalog(spark, sf_dir))


def assignments_per_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.assignments_per_course(valid_catalog(spark, sf_dir))


def empty_courses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.empty_courses(valid_catalog(spark, sf_dir))


def course_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.course_cards(valid_catalog(spark, sf_dir), DEFAULT_COURSE_ID)


def default_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.default_selection(valid_catalog(spark, sf_dir))


def page_load_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.page_load_summary(valid_catalog(spark, sf_dir))


def resolve_accents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.resolve_accents(valid_catalog(spark, sf_dir))


def course_id_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.course_id_duplicates(valid_catalog(spark, sf_dir))


def assignment_id_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.assignment_id_duplicates(valid_catalog(spark, sf_dir))


def course_tag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.course_tag_counts(valid_catalog(spark, sf_dir))


def assignment_tag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.assignment_tag_counts(assignment_rows(spark, sf_dir))


def command_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.command_catalog(assignment_rows(spark, sf_dir))


# --- search and selection ---------------------------------------------------------

def search_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    cat = valid_catalog(spark, sf_dir)
    return search.search_assignments(cat, flatten.searchable_assignments(cat),
                                     DEFAULT_TERM, DEFAULT_COURSE_ID)


def urgent_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assignments anywhere in the catalog that mention 'urgent'."""
    cat = valid_catalog(spark, sf_dir)
    return search.search_assignments(cat, flatten.searchable_assignments(cat), "urgent").select(
        "course_pos", "assignment_pos", "assignment_id", "title")


def resolve_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    return search.resolve_course(valid_catalog(spark, sf_dir), DEFAULT_COURSE_ID)


def resolve_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return search.resolve_assignment(valid_catalog(spark, sf_dir), DEFAULT_TERM,
                                     DEFAULT_ASSIGNMENT_ID)


def menu_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    return search.menu_status(valid_catalog(spark, sf_dir), DEFAULT_TERM)


def filtered_menu(spark: SparkSession, sf_dir: str) -> DataFrame:
    return search.filtered_menu(valid_catalog(spark, sf_dir), DEFAULT_TERM)


# --- links and previews -----------------------------------------------------------

def classify_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = previews.distinct_paths(assignment_rows(spark, sf_dir))
    return previews.classify_paths(paths)


def encode_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = previews.distinct_paths(assignment_rows(spark, sf_dir))
    return previews.encode_links(paths)


def link_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every file and preview link with its address, written as a link table."""
    return _written(spark, previews.link_export(assignment_rows(spark, sf_dir)), "links")


def extension_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    return previews.extension_breakdown(assignment_rows(spark, sf_dir))


def resolve_previews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return previews.resolve_previews(assignment_rows(spark, sf_dir))


def attach_preview_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    resolved = previews.resolve_previews(assignment_rows(spark, sf_dir))
    return previews.attach_preview_text(resolved, contents(spark, sf_dir)).select(
        "course_pos", "assignment_pos", "preview_type", "path", "load_status", "text")


def failed_previews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return previews.failed_previews(assignment_rows(spark, sf_dir), contents(spark, sf_dir))


def preview_status_by_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    cat = valid_catalog(spark, sf_dir)
    return previews.preview_status_by_course(cat, flatten.flatten_assignments(cat),
                                             contents(spark, sf_dir))


def file_link_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return previews.file_link_check(assignment_rows(spark, sf_dir),
                                    file_blobs(spark, sf_dir).select("path"))


def orphan_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return previews.orphan_contents(assignment_rows(spark, sf_dir), file_blobs(spark, sf_dir))


def assignment_detail_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The detail view of every assignment, written keyed by position."""
    rows = assignment_rows(spark, sf_dir)
    details = flatten.assignment_details(rows)
    counts = rows.select(
        "course_pos", "assignment_pos",
        F.coalesce(F.size("run"), F.lit(0)).cast("bigint").alias("n_run_blocks"),
        F.coalesce(F.aggregate(
            F.coalesce("run", F.array().cast(
                "array<struct<label:string,commands:array<string>>>")),
            F.lit(0).cast("bigint"),
            lambda acc, b: acc + F.coalesce(F.size(F.filter(
                b["commands"], lambda c: c.isNotNull())), F.lit(0)).cast("bigint")),
            F.lit(0)).cast("bigint").alias("n_commands"),
        F.coalesce(F.size("files"), F.lit(0)).cast("bigint").alias("n_files"))
    loaded = previews.attach_preview_text(previews.resolve_previews(rows), contents(spark, sf_dir))
    page = (details.join(counts, ["course_pos", "assignment_pos"])
            .join(loaded, ["course_pos", "assignment_pos"]))
    out = page.select(
        "course_pos", "assignment_pos", "assignment_id", "title", "date", "summary", "tags",
        "n_run_blocks", "n_commands", "n_files", "preview_type",
        F.col("visible").alias("preview_visible"), F.col("label").alias("preview_label"),
        F.col("href").alias("preview_href"), F.col("load_status").alias("preview_status"),
        F.col("text").alias("preview_text"))
    return _written(spark, out, "assignment_pages")


# --- sessions ---------------------------------------------------------------------

def selection_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay every session and write the per-action state table."""
    return _written(spark, replay(spark, sf_dir), "selection_replay")


def course_selection_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.course_selection_counts(valid_catalog(spark, sf_dir), actions(spark, sf_dir))


def search_term_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    searchable = flatten.searchable_assignments(valid_catalog(spark, sf_dir))
    return sessions.search_term_matches(searchable, actions(spark, sf_dir))


def session_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.session_summary(actions(spark, sf_dir), replay(spark, sf_dir))


def course_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.course_transitions(valid_catalog(spark, sf_dir), replay(spark, sf_dir))


def assignment_visibility_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.assignment_visibility_counts(replay(spark, sf_dir))


def search_outcomes_by_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.search_outcomes_by_session(replay(spark, sf_dir, keep_actions=True))


def zero_result_terms_top(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.zero_result_terms_top(replay(spark, sf_dir, keep_actions=True))


def replay_visible_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    cat = valid_catalog(spark, sf_dir)
    rows = flatten.flatten_assignments(cat)
    loaded = previews.attach_preview_text(previews.resolve_previews(rows), contents(spark, sf_dir))
    return sessions.replay_visible_details(cat, replay(spark, sf_dir), loaded, rows)


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.late_arrivals(actions(spark, sf_dir))


def approx_distinct_terms_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.approx_distinct_terms_daily(actions(spark, sf_dir))


def approx_sessions_per_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.approx_sessions_per_course(replay(spark, sf_dir))


def approx_session_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.approx_session_length_quantiles(actions(spark, sf_dir))


def approx_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.approx_top_terms(actions(spark, sf_dir))



def final_page_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each session's final page after replaying all of its actions."""
    cat = valid_catalog(spark, sf_dir)
    rows = flatten.flatten_assignments(cat)
    loaded = previews.attach_preview_text(previews.resolve_previews(rows), contents(spark, sf_dir))
    return sessions.final_page_state(cat, replay(spark, sf_dir), rows, loaded)


def course_engagement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per course: sessions, actions and searches spent on it, and what it showed."""
    return sessions.course_engagement(valid_catalog(spark, sf_dir),
                                      replay(spark, sf_dir, keep_actions=True))


# --- what sessions saw and missed ---------------------------------------------------

def assignment_viewing_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per assignment: how often and how long sessions had it on screen."""
    found = visits.assignment_visits(valid_catalog(spark, sf_dir), materialize(replay(spark, sf_dir)),
                                     actions(spark, sf_dir))
    return visits.assignment_viewing_time(materialize(found))


def search_click_through(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per search text: how many searches led to a menu click, and how far down."""
    return visits.search_click_through(replay(spark, sf_dir, keep_actions=True))


def unmet_searches_in_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per search text that found nothing: the files and assignments that hold it."""
    return file_search.unmet_searches_in_files(
        replay(spark, sf_dir, keep_actions=True), assignment_rows(spark, sf_dir),
        contents(spark, sf_dir))


def catalog_from_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draft a catalog from the linked files; write it and the files outside any assignment."""
    files = file_blobs(spark, sf_dir).select("path")
    _written(spark, draft.unplaced_files(files), "unplaced_files")
    return draft.drafted_assignments(_written(spark, draft.draft_catalog(files), "draft_catalog"))


def search_term_matches_by_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    cat = valid_catalog(spark, sf_dir)
    return sessions.search_term_matches_by_course(cat, flatten.searchable_assignments(cat),
                                                  actions(spark, sf_dir))


def final_page_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.final_page_header(valid_catalog(spark, sf_dir), actions(spark, sf_dir))


def course_cards_for_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sessions.course_cards_for_selection(valid_catalog(spark, sf_dir), actions(spark, sf_dir))


def command_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per offered command: how many sessions saw it and how many copied it."""
    return visits.command_copies(valid_catalog(spark, sf_dir), assignment_rows(spark, sf_dir),
                                 replay(spark, sf_dir, keep_actions=True))
