"""Physical-plan properties: JVM-only expressions and pruned nested reads."""

import re

import pytest

from syllabus.operators.file_search import unmet_searches_in_files
from syllabus.operators.sessions import late_arrivals, search_term_matches_by_course
from syllabus.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [
    "catalog_totals", "assignments_per_course", "flatten_assignments", "flatten_run_commands",
    "assignment_details", "file_manifest", "resolve_accents", "page_load_summary",
    "search_assignments", "menu_status", "filtered_menu", "resolve_assignment",
    "classify_paths", "encode_links", "resolve_previews", "attach_preview_text",
    "command_catalog", "course_tag_counts", "assignment_tag_counts", "interactions_clean",
    "course_selection_counts", "contents_decode_report",
]


def _plan(spark, df) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(spark, getattr(queries, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*)", plan)


@pytest.mark.parametrize("name", ["assignments_per_course", "catalog_totals", "empty_courses",
                                  "default_selection", "urgent_assignments"])
def test_catalog_scans_skip_file_lists(spark, small_dir, name):
    schemas = [s for s in _read_schemas(_plan(spark, getattr(queries, name)(spark, small_dir)))
               if "assignments" in s]
    assert schemas
    assert all("files:" not in s and "run:" not in s for s in schemas)


def test_action_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(spark, queries.course_selection_counts(spark, small_dir))
    for s in _read_schemas(plan):
        if "session_id" in s:
            assert "event_time" not in s and "received_at" not in s


def test_replay_uses_one_python_fold(spark, small_dir):
    plan = _plan(spark, queries.replay(spark, small_dir))
    assert plan.count("MapInPandas") == 1
    assert "BatchEvalPython" not in plan


def test_pairs_of_files_and_terms_are_not_broadcast(spark, small_dir):
    # Their files are small, but not they themselves.
    found = unmet_searches_in_files(queries.replay(spark, small_dir, keep_actions=True),
                                    queries.assignment_rows(spark, small_dir), queries.contents(spark, small_dir))
    assert not re.search(r"BroadcastHashJoin \[path", _plan(spark, found))


def test_late_arrivals_of_a_session_are_counted_in_many_tasks(spark, small_dir):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(spark, late_arrivals(queries.actions(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert re.search(r"hashpartitioning\(session_id#\d+L, _level", plan)


def test_search_terms_reach_an_assignment_together(spark, small_dir):
    # One row per assignment meets its texts, not one for each term it may hold.
    catalog, rows = queries.valid_catalog(spark, small_dir), queries.assignment_rows(spark, small_dir)
    plan = _plan(spark, search_term_matches_by_course(catalog, rows, queries.actions(spark, small_dir)))
    assert "collect_list(term" in plan
