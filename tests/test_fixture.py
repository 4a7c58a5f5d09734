"""Operators on a small hand-built catalog with hand-worked expectations.

All names, paths and texts below are made up for the test.
"""

import pytest

from syllabus.functions.links import encode_uri, path_extension, preview_type
from syllabus.functions.text import trim_term
from syllabus.operators import flatten, previews, search, summary
from syllabus.operators.replay import replay_selection
from syllabus.schema import CATALOG_SCHEMA


def _a(id, title, date=None, summary=None, tags=None, preview=None, run=None, files=None):
    return {"id": id, "title": title, "date": date, "summary": summary, "tags": tags,
            "preview": preview, "run": run, "files": files}


COURSES = [
    {"course_pos": 0, "id": "net", "code": "01", "name": "Networks", "summary": "Services",
     "accent": "#0af", "tags": ["Infra"], "assignments": [
         _a("a1", "Socket lab", date="03·02", summary="TCP and UDP echo", tags=["Python", "CLI"],
            files=[{"label": "Server", "path": "net/에코 서버.py"},
                   {"label": "Folder", "path": "net/routers"}]),
         _a("a2", "Data API", tags=["REST"], preview={"label": "", "path": "net/README.MD"},
            run=[{"label": None, "commands": ["make", "make check"]},
                 {"label": "Notes", "commands": None}]),
         _a("a3", "보고서 100%", summary="Rapid report", files=[],
            preview={"label": "Report", "path": "net/report (2).pdf"})]},
    {"course_pos": 1, "id": "empty", "code": "02", "name": "Empty", "summary": "Nothing yet",
     "accent": None, "tags": None, "assignments": []},
    {"course_pos": 2, "id": "stats", "code": "03", "name": "Statistics", "summary": "Tables",
     "accent": "#12345", "tags": ["EDA", "EDA"], "assignments": [
         _a("a1", "Trade tables", summary="", tags=["Sheets"],
            preview={"label": "Sheet", "path": "stats/trade.xls"}),
         _a("b2", "Notes", preview={"label": "Notes", "path": "stats/missing.txt"})]},
]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(COURSES, CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def assignments(catalog):
    return flatten.flatten_assignments(catalog)


@pytest.fixture(scope="module")
def contents(spark):
    return spark.createDataFrame([("net/README.MD", "hello")], "path string, text string")


def test_structure_counts(catalog, assignments):
    assert assignments.count() == 5
    assert flatten.flatten_course_tags(catalog).count() == 3
    assert flatten.flatten_assignment_tags(assignments).count() == 4
    assert flatten.flatten_files(assignments).count() == 2
    runs = [tuple(r) for r in flatten.flatten_run_commands(assignments)
            .orderBy("block_pos", "command_pos").select("label", "command").collect()]
    assert runs == [("실행", "make"), ("실행", "make check"), ("Notes", None)]
    totals = summary.catalog_totals(catalog).first()
    assert (totals.n_courses, totals.n_assignments) == (3, 5)
    per = {r.course_pos: r.n_assignments for r in summary.assignments_per_course(catalog).collect()}
    assert per == {0: 3, 1: 0, 2: 2}


def test_details_and_defaults(catalog, assignments):
    a2 = flatten.assignment_details(assignments).filter("course_pos = 0 AND assignment_id = 'a2'").first()
    assert (a2.date, a2.summary, a2.has_run, a2.has_preview, a2.has_files) == ("", "", True, True, False)
    first = {r.course_pos: (r.first_assignment_id, r.is_initial)
             for r in summary.default_selection(catalog).collect()}
    assert first == {0: ("a1", True), 1: (None, False), 2: ("a1", False)}
    cards = summary.course_cards(catalog, "nope").collect()
    assert len(cards) == 3 and not any(c.is_active for c in cards)


def test_course_fallbacks(catalog):
    assert search.resolve_course(catalog, "stats").first().course_id == "stats"
    miss = search.resolve_course(catalog, "nope").first()
    assert (miss.course_id, miss.is_fallback) == ("net", True)


@pytest.mark.parametrize("term,expected", [
    ("  ", ["a1", "a2", "a3"]),
    (" API ", ["a2", "a3"]),
    ("cli", ["a1"]),
    ("보고", ["a3"]),
    ("%", ["a3"]),
    ("python cli", []),
    ("infra", []),
    ("03·02", []),
    ("routers", []),
])
def test_search_in_one_course(catalog, assignments, term, expected):
    rows = search.search_assignments(catalog, assignments, term, "net").orderBy("assignment_pos")
    assert [r.assignment_id for r in rows.collect()] == expected


def test_menu_status_and_assignment_fallback(catalog):
    blank = {r.course_pos: r.status for r in search.menu_status(catalog, "").collect()}
    assert blank == {0: "ok", 1: "no_assignments", 2: "ok"}
    api = {r.course_pos: r.status for r in search.menu_status(catalog, "api").collect()}
    assert api == {0: "ok", 1: "no_results", 2: "no_results"}
    kept = search.resolve_assignment(catalog, "api", "a3").first()
    assert (kept.assignment_id, kept.kept) == ("a3", True)
    moved = search.resolve_assignment(catalog, "api", "a1").first()
    assert (moved.assignment_id, moved.kept) == ("a2", False)


def test_previews_and_loading(assignments, contents):
    resolved = previews.resolve_previews(assignments)
    loaded = {(r.course_pos, r.assignment_pos): (r.preview_type, r.visible, r.label, r.load_status)
              for r in previews.attach_preview_text(resolved, contents).collect()}
    assert loaded == {
        (0, 0): (None, False, None, "not_applicable"),
        (0, 1): ("code", True, "net/README.MD", "loaded"),
        (0, 2): ("iframe", True, "Report", "not_applicable"),
        (2, 0): (None, False, None, "not_applicable"),
        (2, 1): ("code", True, "Notes", "failed"),
    }


@pytest.mark.parametrize("path,ptype,href", [
    ("net/report (2).pdf", "iframe", "net/report%20(2).pdf"),
    ("가.PY", "code", "%EA%B0%80.PY"),
    ("a+b#c 100%.md", "code", "a+b#c%20100%25.md"),
    ("md", "code", "md"),
    ("v1.2/readme", None, "v1.2/readme"),
    ("a.pdf?x=1", None, "a.pdf?x=1"),
    ("a.", None, "a."),
])
def test_path_classes_and_encoding(spark, path, ptype, href):
    df = spark.createDataFrame([(path,)], "p string")
    row = df.select(preview_type(df.p).alias("t"), encode_uri(df.p).alias("h")).first()
    assert (row.t, row.h) == (ptype, href)


def test_encoding_keeps_uri_punctuation(spark):
    text = "".join(chr(c) for c in range(32, 127))
    row = spark.createDataFrame([(text,)], "p string").select(encode_uri("p")).first()[0]
    from tests.brute import encode_uri as reference
    assert row == reference(text)


def test_extension_rules(spark):
    df = spark.createDataFrame([("v1.2/readme",), ("a.",), ("a.pdf?x=1",), ("X.TXT",)], "p string")
    assert [r[0] for r in df.select(path_extension(df.p)).collect()] == ["2/readme", "", "pdf?x=1", "txt"]


def test_accents(catalog, spark):
    got = {r.course_pos: (r.accent, r.r, r.g, r.b) for r in summary.resolve_accents(catalog).collect()}
    assert got == {0: ("#0af", 0, 170, 255), 1: ("#7ff0d5", 127, 240, 213),
                   2: ("#12345", None, None, None)}
    odd = spark.createDataFrame([("a#bc",), (" #abc",), ("##abc",), ("#12345g",), ("ABCDEF",)],
                                "accent string")
    rows = [tuple(r)[2:] for r in summary.resolve_accents(
        odd.selectExpr("0L as course_pos", "accent")).collect()]
    assert rows == [(170, 187, 204), (None, None, None), (None, None, None), (None, None, None),
                    (171, 205, 239)]


def test_trim_like_a_browser(spark):
    # Tabs, no-break, ideographic spaces and a byte-order mark around the text.
    df = spark.createDataFrame([("\t 　 api ﻿\n",), ("a b",)], "t string")
    assert [r[0] for r in df.select(trim_term(df.t)).collect()] == ["api", "a b"]


def test_lowercase_is_full_unicode(spark, catalog):
    # A made-up title with a final sigma and a dotted capital I.
    rows = [dict(COURSES[0], course_pos=9, id="greek", assignments=[
        _a("g1", "ΟΔΥΣΣΕΥΣ İstanbul")])]
    cat = spark.createDataFrame(rows, CATALOG_SCHEMA)
    asg = flatten.flatten_assignments(cat)
    assert search.search_assignments(cat, asg, "ευς").count() == 1
    assert search.search_assignments(cat, asg, "i̇stanbul").count() == 1


def test_session_trace(spark, catalog):
    actions = [(1, "search", "api"), (2, "select_assignment", "1"), (3, "search", "zzz"),
               (4, "search", ""), (5, "select_course", "empty"), (6, "search", "x"),
               (7, "select_course", "nope"), (8, "select_assignment", "9")]
    df = spark.createDataFrame([(7, s, a, g) for s, a, g in actions],
                               "session_id bigint, seq bigint, action string, arg string")
    got = [(r.course_id, r.selected_id, r.visible_id, r.status)
           for r in replay_selection(catalog, df, chunk_rows=2).orderBy("seq").collect()]
    assert got == [
        ("net", "a2", "a2", "ok"), ("net", "a3", "a3", "ok"), ("net", "a3", None, "no_results"),
        ("net", "a3", "a3", "ok"), ("empty", None, None, "no_assignments"),
        ("empty", None, None, "no_results"), ("net", "a1", "a1", "ok"), ("net", "a1", "a1", "ok")]


def test_empty_catalog(spark):
    empty = spark.createDataFrame([], CATALOG_SCHEMA)
    totals = summary.catalog_totals(empty).collect()
    assert [tuple(r) for r in totals] == [(0, 0)]
    assert search.resolve_course(empty, "net").count() == 0
    assert search.menu_status(empty, "api").count() == 0
    assert summary.default_selection(empty).count() == 0
    assert flatten.flatten_assignments(empty).count() == 0


def test_invalid_courses_are_quarantined(spark):
    from syllabus.sources.catalog import catalog_rejects, valid_courses
    bad = [dict(COURSES[0], course_pos=10, code=None),
           dict(COURSES[2], course_pos=11, assignments=[_a(None, None, preview={"label": "x", "path": None})]),
           dict(COURSES[1], course_pos=12, assignments=None, summary=None)]
    cat = spark.createDataFrame(COURSES + bad, CATALOG_SCHEMA)
    assert sorted(r.course_pos for r in valid_courses(cat).collect()) == [0, 1, 2]
    got = {r.course_pos: r.missing for r in catalog_rejects(cat).collect()}
    assert got == {10: ["code"], 11: ["assignment.id", "assignment.title", "preview.path"],
                   12: ["summary", "assignments"]}
