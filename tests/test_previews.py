"""Preview loading and detail views against plain Python."""

import os

import pyarrow.parquet as pq
import pytest

from syllabus.functions.links import CODE_EXTENSIONS, IFRAME_EXTENSIONS
from syllabus.plans import queries
from tests import brute


def _ptype(path):
    if path is None:
        return None
    ext = (path.rsplit(".", 1)[-1] if "." in path else path).lower()
    return "iframe" if ext in IFRAME_EXTENSIONS else "code" if ext in CODE_EXTENSIONS else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _expected_previews(folder):
    blobs = {b["path"]: brute.decode_whatwg(b["content"])
             for b in pq.read_table(f"{folder}/file_blobs.parquet").to_pylist()}
    out = {}
    for pos, i, a in brute.all_assignments(brute.load_courses(folder)):
        path = a["preview"]["path"] if a["preview"] else None
        t = _ptype(path)
        status = ("loaded" if path in blobs else "failed") if t == "code" else "not_applicable"
        out[(pos, i)] = (t, path if t else None, status,
                         blobs[path] if status == "loaded" else None)
    return out


def test_attach_preview_text(spark, folder):
    want = _expected_previews(folder)
    got = {(r[0], r[1]): tuple(r[2:]) for r in queries.attach_preview_text(spark, folder).collect()}
    assert got == want


def test_assignment_detail_pages(spark, folder):
    want = _expected_previews(folder)
    rows = {(r["course_pos"], r["assignment_pos"]): r
            for r in queries.assignment_detail_pages(spark, folder).collect()}
    courses = brute.load_courses(folder)
    assert len(rows) == sum(len(c["assignments"]) for c in courses)
    for pos, i, a in brute.all_assignments(courses):
        r = rows[(pos, i)]
        assert r["n_run_blocks"] == len(a["run"] or [])
        assert r["n_commands"] == sum(
            sum(c is not None for c in (b["commands"] or [])) for b in (a["run"] or []) if b)
        assert r["n_files"] == len(a["files"] or [])
        assert (r["preview_type"], r["preview_status"], r["preview_text"]) == \
            (want[(pos, i)][0], want[(pos, i)][2], want[(pos, i)][3])
        if r["preview_visible"]:
            label = a["preview"]["label"] or a["preview"]["path"]
            assert r["preview_label"] == label
            assert r["preview_href"] == brute.encode_uri(a["preview"]["path"])


def test_replay_visible_details(spark, folder):
    courses = brute.load_courses(folder)
    by_pos = {c["course_pos"]: c for c in courses}
    previews = _expected_previews(folder)
    want = set()
    for sid, seq, cpos, _, term, _, visible, _ in brute.replay_rows(folder):
        if visible is None:
            want.add((sid, seq, cpos, None, None, None, None, None))
            continue
        low = term.lower()
        pos = next(i for i, a in enumerate(by_pos[cpos]["assignments"])
                   if a["id"] == visible and brute.matches(a, low))
        t, _, status, _ = previews[(cpos, pos)]
        want.add((sid, seq, cpos, visible, pos, by_pos[cpos]["assignments"][pos]["title"],
                  t, status))
    got = {tuple(r) for r in queries.replay_visible_details(spark, folder).collect()}
    assert got == want
