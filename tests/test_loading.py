"""Loading the JSON export and decoding linked files, against plain Python."""

import json
import os

import pyarrow.parquet as pq
import pytest

from syllabus.plans import queries
from syllabus.sources import catalog as catalog_src
from tests import brute
from tests.compare import spark_rows

_STRING_FIELDS = ("id", "code", "name", "summary", "accent")


def _strings(v):
    return v is None or (isinstance(v, list) and all(x is None or isinstance(x, str) for x in v))


def _pair(v):
    return v is None or (isinstance(v, dict) and all(
        v.get(k) is None or isinstance(v.get(k), str) for k in ("label", "path")))


def _assignment(a):
    if a is None:
        return True
    if not isinstance(a, dict):
        return False
    if any(a.get(k) is not None and not isinstance(a.get(k), str)
           for k in ("id", "title", "date", "summary")):
        return False
    if not _strings(a.get("tags")) or not _pair(a.get("preview")):
        return False
    run = a.get("run")
    if run is not None and not (isinstance(run, list) and all(
            b is None or (isinstance(b, dict) and (b.get("label") is None or isinstance(b.get("label"), str))
                          and _strings(b.get("commands"))) for b in run)):
        return False
    files = a.get("files")
    return files is None or (isinstance(files, list) and all(_pair(f) for f in files))


def _accept(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    pos = obj.get("course_pos")
    if pos is not None and (isinstance(pos, bool) or not isinstance(pos, int)):
        return None
    if any(obj.get(k) is not None and not isinstance(obj.get(k), str) for k in _STRING_FIELDS):
        return None
    if not _strings(obj.get("tags")):
        return None
    asg = obj.get("assignments")
    if asg is not None and not (isinstance(asg, list) and all(_assignment(a) for a in asg)):
        return None
    course = {k: obj.get(k) for k in ("course_pos", *_STRING_FIELDS, "tags")}
    course["assignments"] = [None if a is None else {
        k: a.get(k) for k in ("id", "title", "preview")} for a in asg] if asg is not None else None
    return course if brute.is_valid(course) else None


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_json_lines_accept_and_reject(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    lines = pq.read_table(f"{folder}/course_json.parquet").to_pylist()
    parsed = {r["line_no"]: _accept(r["line"]) for r in lines}
    positions = [c["course_pos"] for c in parsed.values() if c is not None]
    repeated = {p for p in positions if positions.count(p) > 1}
    accepted = {n: c for n, c in parsed.items() if c is not None and c["course_pos"] not in repeated}

    got = {r["course_pos"]: r for r in queries.catalog_load_json(spark, folder).collect()}
    assert set(got) == {c["course_pos"] for c in accepted.values()}
    for c in accepted.values():
        row = got[c["course_pos"]]
        assert row["id"] == c["id"] and row["code"] == c["code"] and row["tags"] == c["tags"]
        assert row["assignment_ids"] == [a["id"] for a in c["assignments"]]

    rejects = {r["line_no"] for r in queries.json_rejects(spark, folder).collect()}
    assert rejects == set(parsed) - set(accepted)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_export_round_trip(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    back = spark_rows(queries.catalog_export_json(spark, folder))
    stored = spark_rows(queries.catalog_load_parquet(spark, folder))
    assert back == stored

    # The nested assignments survive the round trip field by field.
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"export-{which}")
    catalog = queries.valid_catalog(spark, folder)
    catalog_src.export_catalog_json(catalog, out)
    accepted, rejected = catalog_src.split_course_lines(catalog_src.read_json_lines(spark, out))
    assert rejected.count() == 0
    assert spark_rows(accepted) == spark_rows(catalog)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_contents_decode_like_a_browser(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    blobs = pq.read_table(f"{folder}/file_blobs.parquet").to_pylist()
    want = {b["path"]: brute.decode_whatwg(b["content"]) for b in blobs}
    got = {r["path"]: r["text"] for r in queries.contents_load(spark, folder).collect()}
    assert got == want

    report = {r["path"]: r for r in queries.contents_decode_report(spark, folder).collect()}
    for b in blobs:
        body = b["content"]
        r = report[b["path"]]
        assert r["is_empty"] == (len(body) == 0)
        assert r["has_bom"] == body.startswith(b"\xef\xbb\xbf")
        try:
            body.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r["is_valid_utf8"] == valid
        stripped = body[3:] if body.startswith(b"\xef\xbb\xbf") else body
        assert r["n_replaced"] == want[b["path"]].count("�") - stripped.count("�".encode())


def test_decoding_edge_cases(spark):
    # Made-up byte strings covering truncated, overlong and surrogate sequences.
    from syllabus.sources.contents import decode_text
    cases = [b"\xef\xbb\xbfhi\r\n", b"\xff", b"\xe2\x82x", b"\xed\xa0\x80", b"\xc0\xaf",
             b"\xf4\x90\x80\x80", b"", b"\xef\xbb\xbf\xef\xbb\xbf"]
    df = spark.createDataFrame([(c,) for c in cases], "content binary")
    got = [r[0] for r in df.select(decode_text(df["content"])).collect()]
    assert got == [brute.decode_whatwg(c) for c in cases]


def test_read_folder_of_files(spark, tmp_path):
    # A made-up folder of linked files, with spaces, Hangul and a literal %20.
    root = tmp_path / "files"
    (root / "sub dir").mkdir(parents=True)
    (root / "a b.py").write_bytes(b"hello\r\n")
    (root / "가.md").write_bytes(b"\xef\xbb\xbfbom \xff")
    (root / "sub dir" / "x%20y.txt").write_bytes(b"x")
    (root / "_drafts" / ".hidden" / "deep").mkdir(parents=True)
    (root / "_drafts" / ".hidden" / "deep" / "_empty.txt").write_bytes(b"")
    (root / ".env#1").write_bytes(b"y")
    from syllabus.sources.contents import contents_table
    from syllabus.sources.folder import read_folder
    expected = {"a b.py": "hello\r\n", "가.md": "bom �", "sub dir/x%20y.txt": "x",
                "_drafts/.hidden/deep/_empty.txt": "", ".env#1": "y"}
    for place in (str(root), f"file://{root}/"):
        blobs = read_folder(spark, place)
        assert {r.path: r.text for r in contents_table(blobs).collect()} == expected
        assert {r.path: r.size_bytes for r in blobs.collect()}["a b.py"] == 7
    (tmp_path / "nothing").mkdir()
    assert read_folder(spark, str(tmp_path / "nothing")).count() == 0


def test_folders_are_listed_by_several_tasks(tmp_path, monkeypatch):
    from syllabus.sources import folder
    monkeypatch.setattr(folder, "LISTING_TASKS", 3)
    for i in range(4):
        (tmp_path / str(i) / "below").mkdir(parents=True)
        (tmp_path / str(i) / "below" / "f").write_bytes(b"")
        (tmp_path / str(i) / "g").write_bytes(b"")
    reader = folder.FolderReader(str(tmp_path))
    parts = reader.partitions()
    assert len(parts) == 4  # the top folder, and its four subfolders in three parts
    found = [p for part in parts for b in reader.read(part) for p in b.column("path").to_pylist()]
    assert sorted(found) == sorted(f"{i}/{x}" for i in range(4) for x in ("g", "below/f"))


def test_read_valid_catalog_in_both_formats(spark, odd_dir):
    parquet = catalog_src.read_valid_catalog(spark, f"{odd_dir}/courses.parquet", "parquet")
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "export-both")
    catalog_src.export_catalog_json(parquet, out)
    assert spark_rows(catalog_src.read_valid_catalog(spark, out, "json")) == spark_rows(parquet)
    with pytest.raises(ValueError):
        catalog_src.read_valid_catalog(spark, out, "csv")
