"""A catalog drafted from paths loads like any other."""

from syllabus.schema import CATALOG_DDL
from syllabus.sources.catalog import catalog_rejects, valid_courses
from syllabus.sources.draft import draft_catalog, drafted_assignments, unplaced_files


def test_paths_become_courses_assignments_and_files(spark, tmp_path):
    # Made-up paths: odd names, several depths, one too short.
    paths = ["b_x_y/2/a.py", "b_x_y/10/z/deep.md", "b_x_y/10/a b.md", "B/1/f", "_/é/", "top.txt", "b/f.md",
             "//x", "가/1/q"]
    blobs = spark.createDataFrame([(p, b"") for p in paths], "path string, content binary")
    catalog = draft_catalog(blobs)
    assert catalog.schema.simpleString() == spark.createDataFrame([], CATALOG_DDL).schema.simpleString()
    catalog.write.parquet(str(tmp_path / "draft"))
    stored = spark.read.schema(CATALOG_DDL).parquet(str(tmp_path / "draft"))
    assert catalog_rejects(stored).count() == 0
    found = sorted(tuple(r[:6]) + ([tuple(f) for f in r.files],)
                   for r in drafted_assignments(valid_courses(stored)).collect())
    assert found == [
        (0, "", "", "", 0, "", [("x", "//x")]),
        (1, "B", "B", "B", 0, "1", [("f", "B/1/f")]),
        (2, "_", "", "", 0, "é", [("", "_/é/")]),
        (3, "b_x_y", "b", "x_y", 0, "10", [("a b.md", "b_x_y/10/a b.md"), ("deep.md", "b_x_y/10/z/deep.md")]),
        (3, "b_x_y", "b", "x_y", 1, "2", [("a.py", "b_x_y/2/a.py")]),
        (4, "가", "가", "가", 0, "1", [("q", "가/1/q")])]
    assert {r.path for r in unplaced_files(blobs).collect()} == {"top.txt", "b/f.md"}
    assert draft_catalog(blobs.limit(0)).count() == 0
