"""Text that almost fits: line breaks after a value, text after a JSON object."""

import json

from pyspark.sql import functions as F

from syllabus.functions.colors import rgb_channels
from syllabus.functions.text import trim_term
from syllabus.sources.catalog import split_course_lines
from syllabus.streaming.jobs import clean_interactions_stream, read_action_stream


def test_line_breaks_are_part_of_the_value(spark):
    df = spark.createDataFrame([("#aabbcc\n",)], "v string")
    assert df.select(*rgb_channels(F.col("v"))).first() == (None, None, None)
    df = spark.createDataFrame([("abc \u0085",), ("abc\n",)], "v string")
    assert [r[0] for r in df.select(trim_term("v")).collect()] == ["abc \u0085", "abc"]


def test_only_one_complete_object_is_a_course(spark):
    course = json.dumps({"course_pos": 1, "id": "a", "code": "01", "name": "A", "summary": "",
                         "assignments": []})
    lines = [course, course + " x", course + course, course + "]", course + "}"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    accepted, rejected = split_course_lines(rows)
    assert accepted.count() == 1
    assert sorted(r[0] for r in rejected.collect()) == [1, 2, 3, 4]


def test_stream_keeps_rows_that_arrive_days_late(spark, odd_dir, tmp_path):
    stored = spark.read.parquet(f"{odd_dir}/interactions.parquet")
    source = str(tmp_path / "in")
    # Newer rows first, so that the second run meets rows that are days late.
    cut = stored.select(F.percentile_approx(F.col("received_at").cast("double"), 0.5)).first()[0]
    for wave in ("received_at >= timestamp_seconds({})", "received_at < timestamp_seconds({})"):
        stored.filter(wave.format(cut)).write.mode("append").parquet(source)
        clean_interactions_stream(read_action_stream(spark, source), str(tmp_path / "out"),
                                  str(tmp_path / "state")).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "out"))
    assert found.count() == stored.select("session_id", "seq").distinct().count()
