"""Column functions against plain-Python statements on random text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from syllabus.functions.links import encode_uri
from syllabus.functions.text import assignment_matches, trim_term
from tests import brute

# Random text without lone surrogates (not representable in UTF-8), with extra
# weight on white space and URI punctuation.
TEXT = st.text(
    alphabet=st.one_of(
        st.characters(blacklist_categories=("Cs",)),
        st.sampled_from(list(" \t\n\r\x0b\x0c  　﻿ %+#?&=/:@!'()*")),
    ),
    max_size=30,
)

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_encode_uri_like_a_browser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(encode_uri(df.p)).collect()]
    assert got == [brute.encode_uri(t) for t in texts]


@SETTINGS
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_trim_like_a_browser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(trim_term(df.t)).collect()]
    assert got == [brute.js_trim(t) for t in texts]


ASCII = st.text(alphabet="abcAB C%_", max_size=8)


@SETTINGS
@given(st.lists(st.tuples(ASCII, st.one_of(st.none(), ASCII),
                          st.one_of(st.none(), st.lists(st.one_of(st.none(), ASCII), max_size=3)),
                          ASCII), min_size=50, max_size=200))
def test_match_rule(spark, rows):
    df = spark.createDataFrame(
        [(t, s, g, q.lower()) for t, s, g, q in rows],
        "title string, summary string, tags array<string>, lt string")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(assignment_matches(
        F.struct("title", "summary", "tags"), F.col("lt"))).collect()]
    want = [brute.matches({"title": t, "summary": s, "tags": g}, q.lower()) for t, s, g, q in rows]
    assert got == want
