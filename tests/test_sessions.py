"""Replay-derived analytics against plain-Python computations."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from syllabus.plans import queries
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def truth(folder):
    courses = brute.load_courses(folder)
    sessions = brute.load_actions(folder)
    rows = brute.replay(courses, sessions)
    by_key = {(r[0], r[1]): r for r in rows}
    return courses, sessions, rows, by_key


def test_selection_replay_table(spark, folder, truth):
    assert {tuple(r) for r in queries.selection_replay(spark, folder).collect()} == truth[2]


def test_session_summary(spark, folder, truth):
    _, sessions, _, by_key = truth
    acts = brute.action_rows(folder)
    want = set()
    for sid, seqs in sessions.items():
        times = [acts[(sid, s)]["event_time"] for s, _, _ in seqs if acts[(sid, s)]["event_time"]]
        last = by_key[(sid, seqs[-1][0])]
        want.add((sid, len(seqs), sum(a == "select_course" for _, a, _ in seqs),
                  sum(a == "search" for _, a, _ in seqs),
                  min(times).replace(tzinfo=None) if times else None,
                  max(times).replace(tzinfo=None) if times else None,
                  last[3], last[5], last[7]))
    got = {tuple(r) for r in queries.session_summary(spark, folder).collect()}
    assert got == want


def test_course_transitions(spark, folder, truth):
    courses, sessions, _, by_key = truth
    n, who = Counter(), defaultdict(set)
    for sid, seqs in sessions.items():
        prev = courses[0]["course_pos"]
        for s, _, _ in seqs:
            cur = by_key[(sid, s)][2]
            if cur != prev:
                n[(prev, cur)] += 1
                who[(prev, cur)].add(sid)
            prev = cur
    want = {(a, b, c, len(who[(a, b)])) for (a, b), c in n.items()}
    assert {tuple(r) for r in queries.course_transitions(spark, folder).collect()} == want


def test_visibility_and_search_outcomes(spark, folder, truth):
    _, sessions, rows, by_key = truth
    n, who = Counter(), defaultdict(set)
    for r in rows:
        if r[6] is not None:
            n[(r[2], r[6])] += 1
            who[(r[2], r[6])].add(r[0])
    want = {(c, a, k, len(who[(c, a)])) for (c, a), k in n.items()}
    assert {tuple(r) for r in queries.assignment_visibility_counts(spark, folder).collect()} == want

    outcomes = {}
    for sid, seqs in sessions.items():
        s = [by_key[(sid, q)] for q, a, arg in seqs if a == "search" and arg is not None]
        if s:
            outcomes[sid] = (sid, len(s), sum(r[7] == "no_results" for r in s),
                             sum(r[4] == "" for r in s))
    got = {tuple(r) for r in queries.search_outcomes_by_session(spark, folder).collect()}
    assert got == set(outcomes.values())


def test_zero_result_terms_top(spark, folder, truth):
    _, sessions, _, by_key = truth
    n = Counter()
    for sid, seqs in sessions.items():
        for q, a, arg in seqs:
            if a == "search" and arg is not None and by_key[(sid, q)][7] == "no_results":
                n[by_key[(sid, q)][4]] += 1
    ranked = sorted(n.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    want = [(t, c, i + 1) for i, (t, c) in enumerate(ranked)]
    got = sorted((tuple(r) for r in queries.zero_result_terms_top(spark, folder).collect()),
                 key=lambda r: r[2])
    assert got == want


def test_search_term_matches(spark, folder, truth):
    courses, sessions, _, _ = truth
    asg = brute.all_assignments(courses)
    n = Counter()
    for sid, seqs in sessions.items():
        for _, a, arg in seqs:
            if a == "search" and arg is not None:
                n[brute.js_trim(arg)] += 1
    want = {(t, c, sum(brute.matches(a, t.lower()) for _, _, a in asg)) for t, c in n.items()}
    assert {tuple(r) for r in queries.search_term_matches(spark, folder).collect()} == want


def test_course_selection_counts(spark, folder, truth):
    courses, sessions, _, _ = truth
    by_id = {}
    for c in courses:
        by_id.setdefault(c["id"], c["course_pos"])
    sel, fb = Counter(), Counter()
    for seqs in sessions.values():
        for _, a, arg in seqs:
            if a == "select_course" and arg is not None:
                pos = by_id.get(arg, courses[0]["course_pos"])
                sel[pos] += 1
                fb[pos] += arg not in by_id
    want = {(c["course_pos"], sel[c["course_pos"]], fb[c["course_pos"]]) for c in courses}
    assert {tuple(r) for r in queries.course_selection_counts(spark, folder).collect()} == want


def test_approximate_summaries_within_bounds(spark, folder, truth):
    _, sessions, rows, _ = truth
    acts = brute.action_rows(folder)
    daily = defaultdict(set)
    for r in acts.values():
        if r["action"] == "search" and r["arg"] is not None and r["event_time"] is not None:
            daily[r["event_time"].date()].add(brute.js_trim(r["arg"]).lower())
    est = {r["day"]: r["n_terms_est"] for r in queries.approx_distinct_terms_daily(spark, folder).collect()}
    assert set(est) == set(daily)
    assert all(abs(est[d] - len(v)) <= 0.05 * len(v) for d, v in daily.items())

    per_course = defaultdict(set)
    for r in rows:
        per_course[r[2]].add(r[0])
    est = {r[0]: r[1] for r in queries.approx_sessions_per_course(spark, folder).collect()}
    assert set(est) == set(per_course)
    assert all(abs(est[c] - len(v)) <= 0.05 * len(v) for c, v in per_course.items())

    lengths = sorted(len(v) for v in sessions.values())
    for r in queries.approx_session_length_quantiles(spark, folder).collect():
        ranks = [i for i, x in enumerate(lengths, 1) if x == r["n_actions"]]
        assert ranks and min(abs(i - r["q"] * len(lengths)) for i in ranks) <= 0.01 * len(lengths) + 1

    terms = Counter(brute.js_trim(r["arg"]) for r in acts.values()
                    if r["action"] == "search" and r["arg"] is not None)
    top = {r["term"]: r["n_est"] for r in queries.approx_top_terms(spark, folder).collect()}
    total = sum(terms.values())
    assert len(top) == min(20, len(terms))
    assert all(abs(top[t] - terms[t]) <= 0.001 * total for t in top)
    twentieth = sorted(terms.values(), reverse=True)[min(19, len(terms) - 1)]
    assert all(t in top for t, c in terms.items() if c > twentieth + 0.002 * total)


def test_final_page_state(spark, folder, truth):
    courses, sessions, _, by_key = truth
    by_pos = {c["course_pos"]: c for c in courses}
    got = {r["session_id"]: r for r in queries.final_page_state(spark, folder).collect()}
    assert set(got) == set(sessions)
    for sid, seqs in sessions.items():
        last = by_key[(sid, seqs[-1][0])]
        row = got[sid]
        assert (row["course_pos"], row["term"], row["visible_id"], row["status"]) == \
            (last[2], last[4], last[6], last[7])
        course = by_pos[last[2]]
        low = last[4].lower()
        menu = [(i, a["id"]) for i, a in enumerate(course["assignments"]) if brute.matches(a, low)]
        assert [(m["assignment_pos"], m["assignment_id"]) for m in row["menu"]] == menu
        if last[6] is None:
            assert row["assignment_pos"] is None and row["detail_title"] is None
        else:
            pos = next(i for i, a in menu if a == last[6])
            assert row["assignment_pos"] == pos
            assert row["detail_title"] == course["assignments"][pos]["title"]


def test_daily_terms_use_utc_days_in_any_session_zone(spark, folder):
    utc = {r["day"]: r["n_terms_est"] for r in queries.approx_distinct_terms_daily(spark, folder).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        seoul = {r["day"]: r["n_terms_est"]
                 for r in queries.approx_distinct_terms_daily(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seoul == utc


def test_late_arrivals_with_tiny_chunks(spark, folder):
    # Tiny chunks make every busy session span many chunks and boundaries.
    from syllabus.operators.sessions import late_arrivals
    from tests.compare import duckdb_rows, spark_rows
    from syllabus.plans.reference_sql import LATE_ARRIVALS
    got = spark_rows(late_arrivals(queries.actions(spark, folder), chunk_rows=5))
    assert got == duckdb_rows(folder, LATE_ARRIVALS)


@pytest.mark.parametrize("chunk_rows", [50, 10**6])
def test_late_arrivals_of_one_shuffled_session(spark, chunk_rows):
    # Made up: sparse numbers on both sides of zero, many equal arrival times.
    from syllabus.operators.sessions import late_arrivals
    draw = random.Random(3)
    numbers = draw.sample(range(-10**12, 10**12), 300) + list(range(300)) + [-2**63, 2**63 - 1]
    arrived = {seq: draw.randrange(200) for seq in numbers}
    rows = spark.createDataFrame([(1, *r) for r in arrived.items()], "session_id long, seq long, s long")
    found = late_arrivals(rows.withColumn("received_at", F.timestamp_seconds("s")), chunk_rows)
    want = {x: sum(y > x and arrived[y] < arrived[x] for y in arrived) for x in arrived}
    assert {r.seq: r.n_overtaking for r in found.collect()} == {x: n for x, n in want.items() if n}


def test_course_engagement(spark, folder, truth):
    courses, sessions, _, by_key = truth
    stats = {c["course_pos"]: [set(), 0, 0, 0, set()] for c in courses}
    for sid, seqs in sessions.items():
        for seq, action, arg in seqs:
            r = by_key[(sid, seq)]
            s = stats[r[2]]
            s[0].add(sid)
            s[1] += 1
            if action == "search" and arg is not None:
                s[2] += 1
                s[3] += r[7] == "no_results"
            if r[6] is not None:
                s[4].add(r[6])
    want = {(c, len(s[0]), s[1], s[2], s[3], len(s[4])) for c, s in stats.items()}
    assert {tuple(r) for r in queries.course_engagement(spark, folder).collect()} == want
