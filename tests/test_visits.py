"""Viewing times, click-through and file search against plain loops over the actions."""

import os
import random
from collections import Counter, defaultdict
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from syllabus.operators import visits
from syllabus.operators.file_search import find_in_files
from syllabus.operators.ranks import exact_medians, global_ranks
from syllabus.plans import queries
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def states(folder):
    """Every session's actions in order, each with the state after it."""
    courses = {c["course_pos"]: c for c in brute.load_courses(folder)}
    log, sessions = brute.action_rows(folder), defaultdict(list)
    for row in sorted(brute.replay_rows(folder), key=lambda r: r[:2]):
        sid, seq, pos, _, term, _, shown, status = row
        matches = [(i, a["id"]) for i, a in enumerate(courses[pos]["assignments"])
                   if brute.matches(a, term.lower())]
        place = next(((pos, i) for i, x in matches if x == shown), None) if shown is not None else None
        sessions[sid].append({**log[sid, seq], "term": term, "status": status, "place": place,
                              "n": len(matches), "shown": shown})
    return sessions


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_viewing_time(spark, folder, states):
    found = defaultdict(list)
    for sid, actions in states.items():
        i = 0
        while i < len(actions):
            j = i
            while j < len(actions) and actions[j]["place"] == actions[i]["place"]:
                j += 1
            if actions[i]["place"] is not None:
                times = actions[i]["event_time"], actions[j]["event_time"] if j < len(actions) else None
                known = None not in times and times[1] >= times[0]
                found[(*actions[i]["place"], actions[i]["shown"])].append(
                    (sid, (times[1] - times[0]).total_seconds() if known else None))
            i = j
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.assignment_viewing_time(spark, folder).collect()}
    assert got.keys() == found.keys()
    for key, own in found.items():
        timed = [t for _, t in own if t is not None]
        assert got[key][:3] == (len(own), len({s for s, _ in own}), len(timed))
        assert got[key][3:] == (pytest.approx((sum(timed), median(timed))) if timed else (None, None))


def clicks(states):
    found = defaultdict(list)
    for actions in states.values():
        for i, a in enumerate(actions):
            if a["action"] != "search" or a["arg"] is None:
                continue
            place = None
            for b in actions[i + 1:]:
                if b["arg"] is None or b["action"] not in ("search", "select_course", "select_assignment"):
                    continue
                if b["action"] != "select_assignment":
                    break
                if b["arg"].isascii() and b["arg"].isdigit() and int(b["arg"]) < b["n"]:
                    place = int(b["arg"])
                    break
            found[a["term"]].append(place)
    return {(t, len(p), len(c), sum(c) / len(c) if c else None)
            for t, p in found.items() for c in [[x for x in p if x is not None]]}


def test_click_through(spark, folder, states):
    assert rows(queries.search_click_through(spark, folder)) == clicks(states)
    typed = {(r.term, r.n_actions) for r in queries.search_term_matches(spark, folder).collect()}
    assert {x[:2] for x in clicks(states)} == typed


def test_small_chunks_change_nothing(spark, states, folder):
    replay = queries.replay(spark, folder, keep_actions=True).cache()
    assert rows(visits.search_click_through(replay, chunk_rows=3)) == clicks(states)
    both = [rows(visits.assignment_visits(queries.valid_catalog(spark, folder), replay,
                                          queries.actions(spark, folder), n)) for n in (3, 10 ** 6)]
    assert both[0] == both[1]
    replay.unpersist()


def test_unmet_searches_in_files(spark, folder, states):
    unmet = Counter(a["term"] for own in states.values() for a in own
                    if a["action"] == "search" and a["arg"] is not None and a["status"] == "no_results")
    code = "py js ts tsx css md txt json csv yaml yml ipynb".split()
    texts = {r["path"]: brute.decode_whatwg(r["content"]).lower()
             for r in pq.read_table(f"{folder}/file_blobs.parquet").to_pylist()
             if r["path"].split(".")[-1].lower() in code}
    linked = [({f["path"] for f in a["files"] or [] if f} | {(a["preview"] or {}).get("path")}, c, i)
              for c, i, a in brute.all_assignments(brute.load_courses(folder))]
    expected = set()
    for term, n in unmet.items():
        files = {p for p, text in texts.items() if term.lower() in text}
        expected.add((term, n, len(files), sum(bool(paths & files) for paths, _, _ in linked)))
    assert rows(queries.unmet_searches_in_files(spark, folder)) == expected
    assert any(x[2] for x in expected)


def test_every_term_is_found_in_every_text(spark):
    draw = random.Random(2)
    letters = ["a", "b", "ab", "é", "😀", "\0", "한", " ", "ba"]
    make = lambda most: "".join(draw.choice(letters) for _ in range(draw.randrange(1, most)))
    texts = {f"f{i}": make(40) for i in range(60)} | {"empty": ""}
    terms = {make(5) for _ in range(200)}
    # Tiny batches: a file takes its candidates in several passes.
    found = find_in_files(spark.createDataFrame([*texts.items(), ("none", None)], "path string, text string"),
                          spark.createDataFrame([(t,) for t in terms], "needle string"), batch_terms=7)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(p, t) for p, text in texts.items() for t in terms if t in text}


def test_medians_and_ranks(spark):
    draw = random.Random(1)
    values = {"hot": [int(draw.paretovariate(0.5)) for _ in range(30_001)], "even": [1, 9],
              "one": [5], "ties": [3] * 4000 + [8] * 4000, "few": [draw.randrange(99) for _ in range(997)]}
    df = spark.createDataFrame([(k, v) for k, own in values.items() for v in own] + [("none", None)],
                               "k string, v bigint").repartition(5)
    assert {r.k: r.median for r in exact_medians(df, ["k"], "v").collect()} == \
        {k: median(own) for k, own in values.items()}
    ranked = global_ranks(df.filter("k = 'hot'").withColumn("t", F.col("v") % 7), ["t", "v"])
    got = sorted((r["rank"], r.t, r.v) for r in ranked.collect())
    assert [x[0] for x in got] == list(range(len(got)))
    assert [x[1:] for x in got] == sorted(x[1:] for x in got)


def test_matches_by_course(spark, folder, states):
    typed = Counter(a["term"] for own in states.values() for a in own
                    if a["action"] == "search" and a["arg"] is not None)
    expected = set()
    for course in brute.load_courses(folder):
        for term, n in typed.items():
            found = sum(brute.matches(a, term.lower()) for a in course["assignments"])
            if found:
                expected.add((term, course["course_pos"], course["id"], n, found))
    assert rows(queries.search_term_matches_by_course(spark, folder)) == expected


def test_final_header_and_cards(spark, folder, states):
    courses = brute.load_courses(folder)
    headers, cards = set(), set()
    for sid, own in states.items():
        clicked = [a["arg"] for a in own if a["action"] == "select_course" and a["arg"] is not None]
        selected = clicked[-1] if clicked else courses[0]["id"]
        active = [c for c in courses if c["id"] == selected]
        shown = (active or courses)[0] if clicked else courses[0]
        headers.add((sid, *[shown[k] for k in ("course_pos", "id", "code", "name", "summary")],
                     tuple(shown["tags"] or ()), shown["accent"] or "#7ff0d5"))
        cards |= {(sid, selected, *[c[k] for k in ("course_pos", "id", "code", "name", "summary")],
                   len(c["assignments"]), bool(active)) for c in active or courses[:1]}
    got = {tuple(tuple(x) if isinstance(x, list) else x for x in r)
           for r in queries.final_page_header(spark, folder).collect()}
    assert got == headers
    assert rows(queries.course_cards_for_selection(spark, folder)) == cards
    none = queries.valid_catalog(spark, folder).limit(0)
    from syllabus.operators import sessions
    assert sessions.course_cards_for_selection(none, queries.actions(spark, folder)).count() == 0


def test_command_copies(spark, folder, states):
    saw, copied = defaultdict(set), defaultdict(list)
    for sid, own in states.items():
        for a in own:
            saw[a["place"]].add(sid)
            if a["action"] == "copy_command" and a["arg"] is not None:
                copied[a["place"], a["arg"]].append(sid)
    expected = set()
    for c, i, a in brute.all_assignments(brute.load_courses(folder)):
        for command in {x for b in a["run"] or [] if b for x in b["commands"] or [] if x}:
            by = copied[(c, i), command]
            expected.add((c, i, command, len(saw[c, i]), len(set(by)), len(by)))
    assert rows(queries.command_copies(spark, folder)) == expected
    if folder.endswith("odd"):  # the smallest table has no copies of offered commands
        assert any(x[5] for x in expected)
