"""Replaying the log in pieces, with stops in between, equals one full replay."""

import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row
from pyspark.sql import functions as F

from syllabus.sources.catalog import read_catalog, valid_courses
from syllabus.sources.interactions import read_interactions
from syllabus.streaming import jobs
from syllabus.streaming.changes import changed_rows
from syllabus.streaming.session_log import SessionLog
from tests import brute


@pytest.fixture
def places(spark):
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"pieces-{uuid.uuid4().hex}")
    return [os.path.join(root, x) for x in ("landing", "results", "progress")]


@pytest.mark.parametrize("keyed_state", [False, True])
def test_pieces_and_a_stop_equal_full_replay(spark, odd_dir, places, monkeypatch, keyed_state):
    source, out, progress = places
    catalog = valid_courses(read_catalog(spark, f"{odd_dir}/courses.parquet"))
    raw = read_interactions(spark, f"{odd_dir}/interactions.parquet")
    piece = F.pmod(F.xxhash64("session_id", "seq", F.lit("split")), F.lit(3))
    run = lambda: jobs.replay_stream(
        catalog, jobs.read_action_stream(spark, source), out, progress,
        keyed_state=keyed_state).awaitTermination()
    # Newest piece first, so most sessions get rows below already applied ones.
    raw.filter(piece == 2).write.mode("append").parquet(source)
    run()

    # The second piece stops halfway through its results; some are already written.
    raw.filter(piece == 0).write.mode("append").parquet(source)
    write = jobs.write_batch

    def stop_halfway(rows, path, batch_id):
        write(rows.filter("seq % 2 = 0"), path, batch_id)
        raise RuntimeError("stopped for the test")
    monkeypatch.setattr(jobs, "write_batch", stop_halfway)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(jobs, "write_batch", write)
    raw.filter(piece == 1).write.mode("append").parquet(source)
    run()
    expected = brute.replay_rows(odd_dir)
    found = [tuple(r) for r in jobs.replayed(spark, out).collect()]
    assert len(found) == len(expected) and set(found) == expected

    last = {}
    for row in expected:
        if row[0] not in last or row[1] > last[row[0]][1]:
            last[row[0]] = row
    states = jobs.session_states(spark, out)
    assert states.columns[1] == "last_seq"
    assert sorted(map(tuple, states.collect()), key=str) == sorted(last.values(), key=str)

    # A piece that is delivered again has nothing to replay.
    raw.filter(piece == 0).write.mode("append").parquet(source)
    run()
    batches = spark.read.parquet(out).groupBy("batch").count()
    assert {r.batch for r in batches.collect()} == {0, 1, 2}
    assert jobs.replayed(spark, out).count() == len(expected)


def test_only_the_stretch_of_a_new_action_is_replayed(spark):
    # Made-up sessions with a course click at every tenth action.
    def log(*keys):
        return spark.createDataFrame(
            [(s, q, "search" if q % 10 else "select_course", "x") for s, q in keys],
            "session_id long, seq long, action string, arg string")
    stored = log(*[(s, q) for s in (1, 2, 3) for q in range(100) if q != 25])
    found = changed_rows(log((1, 25), (2, 7), (4, 1)), stored).collect()
    assert sorted((r.session_id, r.seq) for r in found) == [(1, q) for q in range(20, 30)] + [(4, 1)]


def test_stored_actions_are_read_once(spark):
    # Made-up sessions, of which only the first goes on.
    stored = spark.range(1000).selectExpr("id % 50 as session_id", "id as seq", "'search' as action", "'x' as arg")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    new = spark.createDataFrame([(0, 2000, "search", "y")], stored.schema)
    assert changed_rows(new, stored.mapInArrow(counted, stored.schema)).count() == 21
    assert read.value == 1000


class _State:
    """A plain stand-in for Spark's keyed state that counts what is written."""

    def __init__(self):
        self.value, self.map, self.writes = None, {}, 0

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def containsKey(self, key):
        return key in self.map

    def getValue(self, key):
        return self.map[key]

    def updateValue(self, key, value):
        self.map[key], self.writes = value, self.writes + 1


@pytest.mark.parametrize("size, stretches", [(30, 1), (1000, 5)])
def test_short_sessions_are_one_stretch(size, stretches):
    log = SessionLog()
    log.firsts, log.stretches = _State(), _State()
    rows = [Row(seq=i, action="select_course" if i % 5 == 0 else "search", arg="x") for i in range(size)]
    passed = list(log.handleInputRows((1,), iter(rows), None))
    assert [r.seq for r in passed] == list(range(size))
    assert log.stretches.writes == len(log.firsts.value[0]) == stretches
    # A late action passes on its own stretch only.
    late = list(log.handleInputRows((1,), iter([Row(seq=size, action="search", arg="y")]), None))
    assert late[-1].seq == size and len(late) <= 201
