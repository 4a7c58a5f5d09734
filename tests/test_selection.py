"""Selections found in stretches equal a fold over the whole session, row by row.

The sessions are made up: mostly searches, which depend on the selection before them.
"""

import random

import pytest
from pyspark.sql import functions as F

from syllabus.operators import selection
from syllabus.operators.selection import replay_selected

SCHEMA = ("session_id long, seq long, note string, start_id string, is_set boolean, set_id string, "
          "search_ids array<string>")


def session(number, size, sets, seed):
    """Rows of one session and the selection after each."""
    draw, selected, rows, expected = random.Random(seed), "a", [], {}
    for seq in range(size):
        is_set = draw.random() < sets
        set_id = draw.choice(["a", "b", None]) if is_set else None
        ids = draw.sample("abcdefgh", draw.choice([2, 5, 7])) if not is_set and draw.random() < 0.6 else None
        rows.append((number, seq * 3, f"{seq}", "a", is_set, set_id, ids))
        if is_set:
            selected = set_id
        elif ids and selected not in ids:
            selected = ids[0]
        expected[number, seq * 3] = (f"{seq}", selected)
    return rows, expected


@pytest.mark.parametrize("stretch", [1, 7, 100, 10_000])
def test_stretches_equal_a_fold(spark, stretch):
    made = [session(1, 900, 0.0, 1), session(2, 300, 0.05, 2), session(3, 1, 0.0, 3), session(4, 40, 0.5, 4)]
    rows = spark.createDataFrame([r for own, _ in made for r in own], SCHEMA)
    found = replay_selected(rows, stretch)
    assert found.columns == ["session_id", "seq", "note", "selected_id"]
    assert {(r.session_id, r.seq): (r.note, r.selected_id) for r in found.collect()} == {
        key: value for _, own in made for key, value in own.items()}


def test_only_long_sessions_are_reduced_first(spark, monkeypatch):
    reduce = selection._outcomes

    def only_first(batches):
        for batch in batches:
            assert set(batch["session_id"]) <= {1}
            yield from reduce(iter([batch]))

    monkeypatch.setattr(selection, "_outcomes", only_first)
    (long, after_long), (short, after_short) = session(1, 90, 0.1, 5), session(2, 20, 0.1, 6)
    found = replay_selected(spark.createDataFrame(long + short, SCHEMA), 30)
    assert {(r.session_id, r.seq): (r.note, r.selected_id) for r in found.collect()} == after_long | after_short


def test_searches_without_a_click_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = F.when(F.col("id") % 2 == 0, F.array(F.lit("a"), F.lit("b"))).otherwise(F.array(F.lit("b"), F.lit("c")))
        rows = spark.range(100_000).select(
            F.lit(1).cast("long").alias("session_id"), F.col("id").alias("seq"), F.lit("a").alias("start_id"),
            F.lit(False).alias("is_set"), F.lit(None).cast("string").alias("set_id"), ids.alias("search_ids"))
        tasks = replay_selected(rows, 5_000).groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.count(F.when(F.col("selected_id") == "b", 1)).alias("b")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # "a" stays for one row, then "b" is among all matches.
    assert sum(t.b for t in tasks) == 99_999
    assert len(tasks) > 4 and max(t.n for t in tasks) <= 40_000


def test_no_rows(spark):
    assert replay_selected(spark.createDataFrame([], SCHEMA)).count() == 0
