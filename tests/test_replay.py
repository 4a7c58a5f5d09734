import os

import pytest

from syllabus.operators.replay import REPLAY_COLUMNS, replay_selection
from syllabus.sources.catalog import read_catalog, valid_courses
from syllabus.sources.interactions import dedupe_actions, read_interactions
from tests import brute


def _spark_replay(spark, folder, chunk_rows=1_000_000):
    cat = valid_courses(read_catalog(spark, f"{folder}/courses.parquet"))
    acts = dedupe_actions(read_interactions(spark, f"{folder}/interactions.parquet"))
    rows = replay_selection(cat, acts, chunk_rows=chunk_rows).select(*REPLAY_COLUMNS).collect()
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_replay_matches_row_by_row_fold(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    expected = brute.replay(brute.load_courses(folder), brute.load_actions(folder))
    got = _spark_replay(spark, folder)
    assert len(got) == len(expected)
    assert got == expected


def test_replay_does_not_depend_on_chunking(spark, odd_dir):
    # Small chunks cut every busy session into many pieces.
    expected = brute.replay(brute.load_courses(odd_dir), brute.load_actions(odd_dir))
    assert _spark_replay(spark, odd_dir, chunk_rows=7) == expected


def test_delivered_copies_count_once(spark, odd_dir):
    cat = valid_courses(read_catalog(spark, f"{odd_dir}/courses.parquet"))
    log = read_interactions(spark, f"{odd_dir}/interactions.parquet")
    rows = replay_selection(cat, log.unionAll(log), chunk_rows=50).select(*REPLAY_COLUMNS).collect()
    expected = brute.replay(brute.load_courses(odd_dir), brute.load_actions(odd_dir))
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
