"""Loops found through the grammar against a search of every period.

All texts here are made up for the tests.
"""

import random

import pyarrow as pa
import pytest

from syllabus.llm.loops import Grammar, _collapse, collapse_loops


def every_run(words, least, times):
    """Start, length and smallest period of each maximal run, by trying all periods."""
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, times * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((s, q, n) for (s, n), q in found.items())


def some_text(draw):
    letters, size = draw.choice(["a", "ab", "abc", "abcdefghijklmnop"]), draw.choice([0, 1, 9, 70, 400])
    words = [draw.choice(letters) for _ in range(size)]
    if words and draw.random() < 0.7:
        first = draw.randrange(size)
        period = 1 + draw.randrange(max(1, (size - first) // 2))
        words = [words[i if i < first else first + (i - first) % period] for i in range(size)]
        if draw.random() < 0.3:
            words[draw.randrange(size)] = "other"
    return words


@pytest.mark.parametrize("least,times", [(24, 3), (2, 2), (6, 2), (10, 4)])
def test_runs_equal_a_search_of_every_period(least, times):
    draw = random.Random(least)
    for _ in range(60):
        texts = [some_text(draw) for _ in range(draw.randrange(1, 6))]
        left, counts, runs = _collapse(pa.array([" ".join(t) for t in texts]), least, times)
        assert counts.to_pylist() == [len(t) for t in texts]
        for words, text, found in zip(texts, left.to_pylist(), runs.to_pylist()):
            expected = every_run(words, least, times)
            assert [(r["start"], r["period"], r["length"]) for r in found] == expected
            gone = {i for s, q, n in expected for i in range(s + q, s + n)}
            assert text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_grammar_compares_any_two_places():
    import numpy as np
    draw = random.Random(5)
    symbols = np.array([0, *[2 + draw.randrange(2) for _ in range(500)], 1], np.int32)
    symbols[200:300] = 2  # a long block
    x, y = np.meshgrid(np.arange(1, 501), np.arange(1, 501))
    x, y = x[x != y], y[x != y]
    ahead = Grammar(symbols, 2).common(x, y)
    for a, b, n in list(zip(x.tolist(), y.tolist(), ahead.tolist()))[::97]:
        assert (symbols[a:a + n] == symbols[b:b + n]).all() and symbols[a + n] != symbols[b + n]


def test_odd_rows(spark):
    rows = [(1, None, "r"), (2, "", "r"), (None, "na " * 30, "r"), (None, "na " * 30, "r"),
            (3, "one two", None), (4, " \n" + "a b\tc " * 40_000, "r")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = collapse_loops(docs)
    assert found.columns == ["doc_id", "text", "n_words", "runs"]
    got = sorted(((r.doc_id, r.text, r.n_words, [tuple(x) for x in r.runs]) for r in found.collect()),
                 key=repr)
    assert got == sorted([
        (1, None, 0, []), (2, "", 0, []), (3, "one two", 2, []), (4, "a b c", 120_000, [(0, 120_000, 3)]),
        (None, "na", 30, [(0, 30, 1)]), (None, "na", 30, [(0, 30, 1)])], key=repr)
    assert collapse_loops(docs.limit(0)).count() == 0
