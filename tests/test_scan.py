"""The chunked ordered scans equal plain per-key windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from syllabus.operators.scan import (earlier_count, extremes_around, fill_forward,
                                     previous_value, with_chunks)


@pytest.fixture(scope="module", params=[1, 2])
def rows(spark, request):
    rnd = random.Random(request.param)
    data = []
    # One hot key holding most rows, with gaps and huge order values; some
    # small keys; about half of the values missing.
    for key, n, step in [(1, 400, 10**12), (2, 7, 1), (3, 1, 5), (4, 60, 3)]:
        order = rnd.randint(-10**6, 10**6)
        for _ in range(n):
            order += rnd.randint(1, step)
            value = rnd.randint(0, 50) if rnd.random() < 0.5 else None
            data.append((key, order, value))
    rnd.shuffle(data)
    return spark.createDataFrame(data, "k bigint, o bigint, v bigint")


def _collect(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_chunks_split_a_hot_key(rows):
    chunks = with_chunks(rows, ["k"], "o", chunk_rows=16).groupBy("k").agg(
        F.countDistinct("_chunk").alias("n")).collect()
    assert {r.k: r.n for r in chunks}[1] > 5


@pytest.mark.parametrize("chunk_rows", [3, 16, 10**6])
def test_scans_equal_windows(rows, chunk_rows):
    w = Window.partitionBy("k").orderBy("o")
    ev = rows.withColumn("e", F.when(F.col("v").isNotNull(), F.struct("v")))
    want = ev.select("k", "o", F.last("e", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)).alias("x"))
    got = fill_forward(ev, ["k"], "o", ["e"], chunk_rows=chunk_rows)
    assert _collect(got, ["k", "o", "e_filled"]) == _collect(want, ["k", "o", "x"])

    st = rows.withColumn("s", F.struct("v"))
    want = st.select("k", "o", F.lag("s").over(w).alias("x"))
    got = previous_value(st, ["k"], "o", "s", chunk_rows=chunk_rows, name="p")
    assert _collect(got, ["k", "o", "p"]) == _collect(want, ["k", "o", "x"])

    desc = Window.partitionBy("k").orderBy(F.col("o").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    asc = w.rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("k", "o", F.max("v").over(asc).alias("x"), F.min("v").over(desc).alias("y"))
    got = extremes_around(rows, ["k"], "o", "v", chunk_rows=chunk_rows)
    assert _collect(got, ["k", "o", "earlier_max", "later_min"]) == _collect(want, ["k", "o", "x", "y"])

    flagged = rows.withColumn("f", F.col("v") > 20)
    want = flagged.select("k", "o", F.count(F.when(F.col("f"), 1)).over(asc).alias("x"))
    got = earlier_count(flagged, ["k"], "o", "f", chunk_rows=chunk_rows, name="n")
    assert _collect(got, ["k", "o", "n"]) == _collect(want, ["k", "o", "x"])
