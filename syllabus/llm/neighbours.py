"""Nearest neighbours by cosine, from a graph that links each vector to close ones.

The graph starts from the best of a few random blocks.  In each round of NN-descent every
vector brings its neighbours together: those that link to it and those it links to are
compared with each other, since neighbours of neighbours are often neighbours.  A query
then walks the graph greedily: it looks at the neighbours of the closest vectors it has
found, until these have all been looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from syllabus.llm.embedding_duplicates import unit_vectors
from syllabus.llm.staging import Staging

DEGREE = 20
ROUNDS = 6
STARTS = 4
BLOCK = 500
PROPOSALS = 4
WIDTH = 300
STEP = 75
EDGE = "a bigint, b bigint, score float"


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(flat.to_pylist()), np.float32).reshape(len(flat), -1)


def _units(batches):
    for batch in batches:
        for vectors, rows in unit_vectors(batch.column("vector")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)),
                 pa.array([v.tobytes() for v in vectors.astype(np.float32)], pa.binary())],
                ["id", "unit"])


def _meet(group: np.ndarray, ids: np.ndarray, units: np.ndarray, best: int) -> pa.Table:
    """For each row the ``best`` closest others of its group, which is given sorted."""
    heads = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    sizes = np.diff(heads, append=len(group))
    found = []
    for size in np.unique((sizes + 7) // 8 * 8):
        some = (sizes + 7) // 8 * 8 == size
        at = heads[some][:, None] + np.arange(size)
        real = np.arange(size) < sizes[some][:, None]
        at = np.where(real, at, 0)
        close = units[at] @ units[at].transpose(0, 2, 1)
        close[~(real[:, :, None] & real[:, None, :]) | (ids[at][:, :, None] == ids[at][:, None, :])] = -2
        top = np.argpartition(-close, min(best, size - 1), 2)[:, :, :best]
        score = np.take_along_axis(close, top, 2)
        g, i, k = np.nonzero(score > -2)
        found.append((ids[at[g, i]], ids[at[g, top[g, i, k]]], score[g, i, k]))
    a, b, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({"a": a, "b": b, "score": score})


def _join_neighbours(best: int):
    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("middle")
        return _meet(table.column("middle").to_numpy(), table.column("id").to_numpy(),
                     _matrix(table.column("unit")), best)
    return join


def _closest(table: pa.Table) -> pa.Table:
    a, b, score = (table.column(c).to_numpy() for c in ("a", "b", "score"))
    order = np.lexsort((b, -score, a))
    a, b, score = a[order], b[order], score[order]
    _, once = np.unique(np.stack([a, b]), axis=1, return_index=True)
    once.sort()
    a, b, score = a[once], b[once], score[once]
    keep = np.arange(len(a)) - np.searchsorted(a, a) < DEGREE
    return pa.table({"a": a[keep], "b": b[keep], "score": score[keep]})


def _packs(column: str, size: int, per: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(size // per + 1))


def neighbour_graph(base: DataFrame, staging: Staging, rounds: int = ROUNDS) -> DataFrame:
    """Edges (``a``, ``b``, ``score``) from each id to its closest known ones.

    Vectors of different sizes never meet, so each size has a graph of its own.
    """
    length = F.octet_length("unit")
    alike = base.groupBy(length.alias("length")).agg(F.count("*").alias("alike"))
    size = base.count()

    def closest(edges: DataFrame) -> DataFrame:
        return staging.save(edges.groupBy(_packs("a", size, 2000)).applyInArrow(_closest, EDGE))

    starts = (base.withColumn("length", length).join(F.broadcast(alike), "length")
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(STARTS))))
              .withColumn("middle", F.xxhash64("start", F.pmod(
                  F.xxhash64("id", "start"), F.floor(F.col("alike") / BLOCK) + 1))))
    graph = closest(starts.select("middle", "id", "unit").groupBy("middle", length).applyInArrow(
        _join_neighbours(DEGREE // STARTS + 1), EDGE))
    for number in range(rounds):
        # Popular vectors hear a random part of those that link to them, as many as others do.
        fans = graph.groupBy("b").agg(F.count("*").alias("n"))
        lot = F.pmod(F.xxhash64("a", "b", F.lit(number)), F.lit(1 << 20)) / (1 << 20)
        met = (graph.select(F.col("a").alias("middle"), F.col("b").alias("id"))
               .unionByName(graph.join(fans, "b").filter(lot < F.lit(DEGREE) / F.col("n"))
                            .select(F.col("b").alias("middle"), F.col("a").alias("id"))))
        proposals = (met.join(base, "id").groupBy(_packs("middle", size, 250), length)
                     .applyInArrow(_join_neighbours(PROPOSALS), EDGE))
        better = closest(graph.unionByName(proposals))
        staging.drop(graph)
        graph = better
    return graph


@F.arrow_udf(DoubleType())
def product(left: pa.Array, right: pa.Array) -> pa.Array:
    if not len(left):
        return pa.array([], pa.float64())
    sizes, found = pc.binary_length(left).to_numpy(), np.zeros(len(left))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        found[rows] = np.einsum("ij,ij->i", _matrix(left.take(pa.array(rows))),
                                _matrix(right.take(pa.array(rows))))
    return pa.array(found)


def search(graph: DataFrame, base: DataFrame, queries: DataFrame, staging: Staging,
           width: int = WIDTH) -> DataFrame:
    """The ``width`` closest vectors (``b``, ``score``) that each query ``q``, an id of the graph, finds.

    Others are forgotten at once: places only get worse, so they would never be looked at.
    """
    known = staging.save(graph.join(queries, graph.a == queries.q).select(
        "q", "b", F.col("score").cast("double").alias("score"), F.lit(False).alias("seen")))
    while True:
        order = Window.partitionBy("q").orderBy(F.desc("score"), "b")
        look = staging.save(known.filter("not seen").withColumn("turn", F.row_number().over(order))
                            .filter(F.col("turn") <= STEP).select("q", "b"))
        if look.isEmpty():
            return known.select("q", "b", "score")
        met = (look.join(graph.select(F.col("a").alias("b"), F.col("b").alias("next")), "b")
               .select("q", F.col("next").alias("b")).filter("q <> b").distinct()
               .join(known.select("q", "b"), ["q", "b"], "left_anti"))
        scored = (met.join(base.select(F.col("id").alias("b"), "unit"), "b")
                  .join(base.select(F.col("id").alias("q"), F.col("unit").alias("own")), "q")
                  .select("q", "b", product("unit", "own").alias("score"), F.lit(False).alias("seen")))
        looked = known.join(look.withColumn("now", F.lit(True)), ["q", "b"], "left").select(
            "q", "b", "score", (F.col("seen") | F.coalesce("now", F.lit(False))).alias("seen"))
        following = staging.save(looked.unionByName(scored).withColumn(
            "place", F.row_number().over(order)).filter(F.col("place") <= width).drop("place"))
        staging.drop(known)
        known = following


def nearest_neighbours(vectors: DataFrame, chosen: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of each chosen row, as far as the graph finds them.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine of the vectors
    as given, in double precision; ties go to the smaller id.  Only vectors of the same size
    are neighbours.  Vectors without a direction and rows without ``vec_id`` take no part;
    of rows with the same ``vec_id`` one is used.
    """
    staging = Staging(vectors.sparkSession, "neighbours")
    rows = vectors.filter("vec_id is not null").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), chosen.alias("chosen")
    ).dropDuplicates(["vec_id"]).filter("vector is not null")
    single = rows.groupBy("vector").agg(F.min("vec_id").alias("id"))
    base = staging.save(single.mapInArrow(_units, "id bigint, unit binary"))
    single = staging.save(single.join(base.select("id"), "id"))
    # Equal vectors are one node; k + 1 of their ids are enough for any answer.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    names = staging.save(rows.select("vec_id", "vector").withColumn("nth", first)
                         .filter(F.col("nth") <= k + 1).join(single, "vector").select("id", "vec_id"))
    asked = staging.save(rows.filter("chosen").join(single, "vector").select(
        F.col("vec_id").alias("query_id"), F.col("id").alias("q")))

    nodes = asked.select("q").distinct()
    found = search(neighbour_graph(base, staging), base, nodes, staging, max(WIDTH, k + 5))
    place = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "b"))
    near = (found.withColumn("place", place).filter(F.col("place") <= k + 5).select("q", "b")
            .unionByName(nodes.withColumn("b", F.col("q"))))

    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)

    exact = (near.join(single.select(F.col("id").alias("q"), F.col("vector").alias("x")), "q")
             .join(single.select(F.col("id").alias("b"), F.col("vector").alias("y")), "b")
             .select("q", "b", (dot("x", "y") / F.sqrt(dot("x", "x")) / F.sqrt(dot("y", "y")))
                     .alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.join(exact, "q").join(names.withColumnRenamed("id", "b"), "b")
            .filter("vec_id <> query_id").withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
