"""Exact ranks and medians that no single task has to sort.

A window over a whole table, or over a group that holds much of it, sorts all of
its rows in one task.  Here ranges of the order are ranked side by side and shifted
by the sizes of the ranges before them, and a median looks only at the few values
around it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syllabus.session import materialize

# Share of a group's rows on each side of the middle that are looked at; the
# approximate quantiles that find them are ten times as accurate.
MEDIAN_MARGIN = 0.001
MEDIAN_ACCURACY = 10_000


def global_ranks(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Adds each row's zero-based rank among all rows by ``order``.

    Rows are dealt to tasks by ranges of ``order`` and numbered there.  The number
    of rows in earlier ranges is a table with one row per task, so it is broadcast.
    The numbered rows are written before they are shifted, so that a recomputation
    cannot deal them anew.  Rows that tie on ``order`` get different ranks.
    """
    in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_range"), in_task.alias("_nth")))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n"))
                          .alias("_before"))
    return placed.join(F.broadcast(before), "_range").select(
        *[F.col(c) for c in df.columns], (F.col("_before") + F.col("_nth")).alias(name))


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of an integral ``value`` per ``keys``, as a double ``median``.

    The median of an even number of rows is the mean of the middle two; NULL values
    don't count, and groups without any other have no row.  Approximate quantiles,
    which merge across tasks, bracket the middle.  Rows below the bracket are
    counted, and only the values inside it are ranked.
    """
    rows = materialize(df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v")))
    brackets = materialize(rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN], MEDIAN_ACCURACY)
        .alias("_near")))
    placed = rows.join(brackets, list(keys)).select(
        *keys, "_n", F.col("_near")[0].alias("_lo"), F.col("_near")[1].alias("_hi"), "_v")
    below = placed.groupBy(*keys).agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"))
    near = (placed.filter(F.col("_v").between(F.col("_lo"), F.col("_hi")))
            .groupBy(*keys, "_n", "_v").agg(F.count(F.lit(1)).alias("_times")))
    last = F.col("_below") + F.sum("_times").over(Window.partitionBy(*keys).orderBy("_v"))
    ranked = near.join(below, list(keys)).select(*keys, "_n", "_v", "_times", last.alias("_last"))

    def at(rank):
        return F.max(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_times") < rank),
                            F.col("_v")))

    n = F.col("_n")
    return ranked.groupBy(*keys).agg(
        ((at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2).alias("median"))
