"""Mixing of sources to target weights.

Documents form a tree, for example of domains, their languages and their sources.  The
token budget goes down the tree by weight.  A node that has less text than its share
leaves the shortage to its siblings; only what they cannot take either was already given
to the siblings of their parent.  Each leaf then reads its documents in epochs, each in
its own seeded order, and stops where its budget ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syllabus.llm.staging import Staging

# Up to this many leaves are sent to every task; more are joined by a shuffle.
BROADCAST_LEAVES = 50_000
WORD = r"[^ \t\n\x0B\f\r]+"


def divide(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Adds ``share``: each node's part of its parent's ``budget``.

    Shares follow ``weight`` but never exceed ``capacity``.  With siblings in order of
    capacity by weight, the first ones are full; the level at which the others stand is
    the highest that any of them would reach if all before it were full.
    """
    siblings = Window.partitionBy(*parent, F.lit(0))
    order = siblings.orderBy("fullness")
    ahead = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (nodes
            .withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0))
            .withColumn("fullness", F.coalesce(F.try_divide("capacity", "weight"), F.lit(0.0)))
            .withColumn("reach", F.try_divide(
                F.col("budget") - F.coalesce(F.sum("capacity").over(ahead), F.lit(0.0)),
                F.sum("weight").over(rest)))
            .withColumn("share", F.coalesce(F.least(
                "capacity", F.max("reach").over(siblings) * F.col("weight")), F.lit(0.0)))
            .drop("fullness", "reach"))


def mix_sources(docs: DataFrame, weights: dict[str, Column], share: float = 0.6,
                max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """A selection of ``docs`` in which the tree's nodes have their target weights.

    ``weights`` lists the columns that make the tree, top first, each with the weight of a
    node relative to its siblings (an expression over that column and those above it; NULL
    or less than 0 counts as 0).  ``share`` is the budget as a part of all words, and a
    document is used ``max_epochs`` times at most.  All columns stay, and ``epoch``
    (from 1) tells a document's uses apart.  Words count as tokens.  NULL in a tree column
    is a node of its own, named by the empty string in ``weights``.  Texts that are NULL or
    have no words take no budget and are left out.  Rows that are equal in ``doc_id`` and
    ``text`` are read together.
    """
    staging, names = Staging(docs.sparkSession, "mixing"), list(weights)
    levels = [f"level_{i}" for i in range(len(names))]
    rows = docs.select(
        F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"),
        *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(level)
          for name, level in zip(names, levels)])
    slim = staging.save(rows.select(*levels, "key", F.coalesce(F.regexp_count(
        "row.text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("words")).filter("words > 0"))
    leaves = staging.save(slim.groupBy(*levels).agg(F.sum("words").alias("available")))
    total, number = leaves.agg(F.sum("available"), F.count("*")).first()

    def small(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if number <= BROADCAST_LEAVES else table

    # The weights speak of the tree's own column names, so they are worked out beside them.
    tree = leaves.select(*[F.col(level).alias(name) for name, level in zip(names, levels)])
    leaves = staging.save(leaves.join(tree.select(
        *[F.col(name).alias(level) for name, level in zip(names, levels)],
        *[F.greatest(F.coalesce(weights[name].cast("double"), F.lit(0.0)), F.lit(0.0))
          .alias(f"weight_{level}") for name, level in zip(names, levels)]), levels))
    given = None
    for depth, level in enumerate(levels):
        above = levels[:depth]
        # Text below a node without weight can't be used, so it is no capacity further up.
        open_below = F.forall(F.array(F.lit(1.0), *[f"weight_{x}" for x in levels[depth + 1:]]),
                              lambda weight: weight > 0)
        nodes = leaves.groupBy(*above, level).agg(
            F.sum(F.when(open_below, F.col("available")).otherwise(0) * float(max_epochs)).alias("capacity"),
            F.max(f"weight_{level}").alias("weight"))
        nodes = (nodes.withColumn("budget", F.lit(share * (total or 0))) if given is None else
                 nodes.join(given.select(*above, F.col("share").alias("budget")), above))
        given = divide(nodes, above)
    targets = staging.save(
        given.join(leaves, levels).withColumn("budget", F.floor(F.col("share") + 1e-6))
        .select(*levels, F.expr("budget div available").alias("epochs"),
                F.expr("budget % available").alias("rest")))

    # The last epoch is read in the order of a hash, which is cut into 4096 equal ranges:
    # ranges before the one in which the budget ends are read whole.
    order = F.xxhash64(F.lit(seed), "epochs", "key")
    dealt = slim.join(small(targets), levels).withColumn("order", order).withColumn(
        "range", F.shiftright("order", 52))
    ranges = dealt.groupBy(*levels, "rest", "range").agg(F.sum("words").alias("words"))
    until = F.sum("words").over(Window.partitionBy(*levels).orderBy("range"))
    last = staging.save(ranges.withColumn("before", until - F.col("words")).filter(
        (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(*levels, "range", "before"))
    within = F.sum("words").over(Window.partitionBy(*levels).orderBy("order"))
    ends = (dealt.join(small(last), [*levels, "range"])
            .withColumn("read", F.col("before") + within).filter("read <= rest")
            .groupBy(*levels).agg(F.max("order").alias("end")))
    cuts = staging.save(targets.join(last.drop("before"), levels).join(ends, levels, "left"))

    partial = (F.shiftright(order, 52) < F.col("range")) | F.coalesce(
        (F.shiftright(order, 52) == F.col("range")) & (order <= F.col("end")), F.lit(False))
    used = rows.filter(F.regexp_like("row.text", F.lit(WORD))).join(small(cuts), levels).withColumn(
        "times", F.col("epochs") + partial.cast("int"))
    return (used.filter("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("epoch"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "epoch"], "epoch"))
