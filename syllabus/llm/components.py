"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """The smallest id reachable from each id, as columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``; ids without a link are not returned.  Each
    round links every id's larger neighbours to its smallest neighbour, then every id
    and its smaller neighbours to the smallest of them, until only stars are left.  Chains
    shorten by a constant factor in each round, and no id's neighbours are gathered in
    one place: only their minimum is computed and joined back.
    """
    def only_stars(table: DataFrame) -> bool:
        """Whether every id is a centre or has a link to one centre and no other."""
        ends = table.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            table.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter(
            "up > 1 or up = 1 and down = 1").isEmpty()

    edges = staging.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .filter("a <> b").distinct())
    while not only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = staging.save(both.filter("b > a").join(lowest, "a")
                             .select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .filter("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = staging.save(
            large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(lowest.select("a", F.col("m").alias("b")))
            .filter("a <> b").distinct())
        staging.drop(large)
        staging.drop(edges)
        edges = small
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
