"""Even shards that keep linked rows together, by balanced label propagation.

Every row starts in a shard chosen by a hash.  In each round, rows that have links look at
the shards of their neighbours and move to the one where most of them are, as long as that
shard has room; each link they cut before and now keep is gained.  Rounds listen to the
smaller and the larger neighbours in turn, so two rows never swap places for ever.  Rows
without links fill the shards up in the end, which makes the sizes even to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syllabus.llm.staging import Staging

# Rows are numbered in parts of about this size, which are then put one after another.
NUMBERED_ROWS = 100_000


def numbered(rows: DataFrame, by: str, total: int) -> DataFrame:
    """Adds ``nth``: numbers from 0 without gaps for each value of ``by``."""
    parts = F.pmod(F.xxhash64("id"), F.lit(total // NUMBERED_ROWS + 1))
    rows = rows.withColumn("part", parts)
    before = F.sum("n").over(Window.partitionBy(by).orderBy("part")) - F.col("n")
    sizes = rows.groupBy(by, "part").agg(F.count("*").alias("n")).withColumn("before", before)
    nth = F.row_number().over(Window.partitionBy(by, "part").orderBy("id")) - 1
    return (rows.withColumn("within", nth).join(sizes.drop("n"), [by, "part"])
            .withColumn("nth", F.col("before") + F.col("within"))
            .drop("part", "within", "before"))


def propagate(links: DataFrame, shards: int, room: int, rounds: int, staging: Staging) -> DataFrame:
    """Shards of linked ids (``id``, ``shard``) after some rounds; ``room`` is a shard's size."""
    both = staging.save(links.select("a", "b").union(links.select("b", "a")).filter("a <> b")
                        .distinct())
    labels = staging.save(both.select(F.col("a").alias("id")).distinct().withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")))
    for number in range(rounds):
        heard = "b < a" if number % 2 == 0 else "b > a"
        votes = (both.filter(heard).join(labels.withColumnRenamed("id", "b"), "b")
                 .groupBy(F.col("a").alias("id"), "shard").agg(F.count("*").alias("n")))
        wishes = votes.groupBy("id").agg(F.max(F.struct("n", "shard")).alias("most"),
                                         F.map_from_entries(F.collect_list(
                                             F.struct("shard", "n"))).alias("n"))
        wants = labels.join(wishes, "id", "left").withColumn("wish", F.when(
            F.col("most.n") > F.coalesce(F.try_element_at("n", "shard"), F.lit(0)),
            F.col("most.shard"))).select("id", "shard", "wish")
        wants = staging.save(wants)
        # One row for each shard: how many of those who want to come find room.
        load = wants.groupBy("shard").agg(F.count("*").alias("held"))
        quota = (wants.filter("wish is not null").groupBy("wish").agg(F.count("*").alias("come"))
                 .join(load.withColumnRenamed("shard", "wish"), "wish", "left")
                 .select("wish", ((F.lit(room) - F.coalesce("held", F.lit(0))) / F.col("come"))
                         .alias("part")))
        if quota.isEmpty() and number:
            break
        lot = F.pmod(F.xxhash64("id", F.lit(number)), F.lit(1 << 20)) / (1 << 20)
        moved = staging.save(wants.join(F.broadcast(quota), "wish", "left").select(
            "id", F.when(lot < F.col("part"), F.col("wish")).otherwise(F.col("shard")).alias("shard")))
        staging.drop(labels)
        staging.drop(wants)
        labels = moved
    return labels


def balanced_shards(rows: DataFrame, links: DataFrame, shards: int = 8,
                    rounds: int = 6) -> DataFrame:
    """``rows`` with a ``shard`` (from 0) and a ``slot`` in it (from 0, without gaps).

    ``rows`` has a column ``id``; ``links`` has pairs of ids that should share a shard, in
    columns ``a`` and ``b``.  Shards differ by one row at most; groups that are larger than
    a shard are spread over as few as rounds achieve.  Rows without ``id`` have no links,
    and rows with the same ``id`` are placed one by one.  Other columns are kept, but for
    those named ``shard`` and ``slot``, which are replaced.
    """
    staging = Staging(rows.sparkSession, "shards")
    others = [c for c in rows.columns if c.lower() not in ("id", "shard", "slot")]
    rows = rows.select("id", F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(0)]).alias("row"))
    total = rows.count()
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    labels = propagate(links, shards, max(1, total // shards), rounds, staging)
    placed = numbered(rows.join(labels, "id", "left").withColumn(
        "shard", F.coalesce("shard", F.lit(-1))), "shard", total)
    limit = F.get(F.array(*map(F.lit, sizes)), F.greatest("shard", F.lit(0)))
    stays = (F.col("shard") >= 0) & (F.col("nth") < limit)
    placed = staging.save(placed.withColumn("stays", stays))
    held = {r[0]: r[1] for r in placed.filter("stays").groupBy("shard").agg(F.count("*")).collect()}

    # Free places, shard by shard: the nth free row takes the nth free place.
    first, starts = 0, []
    for i in range(shards):
        starts.append(first)
        first += sizes[i] - held.get(i, 0)
    free = numbered(placed.filter("not stays").drop("nth").withColumn("shard", F.lit(-1)),
                    "shard", total)
    target = sum(((F.col("nth") >= F.lit(start)).cast("int") for start in starts[1:]), F.lit(0))
    shift = F.array(*[F.lit(held.get(i, 0) - start).cast("bigint") for i, start in enumerate(starts)])
    filled = free.withColumn("shard", target).withColumn(
        "nth", F.col("nth") + F.get(shift, F.col("shard")))
    return placed.filter("stays").unionByName(filled).select(
        "id", *[F.col("row")[c].alias(c) for c in others], "shard", F.col("nth").alias("slot"))
