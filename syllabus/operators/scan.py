"""Ordered scans per key that stay balanced when one key holds most rows.

``last(x, ignorenulls=True)`` over ``Window.partitionBy(key).orderBy(order)`` puts
every row of a key into one task.  Browsing logs are skewed (one kiosk session
can hold a large share of all rows), so the scans here run in two levels:

1. every key is cut into chunks of consecutive ``order`` values.  A key with at
   most ``chunk_rows`` rows is one chunk; a larger key is cut into ranges of
   ``order`` of equal width, about ``chunk_rows`` rows each when ``order`` is
   spread evenly.  The chunk number is a function of the row and of per-key
   counts, so every branch of a plan, and every recomputation after a lost
   executor, assigns the same chunks;
2. the scan runs inside each ``(key, chunk)`` with a window;
3. each ``(key, chunk)`` of a larger key is reduced to one summary row, the summaries
   are scanned across chunks (a hot key has few summary rows), and the carried
   value is joined back.  Keys that are one chunk take no part in this.

Only keys above ``chunk_rows`` need a width.  They are written to a table first, so
that Spark knows its size and broadcasts it only while it is small.

Each scan reads its input twice (rows and summaries), so the input is first
materialized in the checkpoint folder; otherwise every upstream stage would
run twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syllabus.session import materialize

# Default target number of rows per chunk of one key.
CHUNK_ROWS = 1_000_000


def chunk_bounds(df: DataFrame, keys: Sequence[str], order: str,
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per key with more than ``chunk_rows`` rows: the lowest order and chunk width."""
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    return stats.filter(F.col("_n") > F.lit(chunk_rows)).select(
        *keys, "_lo",
        F.greatest(F.lit(1).cast("decimal(38,0)"), F.ceil(
            (F.col("_hi").cast("decimal(38,0)") - F.col("_lo") + 1)
            / F.ceil(F.col("_n") / F.lit(chunk_rows)))).alias("_width"))


def chunk_of(value: Column) -> Column:
    """Chunk number of an order value, given ``_lo`` and ``_width`` columns; -1 without them."""
    return F.when(F.col("_width").isNull(), F.lit(-1)).otherwise(
        F.floor((value.cast("decimal(38,0)") - F.col("_lo")) / F.col("_width"))).cast("bigint")


def with_chunks(df: DataFrame, keys: Sequence[str], order: str,
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``_chunk``: the number of the ``order`` range a row falls in.

    ``order`` must be an integral column.  Chunks are numbered in ``order``
    order within each key, from 0; the only chunk of a key that is not cut is -1.
    """
    big = materialize(chunk_bounds(df, keys, order, chunk_rows))
    joined = df.join(big, list(keys), "left")
    return joined.select(*[F.col(c) for c in df.columns], chunk_of(F.col(order)).alias("_chunk"))


def fill_forward(df: DataFrame, keys: Sequence[str], order: str,
                 columns: Sequence[str], chunk_rows: int = CHUNK_ROWS,
                 suffix: str = "_filled") -> DataFrame:
    """Adds ``<column><suffix>``: the last non-NULL value at or before each row.

    "Before" means same ``keys`` and smaller ``order``; ``(keys, order)`` must be
    unique.  Values that are "set, but to NULL" must be wrapped in a struct by
    the caller, so that only a missing event is NULL.  Rows that have their ``_chunk``
    already keep it.
    """
    chunked = df if "_chunk" in df.columns else with_chunks(materialize(df), keys, order, chunk_rows)
    local_w = (Window.partitionBy(*keys, "_chunk").orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.select(
        "*", *[F.last(c, ignorenulls=True).over(local_w).alias(f"_local_{c}") for c in columns])

    ends = chunked.filter("_chunk >= 0").groupBy(*keys, "_chunk").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_end_{c}")
        for c in columns])
    carry_w = (Window.partitionBy(*keys).orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = ends.select(
        *keys, "_chunk",
        *[F.last(f"_end_{c}", ignorenulls=True).over(carry_w).alias(f"_in_{c}") for c in columns])

    joined = local.join(carried, [*keys, "_chunk"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(f"_local_{c}"), F.col(f"_in_{c}")).alias(f"{c}{suffix}")
          for c in columns])


def previous_value(df: DataFrame, keys: Sequence[str], order: str, column: str,
                   chunk_rows: int = CHUNK_ROWS, name: str | None = None) -> DataFrame:
    """Adds the value of ``column`` on the previous row of the same key.

    ``lag`` inside each chunk; a chunk's first row takes the last value of the
    key's previous non-empty chunk.  ``column`` must be non-NULL on every row
    (wrap it in a struct).
    """
    out_name = name or f"{column}_prev"
    chunked = with_chunks(materialize(df), keys, order, chunk_rows)
    local_w = Window.partitionBy(*keys, "_chunk").orderBy(order)
    local = chunked.select("*", F.lag(column).over(local_w).alias("_local_prev"))
    ends = chunked.filter("_chunk >= 0").groupBy(*keys, "_chunk").agg(
        F.max_by(F.col(column), F.col(order)).alias("_end"))
    carried = ends.select(
        *keys, "_chunk",
        F.lag("_end").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_in_prev"))
    joined = local.join(carried, [*keys, "_chunk"], "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.coalesce("_local_prev", "_in_prev").alias(out_name))


def extremes_around(df: DataFrame, keys: Sequence[str], order: str, column: str,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``earlier_max`` and ``later_min`` of ``column``, over the other rows of the same key.

    Rows that tie on ``order`` may or may not count as earlier or later.
    """
    chunked = with_chunks(materialize(df), keys, order, chunk_rows)
    before, after = (Window.partitionBy(*keys, "_chunk").orderBy(way).rowsBetween(
        Window.unboundedPreceding, -1) for way in (F.asc(order), F.desc(order)))
    local = chunked.select("*", F.max(column).over(before).alias("_max"),
                           F.min(column).over(after).alias("_min"))
    ends = chunked.filter("_chunk >= 0").groupBy(*keys, "_chunk").agg(
        F.max(column).alias("_highest"), F.min(column).alias("_lowest"))
    before, after = (Window.partitionBy(*keys).orderBy(way).rowsBetween(
        Window.unboundedPreceding, -1) for way in (F.asc("_chunk"), F.desc("_chunk")))
    carried = ends.select(*keys, "_chunk", F.max("_highest").over(before).alias("_in_max"),
                          F.min("_lowest").over(after).alias("_in_min"))
    return local.join(carried, [*keys, "_chunk"], "left").select(
        *df.columns, F.greatest("_max", "_in_max").alias("earlier_max"),
        F.least("_min", "_in_min").alias("later_min"))


def next_value(df: DataFrame, keys: Sequence[str], order: str, column: str,
               chunk_rows: int = CHUNK_ROWS, name: str | None = None) -> DataFrame:
    """Adds the value of ``column`` on the next row of the same key.

    :func:`previous_value` in the opposite order; ``~order`` turns any integral
    order around without overflow.
    """
    turned = df.withColumn("_turned", F.bitwise_not(F.col(order)))
    return previous_value(turned, keys, "_turned", column, chunk_rows,
                          name or f"{column}_next").drop("_turned")


def earlier_count(df: DataFrame, keys: Sequence[str], order: str, flag: str,
                  chunk_rows: int = CHUNK_ROWS, name: str = "n_earlier",
                  may_be_big: Column | None = None) -> DataFrame:
    """Adds how many rows of the same key with a smaller order have ``flag`` set.

    Rows that tie on ``order`` don't count each other.  ``df`` is read more than once.  Keys
    may be many and small, so only those with several chunks have their chunks summed up.
    ``may_be_big``, a condition on the keys, spares all others from being counted for that.
    """
    crowded = df if may_be_big is None else df.filter(may_be_big)
    big = materialize(chunk_bounds(crowded, keys, order, chunk_rows))
    marked = F.col(flag).cast("bigint")
    if big.isEmpty():
        chunked = df.withColumn("_chunk", F.lit(0).cast("bigint"))
    else:
        chunked = df.join(big, list(keys), "left").select(
            *df.columns, chunk_of(F.col(order)).alias("_chunk"))
    local_w = (Window.partitionBy(*keys, "_chunk").orderBy(order)
               .rangeBetween(Window.unboundedPreceding, -1))
    local = chunked.withColumn(name, F.coalesce(F.sum(marked).over(local_w), F.lit(0)))
    if big.isEmpty():
        return local.drop("_chunk")
    sums = (df.join(big, list(keys)).groupBy(*keys, chunk_of(F.col(order)).alias("_chunk"))
            .agg(F.sum(marked).alias("_n")))
    carry_w = (Window.partitionBy(*keys).orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = sums.select(*keys, "_chunk", F.sum("_n").over(carry_w).alias("_in_n"))
    return local.join(carried, [*keys, "_chunk"], "left").select(
        *df.columns, (F.col(name) + F.coalesce("_in_n", F.lit(0))).alias(name))
