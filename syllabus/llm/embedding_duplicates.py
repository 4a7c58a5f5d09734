"""Groups of embeddings that point almost the same way.

Each pass hashes every vector to the signs of its products with a few random directions.
Vectors with a small angle between them often have all signs in common; all vectors that do
are compared with each other.  The number of passes follows from the number of signs and the
pairs that may be missed, however the vectors are spread.

More signs make smaller buckets but need more passes.  How much smaller depends on how crowded
the vectors are, so buckets are counted first and the cheapest number is taken.  With no signs
at all, there is one pass that compares all pairs.

All links of a vector lie inside its group, so they are counted there exactly, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from syllabus.llm.components import connected_components
from syllabus.llm.staging import Staging

SIGNS = 40
PROBES = 2
BLOCK = 1024
# A large bucket is cut into a few blocks, and into more once they would have so many rows.
FEW_BLOCKS = 8
LARGE_BLOCK = 4096


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of length 1 in double precision and their rows, for each size of vector.

    NULL and zero vectors, and those with NULL or non-finite parts, are left out.
    """
    offsets = column.offsets.to_numpy()
    sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
    parts = column.values.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        values = parts[offsets[rows][:, None] + np.arange(size)].astype(float)
        with np.errstate(all="ignore"):
            values /= np.abs(values).max(1, keepdims=True)
            values /= np.linalg.norm(values, axis=1, keepdims=True)
        fine = np.isfinite(values).all(1)
        if fine.any():
            yield values[fine], rows[fine]


def passes_needed(signs: int, cosine: float, missed: float = 1e-4) -> int:
    """Passes after which a pair at the threshold has met, but for the part ``missed``."""
    close = (1 - math.acos(cosine) / math.pi) ** signs
    return max(1, math.ceil(math.log(missed) / math.log1p(-min(max(close, 1e-9), 1 - 1e-9))))


def _signatures(passes: int, signs: int):
    """The bucket of each vector in each pass: the pass, followed by its signs."""
    def signatures(batches):
        for vectors, rows, batch in ((*some, batch) for batch in batches
                                     for some in unit_vectors(batch.column("vector"))):
            ids = batch.column("id").take(pa.array(rows))
            for number in range(passes):
                planes = np.random.default_rng(number).standard_normal((vectors.shape[1], SIGNS))
                found = (vectors @ planes[:, :signs] > 0) @ (1 << np.arange(signs, dtype=np.int64)[::-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64) + (number << signs)), ids], ["bucket", "id"])
    return signatures


def cheapest_signs(single: DataFrame, cosine: float) -> int:
    """The number of signs with the least work, from the sizes of the buckets they make."""
    count = single.count()
    most = min(SIGNS, max(0, count.bit_length() - 7))
    full = single.select("id", "vector").mapInArrow(
        _signatures(PROBES, most), "bucket bigint, id bigint").groupBy("bucket").agg(F.count("*").alias("n"))
    buckets = (full.withColumn("signs", F.explode(F.sequence(F.lit(0), F.lit(most))))
               .groupBy("signs", F.expr(f"shiftright(bucket, {most} - signs)").alias("start"))
               .agg(F.sum("n").cast("double").alias("n")))
    pairs = buckets.groupBy("signs").agg((F.sum(F.col("n") * F.col("n")) / PROBES).alias("pairs"))
    # Handing out a vector takes about as long as comparing it with a block.
    work = {r.signs: passes_needed(r.signs, cosine) * (count * BLOCK + r.pairs) for r in pairs.collect()}
    return min(work, key=work.get, default=0)


def _meetings(members: DataFrame, single: DataFrame, staging: Staging) -> GroupedData:
    """Members (``bucket``, ``id``) with their vectors, so that all of one bucket meet.

    Small buckets share blocks; a large one is cut into blocks that meet in pairs.  Vectors
    of different sizes never meet.
    """
    sizes = staging.save(members.groupBy("bucket").agg(F.count("*").alias("size")))
    small = sizes.filter(F.col("size") <= BLOCK).agg(F.sum("size")).first()[0] or 0
    blocks = F.greatest(F.ceil(F.col("size") / LARGE_BLOCK),
                        F.least(F.ceil(F.col("size") / BLOCK), F.lit(FEW_BLOCKS)))
    large = sizes.filter(F.col("size") > BLOCK).select("bucket", blocks.alias("blocks"))
    cut = F.coalesce("blocks", F.lit(1))
    return (members.join(large, "bucket", "left")
            .withColumn("pack", F.when(F.col("blocks").isNotNull(), F.col("bucket")).otherwise(
                -1 - F.pmod(F.xxhash64("bucket"), F.lit(small // BLOCK + 1))))
            .withColumn("block", F.pmod(F.xxhash64("id"), cut))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), cut - 1)))
            .withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other"))
            .select("pack", "low", "high", "block", "bucket", "id").join(single, "id")
            .groupBy("pack", "low", "high", F.size("vector")))


def _compared(table: pa.Table, cosine: float):
    """Which rows of one block, or of two that meet, are linked: parts of a matrix.

    Yields the rows at its side, those at its top, whether these are the same, and the part.
    """
    (vectors, rows), = unit_vectors(table.column("vector").combine_chunks())
    bucket, block = (table.column(c).to_numpy()[rows] for c in ("bucket", "block"))
    low, high = (table.column(c)[0].as_py() for c in ("low", "high"))
    one, two = np.flatnonzero(block == low), np.flatnonzero(block == high)
    for i in range(0, len(one), BLOCK):
        for j in range(i if low == high else 0, len(two), BLOCK):
            side, top, same = one[i:i + BLOCK], two[j:j + BLOCK], low == high and i == j
            linked = (vectors[side] @ vectors[top].T >= cosine) & (bucket[side][:, None] == bucket[top])
            if same:
                np.fill_diagonal(linked, False)
            yield rows[side], rows[top], same, linked


def _links(cosine: float):
    """Enough links to join all rows that are linked, directly or not."""
    def links(table: pa.Table) -> pa.Table:
        ids, found = table.column("id").to_numpy(), [np.zeros((2, 0), np.int64)]
        for side, top, _, linked in _compared(table, cosine):
            busy, met = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            linked, lowest, before = linked[np.ix_(busy, met)], np.arange(len(busy)), None
            while len(busy) and not np.array_equal(lowest, before):
                before = lowest
                above = np.where(linked, lowest[:, None], len(busy)).min(0)
                lowest = np.where(linked, above, len(busy)).min(1)
            if len(busy):
                first = ids[side[busy]]
                found += [np.stack([first, first[lowest]]), np.stack([ids[top[met]], first[above]])]
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a[a != b], "b": b[a != b]})
    return links


def _count(cosine: float):
    """Links of each vector inside one block, or between two blocks of a large group."""
    def count(table: pa.Table) -> pa.Table:
        copies, found = table.column("copies").to_numpy(), np.zeros(table.num_rows, np.int64)
        for side, top, same, linked in _compared(table, cosine):
            found[side] += linked @ copies[top]
            if not same:
                found[top] += linked.T @ copies[side]
        return pa.table({"id": table.column("id"), "n": found})
    return count


def embedding_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Each vector's number of links and its group, by ``vec_id``.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored.  ``n_links`` counts the other vectors with at least that cosine,
    ``component_id`` is the smallest id that links lead to.  Vectors without a direction
    (NULL, zero, NULL or non-finite parts) link with nothing, and vectors of different sizes
    don't link with each other.  Rows without ``vec_id`` are
    left out; of rows with the same ``vec_id`` one is used.
    """
    staging = Staging(vectors.sparkSession, "embeddings")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(
        "vec_id is not null").dropDuplicates(["vec_id"])
    # Equal vectors are compared once.
    single = staging.save(rows.filter("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    copies = rows.join(single.filter("copies > 1"), "vector").select(
        F.col("vec_id").alias("a"), F.col("id").alias("b"), "copies")
    copies = staging.save(copies)

    signs = cheapest_signs(single, cosine)
    members = staging.save(single.select("id", "vector").mapInArrow(
        _signatures(passes_needed(signs, cosine), signs), "bucket bigint, id bigint"))
    links = _meetings(members, single, staging).applyInArrow(_links(cosine), "a bigint, b bigint")
    groups = staging.save(connected_components(links, staging))
    counts = _meetings(groups.withColumnRenamed("component", "bucket"), single, staging).applyInArrow(
        _count(cosine), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))

    # Copies share the links of the one that was compared, and link with each other.
    own = rows.select("vec_id").join(copies.withColumnRenamed("a", "vec_id"), "vec_id", "left")
    return (own.withColumn("id", F.coalesce("b", "vec_id"))
            .join(groups, "id", "left").join(counts, "id", "left")
            .select("vec_id",
                    (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))
