"""Groups of documents whose texts are nearly the same.

Each text is a set of word shingles, however often it repeats them.  Every shingle sends
arrivals of a Poisson process to random registers of a sketch; each register keeps the first
to arrive.  A shingle stops as soon as its next arrival is later than everything the sketch
still waits for.  Two texts agree in a register with the probability Jaccard similarity of
their sets, the same that decides on links.

Registers are combined to bands, and texts that share a band are candidates.  A link
needs the exact Jaccard similarity of the two shingle sets to reach the threshold.

A bucket of texts that share a band is never expanded into pairs.  All its members are
compared with its leader, which then leaves; this repeats with more leaders at a time,
until no two members that are left could be linked and not be in one group yet.  Groups are
only roughly known until then, from the latest links; all links are followed once, at the end.

What could be linked follows from the shingles that a text has to itself, since they count
against every partner.  A family of copies that were each edited a little too much has no
links inside, but needs no comparisons either: every edit leaves shingles of its own.  Of
the others, only pairs whose whole sketches agree about as often as a link needs have their
shingle sets compared.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syllabus.llm.components import connected_components
from syllabus.llm.staging import Staging
from syllabus.llm.words import PUNCTUATION, WHITE_SPACE, WORD_BASE, Spans, Words, blocks, mix

SHINGLE_WORDS = 5
REGISTERS = 256
BAND_ROWS = 6
BANDS = REGISTERS // BAND_ROWS
MORE_LEADERS = 16
# Bits kept of each register, and how many standard deviations an estimate may be too low.
MARK_BITS = 2
TOLERANCE = 5

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, their text numbers, and a hash of each whole text's words.

    Case of ASCII letters, ASCII punctuation and white space don't count.  A text with
    fewer words than a shingle is one shingle; one without any word is taken as it is.
    """
    words = Words(LOWER[data], bounds, WHITE_SPACE + PUNCTUATION)
    spans = Spans(words.hashes(), WORD_BASE)
    whole = spans.hash(words.first[:-1], words.first[1:])
    bare = np.flatnonzero((words.counts == 0) & (np.diff(bounds) > 0))
    for i in bare:
        digest = hashlib.blake2b(data[bounds[i]:bounds[i + 1]].tobytes(), digest_size=8)
        whole[i] = int.from_bytes(digest.digest(), "little")
    inside = words.within(SHINGLE_WORDS)
    rows = words.rows()[:len(inside)][inside]
    short = np.union1d(np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS)), bare)
    return (np.concatenate([spans.windows(SHINGLE_WORDS)[inside], whole[short]]),
            np.concatenate([rows, short]).astype(np.int64), whole)


def distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each row, with their row."""
    _, at = np.unique(mix(hashes + mix(rows)), return_index=True)
    return hashes[at], rows[at]


def sketch(ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The first shingle to arrive in each register, for ``size`` texts."""
    first = np.full(size * REGISTERS, np.inf)
    owner = np.zeros(size * REGISTERS, np.uint64)
    latest = np.full(size, np.inf)
    clock, arrivals, look = np.zeros(len(ids)), 0, 1
    while len(ids):
        arrivals += 1
        draw = mix(ids + np.uint64(arrivals * 0x632BE59BD9B4E019 % (1 << 64)))
        clock = clock - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53)
        slot = rows * REGISTERS + (draw & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(first, slot, clock)
        won = first[slot] == clock
        owner[slot[won]] = ids[won]
        if arrivals >= look:
            open_rows = np.unique(rows)
            latest[open_rows] = first.reshape(size, REGISTERS)[open_rows].max(1)
            look = int(arrivals * 1.2) + 1
        stays = clock < latest[rows]
        ids, rows, clock = (x[stays] for x in (ids, rows, clock))
    return owner.reshape(size, REGISTERS)


def bands(owner: np.ndarray) -> np.ndarray:
    """One hash for each text and band."""
    grid = owner[:, :BANDS * BAND_ROWS].reshape(len(owner), BANDS, BAND_ROWS)
    factors = mix(np.arange(1, BAND_ROWS + 1)) | np.uint64(1)
    return mix((grid * factors).sum(2, dtype=np.uint64) + mix(np.arange(BANDS)))


def marks(owner: np.ndarray) -> np.ndarray:
    """The last bits of all registers of each text, packed into 64-bit numbers."""
    planes = [np.packbits((owner >> np.uint64(i) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
              for i in range(MARK_BITS)]
    return np.concatenate(planes, axis=1)


def _lists(grid: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(grid.ravel()), grid.shape[1]).cast(
        pa.list_(pa.int64()))


def _sketch_texts(batches):
    for batch in batches:
        ids = batch.column("doc_id")
        for lo, hi, data, bounds in blocks(batch.column("text")):
            hashes, rows, whole = shingles(data, bounds)
            size = np.bincount(rows, minlength=hi - lo)
            owner = sketch(*distinct(hashes, rows), hi - lo)
            total = np.zeros(hi - lo, np.uint64)
            np.add.at(total, rows, mix(hashes))
            yield pa.RecordBatch.from_arrays([
                ids[lo:hi], pa.array(whole.view(np.int64)), pa.array((total + mix(size)).view(np.int64)),
                _lists(bands(owner).view(np.int64)), _lists(marks(owner))],
                ["doc_id", "whole", "total", "bands", "marks"])


def _shingle_sets(batches):
    for batch in batches:
        ids = batch.column("id")
        for lo, hi, data, bounds in blocks(batch.column("text")):
            hashes, rows, _ = shingles(data, bounds)
            found, row = distinct(hashes, rows)
            order = np.argsort(row, kind="stable")
            edge = np.searchsorted(row[order], np.arange(hi - lo + 1))
            yield pa.RecordBatch.from_arrays([ids[lo:hi], pa.ListArray.from_arrays(
                pa.array(edge, pa.int32()), pa.array(found[order].view(np.int64))),
                batch.column("bands")[lo:hi]], ["id", "shingles", "bands"])


def own_shingles(sets: DataFrame) -> DataFrame:
    """For each set its ``bands``, its ``size`` and how many ``own`` shingles are in no other set."""
    own = (sets.select("id", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
           .filter("n = 1").groupBy("id").agg(F.count("*").alias("own")))
    return sets.select("id", "bands", F.size("shingles").alias("size")).join(
        own, "id", "left").fillna(0, ["own"])


def may_link(threshold: float) -> Column:
    """Whether a text and a leader can be as similar as ``threshold``.

    At most the shingles that are not a text's own are common to both; all shingles of one
    and the own ones of the other are in the union.
    """
    common = F.least(F.expr("size - own"), F.expr("lead.size - lead.own"))
    union = F.greatest(F.expr("size + lead.own"), F.expr("lead.size + own"))
    return common >= threshold * union


def sketches_agree(threshold: float) -> Column:
    """Whether the sketches of a text and a leader leave room for that similarity.

    Registers with the same shingle have the same marks; others have by chance at times.
    """
    size = REGISTERS // 64
    differ = " + ".join("bit_count({})".format(" | ".join(
        f"(marks[{i}] ^ lead.marks[{i}])" for i in range(word, MARK_BITS * size, size)))
        for word in range(size))
    chance = (1 - threshold) * (1 - 0.5 ** MARK_BITS)
    return F.expr(differ) <= REGISTERS * chance + TOLERANCE * math.sqrt(REGISTERS * chance * (1 - chance))


def open_members(rest: DataFrame, threshold: float) -> DataFrame:
    """Members that may still have a link to another group in their bucket.

    ``crowd`` is set to the most members that the bucket may have left.
    Of two texts, let ``r`` and ``s`` be their shares of own shingles, ``r`` the smaller.
    Their similarity is at most ``(1 - r) / (1 + s)``, and at most ``1 - s``.
    """
    share = F.try_divide("own", "size")
    rest = rest.drop("crowd").filter(1 - share >= threshold)
    buckets = rest.groupBy("band").agg(
        F.min("group_id").alias("lo"), F.max("group_id").alias("hi"), F.min(share).alias("least"),
        F.count("*").alias("crowd"))
    return (rest.join(buckets.filter("lo < hi").select("band", "least", "crowd"), "band")
            .filter(1 - F.col("least") >= threshold * (1 + share)).drop("least"))


def leader_pairs(rest: DataFrame, condition: Column) -> DataFrame:
    """Members and leaders of other groups in the same bucket, each pair once.

    Two texts may meet in several buckets, and each may lead there.  They are paired in the
    first of these buckets, so that a pair is not made again for every one of them.
    """
    texts = rest.groupBy("id", "group_id", "size", "own", "marks").agg(
        F.collect_set("band").alias("bands"),
        F.collect_set(F.when(F.col("leads"), F.col("band"))).alias("led"))
    leads = texts.select(F.struct("*").alias("lead")).select("lead", F.explode("lead.led").alias("band"))
    return (texts.withColumn("band", F.explode("bands")).join(leads, "band")
            .filter("group_id <> lead.group_id").filter(condition)
            .filter("id < lead.id or not arrays_overlap(lead.bands, led)")
            .filter("band = array_min(array_intersect(bands, lead.led))")
            .select(F.col("id").alias("a"), F.col("lead.id").alias("b"),
                    F.col("group_id").alias("a_group"), F.col("lead.group_id").alias("b_group")))


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets have at least this Jaccard similarity.

    Sets are much larger than pairs, so only those that a pair needs are sent around.
    """
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = sets.join(needed, "id", "left_semi")
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.selectExpr("id as a", "shingles as left"), "a")
            .join(sets.selectExpr("id as b", "shingles as right"), "b")
            .filter(common >= threshold * (F.size("left") + F.size("right") - common))
            .select(pairs.columns))


def joined_groups(links: DataFrame) -> DataFrame:
    """For each linked group (``a_group``, ``b_group``) the smallest within two links.

    Groups with the same ``joined`` are connected.  Connected ones may still differ, which
    only means that some of their members are compared in vain.
    """
    ends = links.select("a_group", "b_group").union(links.select("b_group", "a_group")).distinct()
    nearest = ends.groupBy("a_group").agg(F.min(F.least("a_group", "b_group")).alias("joined"))
    return ends.join(nearest.withColumnRenamed("a_group", "b_group"), "b_group").groupBy(
        F.col("a_group").alias("group_id")).agg(F.min("joined").alias("joined"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The group of each document, as ``doc_id`` and ``group_id`` (the group's smallest id).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Documents are in
    one group if a chain of links joins them.  Empty and NULL texts are groups of their
    own.  Rows that share a ``doc_id`` count as one document that has all their links;
    rows without ``doc_id`` are left out.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    texts = docs.filter("length(text) > 0")
    sketches = staging.save(texts.mapInArrow(
        _sketch_texts, "doc_id bigint, whole bigint, total bigint, bands array<bigint>, marks array<bigint>"))
    # Texts with the same words: one of them stands for all.
    equal = staging.save(sketches.groupBy("whole", "total").agg(
        F.min("doc_id").alias("id"), F.min_by(F.struct("bands", "marks"), "doc_id").alias("sketch"))
        .select("whole", "total", "id", "sketch.*"))
    members = sketches.join(equal.select("whole", "total", "id"), ["whole", "total"]).select(
        "doc_id", "id")

    buckets = equal.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    candidates = buckets.join(shared.filter("lo < hi").select("band"), "band").groupBy("id").agg(
        F.collect_set("band").alias("bands"))
    sets = staging.save(texts.withColumnRenamed("doc_id", "id")
                        .join(candidates, "id").dropDuplicates(["id"])
                        .mapInArrow(_shingle_sets, "id bigint, shingles array<bigint>, bands array<bigint>"))
    rest = staging.save(open_members(
        own_shingles(sets).select("id", F.explode("bands").alias("band"), "size", "own")
        .withColumn("group_id", F.col("id")), threshold)
        .join(equal.select("id", "marks"), "id"))

    links, leaders = members.selectExpr("doc_id as a", "id as b"), 1
    while not rest.isEmpty():
        written = rest
        # Members are dealt to as many seats as there may be leaders.  The one with the smallest
        # share of own shingles leads, as it is the likeliest to have links.  Where seats would
        # have two members at most on average, all lead: that makes as many pairs, but no more rounds.
        seat = F.when(F.col("crowd") <= 2 * leaders, F.col("id")).otherwise(
            F.pmod(F.xxhash64("id"), F.lit(leaders)))
        seats = rest.groupBy("band", seat.alias("seat")).agg(
            F.min_by("id", F.struct(F.try_divide("own", "size"), "id")).alias("id"))
        rest = rest.join(seats.select("band", "id", F.lit(True).alias("leads")), ["band", "id"], "left")
        pairs = staging.save(leader_pairs(rest, may_link(threshold) & sketches_agree(threshold)))
        similar = staging.save(similar_pairs(pairs, sets, threshold))
        left = rest.filter("leads is null").drop("leads")
        if not similar.isEmpty():
            links = links.unionByName(similar.select("a", "b"))
            left = left.join(joined_groups(similar), "group_id", "left").withColumn(
                "group_id", F.coalesce("joined", "group_id")).drop("joined")
        following = staging.save(open_members(left, threshold))
        staging.drop(written)
        rest, leaders = following, leaders * MORE_LEADERS
    groups = connected_components(links, staging)
    return (docs.select("doc_id").distinct().join(groups, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("group_id")))
