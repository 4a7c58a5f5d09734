"""Removal of passages that occur more than once in a collection of texts.

A passage is a window of ``length`` consecutive words.  Every window is anchored at the
smallest hash of its short word groups, so equal windows share an anchor wherever they
stand.  Consecutive windows with the same anchor form a run; the words that a run covers
are its context, which is the anchor extended both ways as far as its windows reach.

1. Runs meet on their anchors.  An anchor seen once ends there.
2. If all runs of an anchor have the same context, all their windows are repeats.
3. For the other anchors, one run of each different context is extended word by word: its
   windows are hashed and counted over the contexts of that anchor.  Thousands of copies
   therefore cost as much as one.
4. The maximal repeats, unions of repeated windows, are cut from each text.

No step compares pairs of runs, and a common passage is counted with partial sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus.llm.staging import Staging
from syllabus.llm.words import WORD_BASE, Spans, Words, blocks, mix

GROUP_WORDS = 6
RUN = "first int, windows int, anchor bigint, context bigint"


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in every window of ``width`` values."""
    at, size = np.arange(len(values)), 1
    while size < width and len(at) > 1:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        size += step
    return at if size == width else at[:0]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _find_runs(length: int):
    def find(batches):
        for batch in batches:
            key = batch.column("key").to_numpy()
            for lo, hi, data, bounds in blocks(batch.column("text")):
                words = Words(data, bounds)
                inside = np.flatnonzero(words.within(length))
                if not len(inside):
                    continue
                spans = Spans(words.hashes(), WORD_BASE)
                groups = spans.windows(GROUP_WORDS)
                at = leftmost_minimum(groups, length - GROUP_WORDS + 1)[inside]
                new = np.flatnonzero(np.diff(at, prepend=-1))
                first = inside[new]
                count = np.diff(new, append=len(inside))
                context = spans.hash(first, first + count - 1 + length)
                row = words.rows()[first]
                yield pa.RecordBatch.from_arrays([
                    pa.array(key[lo:hi][row]), pa.array((first - words.first[row]).astype(np.int32)),
                    pa.array(count.astype(np.int32)), _signed(groups[at[new]]),
                    _signed(mix(context + (at[new] - first).astype(np.uint64)))],
                    ["key", "first", "windows", "anchor", "context"])
    return find


def _extend_runs(length: int):
    """Hashes of all windows of the listed runs of each text."""
    def extend(batches):
        for batch in batches:
            runs = batch.column("runs")
            edge = runs.offsets.to_numpy()
            field = {f.name: runs.values.field(f.name).to_numpy() for f in runs.type.value_type}
            for lo, hi, data, bounds in blocks(batch.column("text")):
                words = Words(data, bounds)
                windows = Spans(words.hashes(), WORD_BASE).windows(length)
                own = slice(edge[lo], edge[hi])
                row = np.repeat(np.arange(hi - lo), np.diff(edge[lo:hi + 1]))
                count = field["windows"][own]
                which = np.repeat(np.arange(len(count)), count)
                step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                start = (words.first[row] + field["first"][own])[which] + step
                yield pa.RecordBatch.from_arrays([
                    *[pa.array(field[x][own][which]) for x in ("anchor", "context", "n")],
                    pa.array(step.astype(np.int32)), _signed(windows[start])],
                    ["anchor", "context", "n", "step", "window"])
    return extend


def _cutter(length: int):
    """A column function that cuts repeated windows from a text.

    ``cuts`` lists runs as their first word and the bits of their repeated windows.
    """
    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def cut(text: pa.Array, cuts: pa.Array) -> pa.Array:
        cuts = cuts.fill_null([]) if cuts.null_count else cuts
        edge = cuts.offsets.to_numpy()
        first, bits = (cuts.values.field(x).to_numpy() for x in ("first", "bits"))
        kept, counts, removed = [], [], []
        for lo, hi, data, bounds in blocks(text):
            words = Words(data, bounds)
            row = np.repeat(np.arange(hi - lo), np.diff(edge[lo:hi + 1]))
            begin = words.first[row] + first[edge[lo]:edge[hi]]
            change = np.zeros(len(words.start) + 1, np.int64)
            for step in range(length - GROUP_WORDS + 1):
                start = begin[(bits[edge[lo]:edge[hi]] >> step) & 1 == 1] + step
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            counts.append(words.counts)
            removed.append(np.bincount(words.rows()[gone], minlength=hi - lo))
            kept.append(_without(words, gone))
        out = pa.concat_arrays(kept) if kept else pa.array([], pa.string())
        # NULL stays NULL, an empty text stays empty.
        out = pa.compute.if_else(text.is_valid(), out, pa.scalar(None, pa.string()))
        sizes = [pa.array(np.concatenate(x or [np.zeros(0)]).astype(np.int64))
                 for x in (counts, removed)]
        return pa.StructArray.from_arrays([out, *sizes], ["text", "n_words", "n_removed"])

    return cut


def _without(words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the marked words; other white space stays as it is."""
    data, bounds = words.data, words.bounds
    if gone.any():
        # A word goes with the space before it; at the start of a text, with that after it.
        before = np.concatenate([[0], words.end[:-1]])
        opening = words.first[:-1][words.counts > 0]
        before[opening] = words.start[opening]
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, before[gone], 1)
        np.add.at(change, words.end[gone], -1)
        stays = np.append(np.flatnonzero(~gone), len(gone))
        opening = opening[gone[opening]]
        then = stays[np.searchsorted(stays, opening)]
        last = words.first[1:][words.counts > 0][np.isin(words.first[:-1][words.counts > 0], opening)]
        some = then < last
        np.add.at(change, words.end[then[some] - 1], 1)
        np.add.at(change, words.start[then[some]], -1)
        keep = np.cumsum(change[:-1]) == 0
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        data = data[keep]
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``docs`` without the words of any window of ``length`` words that occurs twice.

    Every occurrence goes, in the same text or in others, the first one included; windows
    are judged on the texts as given.  All columns stay; ``text`` is cut and ``n_words``
    and ``n_removed`` (words before, and cut) are added or replaced.  NULL and empty
    texts and texts of fewer than ``length`` words stay as they are.  Repeated rows count
    as occurrences, so their texts are cut.  ``length`` is between 7 and 60.
    """
    if not GROUP_WORDS < length <= 60:
        raise ValueError("length must be between 7 and 60")
    staging = Staging(docs.sparkSession, "repeats")
    row = docs.select(F.struct("*").alias("row"), F.xxhash64(
        *[c for c in ("doc_id", "text") if c in docs.columns]).alias("key"))
    texts = row.select("key", "row.text")
    runs = texts.filter("text is not null").mapInArrow(_find_runs(length), f"key bigint, {RUN}")

    # Sums are written before they are joined, so that Spark can split a common key's rows.
    anchors = staging.save(runs.groupBy("anchor")
                           .agg(F.count("*").alias("n"), F.min("context").alias("lo"),
                                F.max("context").alias("hi"))
                           .filter("n > 1").selectExpr("anchor", "lo = hi as alike"))
    shared = staging.save(runs.join(anchors, "anchor"))

    contexts = (shared.filter("not alike").groupBy("anchor", "context")
                .agg(F.count("*").alias("n"),
                     F.min(F.struct("key", "first", "windows")).alias("at")))
    listed = (contexts.select("at.*", "anchor", "context", "n").groupBy("key")
              .agg(F.collect_list(F.struct("first", "windows", "anchor", "context", "n"))
                   .alias("runs")))
    # Rows with the same key have the same text, so any one of them serves.
    windows = staging.save(
        texts.join(listed, "key").select("text", "runs").mapInArrow(
            _extend_runs(length),
            "anchor bigint, context bigint, n bigint, step int, window bigint").distinct())
    repeated = staging.save(windows.groupBy("anchor", "window").agg(F.sum("n").alias("n"))
                            .filter("n > 1").select("anchor", "window"))
    bits = staging.save(windows.join(repeated, ["anchor", "window"])
                        .groupBy("anchor", "context")
                        .agg(F.bit_or(F.expr("shiftleft(1L, step)")).alias("bits")))
    partly = shared.filter("not alike").join(bits, ["anchor", "context"]).select(
        "key", "first", "bits")
    fully = shared.filter("alike").selectExpr("key", "first", "shiftleft(1L, windows) - 1 as bits")
    cuts = partly.unionByName(fully).distinct().groupBy("key").agg(
        F.collect_list(F.struct("first", "bits")).alias("cuts"))

    done = row.join(cuts, "key", "left").select(
        "row", _cutter(length)("row.text", "cuts").alias("cut"))
    added = ["n_words", "n_removed"]
    return done.select(
        *[F.col("cut.text") if c == "text" else F.col("row")[c].alias(c)
          for c in docs.columns if c not in added], *[f"cut.{c}" for c in added])
