"""Alignment of two tokenizers' tokens over the same texts.

Each tokenizer cuts a text's bytes at its own places.  Where both cut, a group of tokens
ends, and tokens that share a group are linked.  The places where both cut come from a
galloping intersection: each value of the shorter list of ends is looked up in the longer
one by an exponential and then a binary search from where the last one was found.  The
places found cut both lists into groups, and differences of ranks give each group's tokens.

How well a link is supported shows over the whole corpus, in how many texts hold it.
"""

from __future__ import annotations

import json
import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from syllabus.llm.staging import Staging
from syllabus.llm.words import blocks

BLOCK_BYTES = 2 << 20
CACHE_ENTRIES = 500_000
LANE = 64
ID_BITS = 20
MASK, PAIR_MASK = (1 << ID_BITS) - 1, (1 << 2 * ID_BITS) - 1
DIGITS = 7  # enough for ids of so many bits
SPACE = "▁"

ADDED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
         "links array<struct<a:int,b:int,n:bigint>>")

# Bytes that cannot begin white space: ASCII signs and first bytes of most scripts.
SOLID = np.zeros(256, bool)
SOLID[33:127] = SOLID[0xC3:0xE0] = SOLID[0xE4:0xF5] = True


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short`` the first place in ``long`` that is not below it.

    Both lists rise, and the last of ``long`` is not below any value.  ``short`` is cut into
    lanes of consecutive values; all lanes advance together, each from its last place on.
    """
    lanes = np.pad(short, (0, -len(short) % LANE), "edge").reshape(-1, LANE)
    found = np.empty(lanes.shape, np.int64)
    low = np.zeros(len(lanes), np.int64)
    for k, value in enumerate(lanes.T):
        high, step = low, 1
        while (below := long[high] < value).any():
            low = np.where(below, high + 1, low)
            high = np.minimum(high + below * step, len(long) - 1)
            step *= 2
        while (low < high).any():
            middle = (low + high) >> 1
            below = long[middle] < value
            low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
        found[:, k] = low
    return found.ravel()[:len(short)]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either list end at or before each end that both lists have."""
    if len(ends_a) > len(ends_b):
        return common_ends(ends_b, ends_a)[::-1]
    if not len(ends_a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = gallop(ends_a, ends_b)
    both = np.flatnonzero(ends_b[place] == ends_a)
    return both + 1, place[both] + 1


def _ramp(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 3: items 0, 0, 1, 1, 1 and steps 0, 1, 0, 1, 2."""
    item = np.repeat(np.arange(len(count)), count)
    return item, np.arange(len(item)) - (np.cumsum(count) - count)[item]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the letters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """One tokenizer: its function for many texts, and the bytes of each token."""

    def __init__(self, spelled: list[bytes], encode):
        self.spelled, self.encode = spelled, encode
        self.size = np.array([len(x) for x in spelled])

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, how many stand before each text, and which texts they don't spell."""
        found = self.encode(texts)
        broken = np.array([b"".join(map(self.spelled.__getitem__, x)) != t.encode()
                           for x, t in zip(found, texts)])
        edge = np.concatenate([[0], np.cumsum([len(x) for x in found])])
        return np.fromiter(chain.from_iterable(found), np.int64, edge[-1]), edge, broken


class Aligner:
    """Both tokenizers, with the alignments of text chunks seen before.

    Where neither tokenizer joins anything across a single space, both cut before it.  Texts
    are then cut into chunks there, and each different chunk is aligned once.  Other
    tokenizers get whole texts.
    """

    def __init__(self, byte_bpe: str, piece_bpe: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        first = Tokenizer.from_file(byte_bpe)
        first.encode_special_tokens = True
        second = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        letters = _byte_letters()
        names = [first.id_to_token(i) or "" for i in range(first.get_vocab_size())]
        pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        self.a = Side([bytes(letters[c] for c in x) if all(c in letters for c in x) else x.encode()
                       for x in names],
                      lambda texts: [x.ids for x in first.encode_batch_fast(
                          texts, add_special_tokens=False)])
        # This tokenizer puts a space before a text itself.
        self.b = Side([bytes([int(x[3:5], 16)]) if second.is_byte(i) else
                       x.replace(SPACE, " ").encode() for i, x in enumerate(pieces)],
                      lambda texts: second.encode([t[1:] for t in texts], num_threads=1))
        rules = json.loads(first.to_str())
        split = rules["pre_tokenizer"] or {}
        self.separable = (rules["normalizer"] is None and split.get("type") == "ByteLevel"
                          and split["use_regex"] and not split["add_prefix_space"]
                          and all(SPACE not in x.lstrip(SPACE) for x in pieces))
        self.clear()

    def clear(self) -> None:
        self.slots: dict[str, int] = {}
        # By slot: whether tokens don't spell it; numbers of tokens, groups and links;
        # its groups; and its pairs of linked ids with how often they occur.
        self.broken, self.counts = np.zeros(0, bool), np.zeros((4, 0), np.int32)
        self.groups = pa.array([], pa.string())
        self.edge, self.pairs, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _add(self, chunks: list[str]) -> None:
        """Aligns new chunks, all in one go."""
        (a, own_a, lost), (b, own_b, lost_too) = (x.tokens(chunks) for x in (self.a, self.b))
        lost |= lost_too
        if lost.any():  # their tokens have no common ends, so they stay out
            (a, own_a), (b, own_b) = _without(a, own_a, lost), _without(b, own_b, lost)
        rank_a, rank_b = common_ends(np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b]))
        size_a, size_b = (np.diff(rank, prepend=0) for rank in (rank_a, rank_b))
        own_groups = np.searchsorted(rank_a, own_a, "right")
        owner = np.repeat(np.arange(len(chunks)), np.diff(own_groups))
        links = np.bincount(owner, size_a * size_b, len(chunks))
        counts = np.stack([np.diff(own_a), np.diff(own_b), np.diff(own_groups), links])
        edge, pairs, times = _linked_ids(a, b, size_a, size_b, owner, len(chunks))
        self.broken = np.append(self.broken, lost)
        self.counts = np.append(self.counts, counts.astype(np.int32), axis=1)
        self.groups = pa.concat_arrays([self.groups, _spell_groups(
            a, b, rank_a, rank_b, own_a + own_b)])
        self.edge = np.append(self.edge, self.edge[-1] + edge[1:])
        self.pairs, self.times = np.append(self.pairs, pairs), np.append(self.times, times)

    def _chunks(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each chunk, and each text's first chunk."""
        cut = np.zeros(len(data) + 1, bool)
        if self.separable and len(data) > 2:
            space = data == 32
            cut[1:-2] = space[1:-1] & ~space[:-2] & SOLID[data[2:]]
        cut[bounds] = True
        edge = np.flatnonzero(cut).astype(np.int32)
        found = pa.StringArray.from_buffers(
            len(edge) - 1, pa.py_buffer(edge), pa.py_buffer(data)).dictionary_encode()
        chunks = found.dictionary.to_pylist()
        slot = np.fromiter(map(self.slots.get, chunks, repeat(-1)), np.int64, len(chunks))
        new = np.flatnonzero(slot < 0)
        if len(new):
            fresh = [chunks[i] for i in new]
            slot[new] = np.arange(len(new)) + len(self.slots)
            self.slots.update(zip(fresh, slot[new].tolist()))
            self._add(fresh)
        return slot[found.indices.to_numpy()], np.searchsorted(edge, bounds)

    def align(self, data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        """The columns of ``ADDED`` for a block of texts, each with its leading space."""
        if len(self.slots) > CACHE_ENTRIES:
            self.clear()
        texts = len(bounds) - 1
        slot, first = self._chunks(data, bounds)
        text = np.repeat(np.arange(texts), np.diff(first))
        unusable = np.bincount(text, self.broken[slot], texts) > 0
        if unusable.any():
            slot, first = _without(slot, first, unusable)
            text = np.repeat(np.arange(texts), np.diff(first))
        groups = pc.binary_join(pa.ListArray.from_arrays(
            first.astype(np.int32), self.groups.take(pa.array(slot))), ";")
        totals = [pa.array(np.bincount(text, x[slot], texts).astype(np.int64)) for x in self.counts]

        key, number = np.unique((text << 32) | slot, return_counts=True)
        slot = key & 0xFFFFFFFF
        item, step = _ramp(self.edge[slot + 1] - self.edge[slot])
        place = self.edge[slot][item] + step
        edge, pairs, times = _sum_pairs((key >> 32)[item], self.pairs[place],
                                        number[item] * self.times[place], texts)
        links = pa.StructArray.from_arrays(
            [pa.array((pairs >> ID_BITS).astype(np.int32)),
             pa.array((pairs & MASK).astype(np.int32)), pa.array(times)], ["a", "b", "n"])
        return [*totals, groups, pa.ListArray.from_arrays(edge.astype(np.int32), links)]


def _without(values: np.ndarray, edge: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists side by side with some of them emptied."""
    size = np.diff(edge)
    return values[np.repeat(~gone, size)], np.concatenate([[0], np.cumsum(size * ~gone)])


def _sum_pairs(owner: np.ndarray, pairs: np.ndarray, times: np.ndarray, owners: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each owner's different pairs side by side, and how often they occur."""
    key = (owner << 2 * ID_BITS) | pairs
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.add.reduceat(times[order], new) if len(new) else times
    key = key[new]
    return np.searchsorted(key >> 2 * ID_BITS, np.arange(owners + 1)), key & PAIR_MASK, times


def _spell_groups(a, b, rank_a, rank_b, own) -> pa.Array:
    """Texts like ``a1,a2|b1;a3|b2,b3``: each group's ids of both sides."""
    group_a, group_b = (np.searchsorted(rank, np.arange(len(x)), "right")
                        for rank, x in ((rank_a, a), (rank_b, b)))
    ids, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.concatenate([[0], rank_b])[group_a]] = a
    ids[np.arange(len(b)) + rank_a[group_b]] = b
    mark[rank_a + np.concatenate([[0], rank_b])[:-1] - 1] = ord("|")
    mark[rank_a + rank_b - 1] = ord(";")
    powers = 10 ** np.arange(DIGITS - 1, -1, -1)
    table = np.arange(max(ids.max(initial=0) + 1, 1))[:, None] // powers
    shown = np.ones((len(table), DIGITS + 1), bool)
    shown[:, :DIGITS - 1] = table[:, :-1] > 0
    signs = np.zeros(shown.shape, np.uint8)
    signs[:, :-1] = table % 10 + ord("0")
    out, keep = signs[ids], shown[ids]
    out[:, -1] = mark
    filled = own[1:] > own[:-1]
    keep[own[1:][filled] - 1, -1] = False
    edge = np.concatenate([[0], np.cumsum(keep.sum(1))])[own]
    return pa.LargeStringArray.from_buffers(
        len(own) - 1, pa.py_buffer(edge), pa.py_buffer(out[keep])).cast(pa.string())


def _linked_ids(a, b, size_a, size_b, owner, owners: int) -> tuple[np.ndarray, ...]:
    """Each owner's different pairs of ids that share a group, and how often."""
    def different(ids, size):
        key = (np.repeat(np.arange(len(size)), size) << ID_BITS) | ids
        key, count = np.unique(key, return_counts=True)
        return key >> ID_BITS, key & MASK, count

    (group, id_a, n_a), (other, id_b, n_b) = different(a, size_a), different(b, size_b)
    edge = np.searchsorted(other, np.arange(len(size_b) + 1))
    item, step = _ramp(np.diff(edge)[group])
    partner = edge[group[item]] + step
    return _sum_pairs(owner[group[item]], (id_a[item] << ID_BITS) | id_b[partner],
                      n_a[item] * n_b[partner], owners)


_aligners: dict[tuple[str, str], Aligner] = {}


def align_tokens(docs: DataFrame, byte_bpe: str | None = None,
                 piece_bpe: str | None = None) -> DataFrame:
    """``docs`` with the groups and links between two tokenizers' tokens of ``text``.

    ``byte_bpe`` is a tokenizers file of a byte-level vocabulary (side a), ``piece_bpe`` a
    sentencepiece model that puts a space before a text (side b); both are read on every
    executor, by default from the folder ``TOKENIZER_DIR``.  Added or replaced are the
    numbers of tokens, groups and links, ``groups`` as in ``a1,a2|b1;a3|b2,b3``, and
    ``links`` with how often the text links each pair of ids.  NULL and empty texts, and
    texts that a side's tokens don't spell byte for byte, have no tokens: zeros, '' and no
    links.  Each row is aligned alone, repeated rows alike.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = (byte_bpe or os.path.join(folder, "byte_bpe_50k.json"),
             piece_bpe or os.path.join(folder, "piece_bpe_32k.model"))
    added = StructType.fromDDL(ADDED)
    kept = [c for c in docs.columns if c not in added.names]
    schema = StructType([docs.schema[c] for c in kept] + added.fields)

    def align(batches):
        aligner = _aligners.get(paths)
        if aligner is None:
            aligner = _aligners[paths] = Aligner(*paths)
        for batch in batches:
            text = batch.column("text").cast(pa.string())
            text = pc.if_else(pc.greater(pc.binary_length(text), 0),
                              pc.binary_join_element_wise(" ", text, ""), "")
            for lo, hi, data, bounds in blocks(text, BLOCK_BYTES):
                rows = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c) for c in kept] + aligner.align(data, bounds), schema.names)

    return docs.select(*kept).mapInArrow(align, schema)


def link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with how well all texts together support each text's links.

    The count of a pair of ids is the number of rows that link it.  ``n_best`` counts the
    links whose pair has the highest count of all with its first id, ties included;
    ``count_sum`` adds up the counts of all links.  Both are 0 without links, and replace
    columns of these names.  ``links`` is as ``align_tokens`` makes it.
    """
    staging = Staging(aligned.sparkSession, "alignment")
    kept = [c for c in aligned.columns if c not in ("n_best", "count_sum")]
    rows = staging.save(aligned.select(F.struct(*kept).alias("row"),
                                       F.monotonically_increasing_id().alias("key")))
    links = rows.select("key", F.explode("row.links").alias("link")).selectExpr(
        "key", "shiftleft(cast(link.a as bigint), 32) + link.b as pair", "link.n")
    counts = links.groupBy("pair").agg(F.count("*").alias("count"))
    counts = staging.save(counts)
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("most"))
    counts = staging.save(counts.join(highest, F.shiftright("pair", 32) == F.col("a"))
                          .selectExpr("pair", "count", "count = most as best"))
    sums = links.join(counts, "pair").groupBy("key").agg(
        F.sum(F.expr("if(best, n, 0)")).alias("n_best"), F.sum(F.expr("n * count")).alias("count_sum"))
    return rows.join(sums, "key", "left").select("row.*", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")])
