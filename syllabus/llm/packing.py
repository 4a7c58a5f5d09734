"""Packing of documents into training sequences of a fixed number of tokens.

Documents are tokenized and cut into pieces of at most one sequence.  How many pieces
there are of each length is a small table at any scale, and the plan is made on it:

1. Linear grouping: the large lengths are sorted and divided into groups of equal
   numbers of pieces, each group rounded up to its largest length.
2. Configurations: the few sizes are combined into the fullest sequences, again and again
   as often as the pieces last.
3. The actual pieces replace the rounded ones, which leaves gaps.
4. The small pieces fill the gaps, each in the tightest one that holds it.

The plan then says which of the pieces of a length go where, and one join places them.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syllabus.llm.staging import Staging
from syllabus.llm.words import WHITE_SPACE, Words, blocks

SEQUENCE = 2048
SIZES = 40
CACHE_ENTRIES = 1_500_000
# Larger blocks than elsewhere, so that each distinct fragment is looked up less often.
BLOCK_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Kinds of bytes: white space, letter, other ASCII, beyond ASCII.
KIND = np.full(256, 3, np.uint8)
KIND[:128] = 2
KIND[list(WHITE_SPACE)] = 0
KIND[65:91] = KIND[97:123] = 1


# How a tokenizer must prepare texts for its tokens to follow from fragments: the steps
# before and the pattern of the parts it keeps.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def splits_fragments(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer lower-cases texts and splits them by the rules above."""
    rules = json.loads(tokenizer.to_str())
    steps = (rules["normalizer"] or {}).get("normalizers", [])
    split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    return ([s["type"] for s in steps] == NORMALIZERS
            and split.get("pattern") == {"Regex": PARTS} and rules["model"]["type"] == "BPE")


class Fragments(Words):
    """Parts of words that a tokenizer splits apart anyway: letters, and what is no letter."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = LOWER[data], bounds
        kind = KIND[data]
        latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
        kind[latin] = kind[latin + 1] = 1
        split = np.ones(len(data) + 1, bool)
        # An apostrophe stays with the letters after it: it may be a contraction.
        split[1:-1] = (((kind[:-1] == 1) & (kind[1:] == 2))
                       | ((kind[:-1] == 2) & (kind[1:] == 1) & (data[:-1] != 39))
                       | (kind[:-1] == 0) | (kind[1:] == 0))
        split[bounds] = True
        word = kind > 0
        self._index(np.flatnonzero(word & split[:-1]), np.flatnonzero(word & split[1:]) + 1)


class TokenCache:
    """Token ids of text fragments, each tokenized once in a Python process."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.by_fragment = splits_fragments(self.full)
        self.merges = self.full.model
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # by key
        self.ids, self.edge = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # by slot

    def _add(self, keys: np.ndarray, texts: list[str]) -> None:
        # Plain lower-case letters need no more than the merges.
        found = [[x.id for x in self.merges.tokenize(text)] if text.isascii() and text.isalpha()
                 else self.full.encode(text, add_special_tokens=False).ids for text in texts]
        slots = np.arange(len(keys), dtype=np.int32) + np.int32(len(self.edge) - 1)
        self.edge = np.append(self.edge, self.edge[-1] + np.cumsum([len(x) for x in found]))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.slots = np.insert(self.keys, at, keys), np.insert(self.slots, at, slots)

    def tokens(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a block of texts, each text followed by id 0, and the texts' bounds."""
        if len(self.keys) > CACHE_ENTRIES:
            self.clear()
        part = Fragments(data, bounds)
        keys, at, inverse = np.unique(part.hashes(), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            whole = part.data.tobytes()
            self._add(keys[new], [whole[a:b].decode() for a, b in zip(
                part.start[at[new]].tolist(), part.end[at[new]].tolist())])
        slot = self.slots[np.searchsorted(self.keys, keys)][inverse]
        count = self.edge[slot + 1] - self.edge[slot]
        running = np.concatenate([[0], np.cumsum(count)])
        ends = running[part.first] + np.arange(len(bounds))
        out = np.zeros(ends[-1], np.uint32)
        place = running[:-1] + part.rows()
        index = np.arange(running[-1])
        out[index + np.repeat(place - running[:-1], count)] = self.ids[
            index + np.repeat(self.edge[slot] - running[:-1], count)]
        return out, ends


_caches: dict[str, TokenCache] = {}


def _cut(path: str, capacity: int):
    def cut(batches):
        cache = _caches.setdefault(path, None) or TokenCache(path)
        _caches[path] = cache
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for lo, hi, data, bounds in blocks(batch.column("text"), BLOCK_BYTES):
                plain, texts, whole = not cache.by_fragment, {}, data.tobytes()
                if not plain:
                    ids, ends = cache.tokens(data, bounds)
                if plain or any(s.encode() in whole for s in cache.special):
                    for i in range(hi - lo):
                        text = whole[bounds[i]:bounds[i + 1]].decode()
                        if plain or any(s in text for s in cache.special):
                            texts[i] = np.array([*cache.full.encode(
                                text, add_special_tokens=False).ids, 0], np.uint32)
                rows = []
                for i in range(hi - lo):
                    own = texts[i] if i in texts else ids[ends[i]:ends[i + 1]]
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        cut_ids = own[start:start + capacity]
                        size = len(cut_ids)
                        rows.append((lo + i, piece, start, size,
                                     zlib.crc32(cut_ids.astype("<u4").tobytes()), seen[size]))
                        seen[size] += 1
                row, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), *map(pa.array, rest),
                     pa.array([part] * len(rows))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "part"])
    return cut


def fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How many pieces of each size fill ``room`` best."""
    reach = np.full(room + 1, -1, np.int64)  # the last size used to fill this much
    reach[0] = len(sizes)
    took = np.zeros(room + 1, np.int64)
    for i, (size, count) in enumerate(zip(sizes, counts)):
        old = np.flatnonzero(reach >= 0)
        for k in range(1, min(count, room // size) + 1):
            new = old[old + k * size <= room] + k * size
            new = new[reach[new] < 0]
            reach[new], took[new] = i, k
    use, fill = [0] * len(sizes), int(np.flatnonzero(reach >= 0)[-1])
    while fill:
        i, k = int(reach[fill]), int(took[fill])
        use[i] += k
        fill -= k * sizes[i]
    return use


def plan(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[int, ...]]:
    """Where the pieces of each length go.

    Rows are (length, first, number, sequence, each, place): pieces ``first`` to
    ``first + number - 1`` of that length fill the sequences from ``sequence`` on, ``each``
    in one, side by side from ``place``.  The rows depend on the lengths only, so there
    are some thousands of them however many pieces there are.
    """
    rows: list[tuple[int, ...]] = []
    next_piece, sequences = Counter(), 0
    gaps: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences

    def put(length, number, sequence, each, place):
        rows.append((length, next_piece[length], number, sequence, each, place))
        next_piece[length] += number

    large = sorted((n for n in counts if n > capacity // 8), reverse=True)
    share = max(1, -(-sum(counts[n] for n in large) // SIZES))
    groups: list[list[list[int]]] = []
    held = share
    for length in large:
        left = counts[length]
        while left:
            if held == share:
                groups.append([])
                held = 0
            take = min(left, share - held)
            groups[-1].append([length, take])
            held, left = held + take, left - take
    sizes, stock = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]

    while any(stock):
        top = next(i for i, n in enumerate(stock) if n)
        stock[top] -= 1
        use = fullest(sizes, stock, capacity - sizes[top])
        stock[top] += 1
        use[top] += 1
        times = min(n // k for n, k in zip(stock, use) if k)
        stock = [n - k * times for n, k in zip(stock, use)]
        places = [g for g, k in enumerate(use) for _ in range(k)]
        while times:
            # The actual lengths stay the same for some sequences at a time.
            same = Counter((g, groups[g][0][0]) for g in places)
            many = min(times, *(groups[g][0][1] // k for (g, _), k in same.items()))
            taken, number = [], max(1, many)
            for g in places:
                while not groups[g][0][1]:
                    groups[g].pop(0)
                length = groups[g][0][0]
                groups[g][0][1] -= number
                taken.append(length)
            place = 0
            for length, each in Counter(taken).items():
                put(length, number * each, sequences, each, place)
                place += length * each
            for g in set(places):
                while groups[g] and not groups[g][0][1]:
                    groups[g].pop(0)
            if place < capacity:
                insort(gaps, (capacity - place, sequences, number))
            sequences, times = sequences + number, times - number

    for length in sorted((n for n in counts if n <= capacity // 8), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                room, sequence, number = gaps.pop(at)
            else:
                room, sequence, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = min(room // length, left)
            filled = min(number, left // each)
            put(length, each * filled, sequence, each, capacity - room)
            left -= each * filled
            if room > each * length:
                insort(gaps, (room - each * length, sequence, filled))
            if filled < number:
                insort(gaps, (room, sequence + filled, number - filled))
    return rows


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """One row for each piece of each document, with its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is a
    tokenizers file, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``; it
    is read on every executor.  A document's tokens end with id 0, so an empty or NULL
    text is one token.  Every row is packed, repeated rows too.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    staging = Staging(docs.sparkSession, "packing")
    pieces = staging.save(docs.select("doc_id", "text").mapInArrow(
        _cut(path, capacity), "doc_id bigint, piece bigint, start bigint, length bigint, "
                              "ids_crc32 bigint, nth bigint, part bigint"))
    # Pieces of a length are numbered inside each task; earlier tasks' pieces come first.
    tasks = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = tasks.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = {r[0]: r[1] for r in tasks.groupBy("length").agg(F.sum("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        plan(counts, capacity), "length bigint, first bigint, number bigint, sequence bigint, "
                                "each bigint, place bigint")
    number = F.col("before") + F.col("nth")
    within = number - F.col("first")
    return (pieces.join(before, ["length", "part"])
            .join(F.broadcast(places), "length")
            .filter((within >= 0) & (within < F.col("number")))
            .select("doc_id", F.col("piece").cast("int"), "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + within % F.col("each") * F.col("length")).alias("offset")))
