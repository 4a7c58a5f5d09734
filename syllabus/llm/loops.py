"""Loops in texts: stretches of words that repeat the same few words again and again.

A grammar of the text answers how far two places of it agree (recompression).  Blocks of
equal neighbours and pairs of symbols are replaced by new symbols in turns, until few are
left.  Equal stretches are rewritten alike except at their ends, so a comparison climbs
the levels of the grammar while both places agree and descends to where they part.

A loop of period q has equal words q apart.  It is long enough to cover a point of a grid
whose spacing grows with q, so testing the points of all grids finds it (their number
grows as n log n), and the grammar extends it to both sides exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from syllabus.llm.words import Words, blocks

BLOCK_BYTES = 2 << 20
# The grammar ends when every text has this many symbols at most.
TOP_SYMBOLS = 16
# Places compared at once, which bounds memory in texts full of loops.
COMPARED = 1 << 18

ADDED = ("n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>")


def _codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers from 0 on, the same for the same pair."""
    pairs = pa.array((first.astype(np.int64) << 32) | second)
    return pairs.dictionary_encode().indices.to_numpy()


def _step_size(block: bool, x_end, x, y_end, y) -> np.ndarray | int:
    return np.minimum(x_end - x, y_end - y) if block else 1


class Grammar:
    """Rewritings of a sequence, each shorter than the last.

    Symbols below ``marks`` stand for the borders of texts: each occurs once, the sequence
    starts and ends with one, and they are never joined with others.  ``levels`` holds the
    symbols, the first symbol of each part that the next level joins, and whether these
    parts are blocks of equal symbols.
    """

    def __init__(self, symbols: np.ndarray, marks: int):
        self.levels: list[tuple[np.ndarray, np.ndarray, bool]] = []
        draw, block = np.random.default_rng(1), False
        while np.diff(np.flatnonzero(symbols < marks)).max() > TOP_SYMBOLS + 1:
            block = not block
            head = np.ones(len(symbols) + 1, bool)
            if block:
                head[1:-1] = symbols[1:] != symbols[:-1]
            else:
                # A random half of all symbols stands left in pairs, the others right.
                factor = np.uint64(draw.integers(1 << 62) * 2 + 1)
                left = (symbols.astype(np.uint64) * factor) >> np.uint64(63) == 1
                inner = symbols >= marks
                turns = left[1:] != left[:-1]
                turns &= inner[1:] & inner[:-1]
                ahead = turns & left[:-1]
                head[1:-1] = ~(ahead if 2 * ahead.sum() >= turns.sum() else turns & ~ahead)
            start = np.flatnonzero(head).astype(np.int32)
            size = np.diff(start)
            joined = np.flatnonzero(size > 1)
            if not len(joined):
                continue
            self.levels.append((symbols, start, block))
            first = start[joined]
            name = _codes(symbols[first], size[joined] if block else symbols[first + 1])
            fresh = symbols.max() + 1
            symbols = symbols[start[:-1]]
            symbols[joined] = fresh + name
        self.top = symbols

    def reversed(self) -> Grammar:
        """The grammar of the sequence read backwards."""
        other = object.__new__(Grammar)
        other.levels = [(symbols[::-1], len(symbols) - start[::-1], block)
                        for symbols, start, block in self.levels]
        other.top = self.top[::-1]
        return other

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols agree from ``x`` and from ``y`` on; no two may be the same place."""
        begin, at, parted = x, np.arange(len(x)), []
        for symbols, start, block in self.levels:
            same = symbols[x] == symbols[y]
            found = [(at[~same], x[~same], y[~same])]
            at, x, y = at[same], x[same], y[same]
            up, over = (np.searchsorted(start, z, "right") - 1 for z in (x, y))
            inside = (start[up] != x) | (start[over] != y)
            step = inside * _step_size(block, start[up + 1], x, start[over + 1], y)
            x, y = x + step, y + step
            up, over = up + (start[up + 1] == x), over + (start[over + 1] == y)
            whole = (start[up] == x) & (start[over] == y)
            found.append((at[~whole], x[~whole], y[~whole]))
            parted.append(found)
            at, x, y = at[whole], up[whole], over[whole]
        while (same := self.top[x] == self.top[y]).any():
            x, y = x + same, y + same
        for (symbols, start, block), found in zip(reversed(self.levels), reversed(parted)):
            x_end, y_end = start[x + 1], start[y + 1]
            x, y = start[x], start[y]
            step = (symbols[x] == symbols[y]) * _step_size(block, x_end, x, y_end, y)
            at, x, y = map(np.concatenate, zip((at, x + step, y + step), *found))
        out = np.empty(len(begin), np.int64)
        out[at] = x
        return out - begin


def _grid_points(symbols: np.ndarray, longest: int, least: int, times: int
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a loop may lie: grid points with equal symbols."""
    low = 1
    while low <= longest // times:
        period = np.arange(low, min(2 * low, longest // times + 1))
        # Any loop has at least so many places whose symbol returns a period later.
        spacing = np.maximum(least - period, (times - 1) * period)
        count = np.maximum(0, (len(symbols) - period - 1) // spacing + 1)
        which = np.repeat(np.arange(len(period)), count)
        place = (np.arange(len(which)) - (np.cumsum(count) - count)[which]) * spacing[which]
        hit = symbols[place] == symbols[place + period[which]]
        yield place[hit], period[which[hit]]
        low *= 2


def find_runs(symbols: np.ndarray, marks: int, least: int, times: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every loop, by start and then length.

    A loop has ``least`` symbols and ``times`` its period at least, and its neighbours
    don't continue it.  ``symbols`` and ``marks`` are as in ``Grammar``.
    """
    borders = np.flatnonzero(symbols < marks)
    places, periods = map(np.concatenate, zip(
        (np.zeros(0, np.int64),) * 2,
        *_grid_points(symbols, int(np.diff(borders).max()) - 1, least, times)))
    text = np.searchsorted(borders, places, "right")
    inner = (symbols[places] >= marks) & (np.searchsorted(borders, places + periods, "right") == text)
    places, periods = places[inner], periods[inner]
    found = [np.zeros((3, 0), np.int64)]
    if len(places):
        ahead = Grammar(symbols, marks)
        back = ahead.reversed()
        for i in range(0, len(places), COMPARED):
            x, q = places[i:i + COMPARED], periods[i:i + COMPARED]
            after = ahead.common(x, x + q)
            before = back.common(len(symbols) - x - q, len(symbols) - x)
            length = before + after + q
            long = length >= np.maximum(least, times * q)
            found.append(np.unique(np.stack([x - before, length, q])[:, long], axis=1))
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # The same stretch also has the multiples of its period.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return start[new], length[new], period[new]


def _word_array(words: Words, inside: np.ndarray) -> pa.StringArray:
    edge = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(edge) - 1, pa.py_buffer(edge),
                                       pa.py_buffer(np.ascontiguousarray(words.data[inside])))


def _collapse(column: pa.Array, least: int, times: int) -> list[pa.Array]:
    """Texts without the repetitions of loops, their numbers of words and their loops."""
    out = []
    for lo, hi, data, bounds in blocks(column, BLOCK_BYTES):
        words, n = Words(data, bounds), hi - lo
        covered = np.zeros(len(data) + 1, np.int8)
        covered[words.start] += 1
        covered[words.end] -= 1
        strings = _word_array(words, np.cumsum(covered[:-1], dtype=np.int8) > 0)
        # A border stands before each text and after the last.
        symbols = np.zeros(len(strings) + n + 1, np.int32)
        borders = words.first + np.arange(n + 1)
        inner = np.ones(len(symbols), bool)
        inner[borders] = False
        symbols[borders] = np.arange(n + 1)
        symbols[inner] = strings.dictionary_encode().indices.to_numpy() + n + 1
        start, length, period = find_runs(symbols, n + 1, least, times)
        row = np.searchsorted(borders, start, "right") - 1
        start = start - row - 1  # as a number of a word in the block
        change = np.zeros(len(strings) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        keep = np.cumsum(change[:-1]) == 0
        edge = np.concatenate([[0], np.cumsum(keep)])[words.first].astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(edge, strings.filter(pa.array(keep))), " ")
        runs = pa.StructArray.from_arrays(
            [pa.array(x) for x in (start - words.first[row], length, period)],
            ["start", "length", "period"])
        edge = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
        out.append((texts, pa.array(words.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(edge, runs)))
    return [pa.concat_arrays(x) for x in zip(*out)]


def collapse_loops(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """``docs`` with every loop cut down to its first round.

    A loop is a stretch of ``min_words`` words or more whose smallest period fits into it
    ``min_repeats`` times or more, as far as it goes.  ``text`` becomes the words left,
    joined by one space; ``n_words`` (before the cut) and ``runs`` (start, length and
    period of each loop in words, by start and then period) are added or replaced.  Words
    lie between ASCII white space and compare exactly.  NULL stays NULL with no words and
    no runs.  Each row is judged alone, repeated rows alike.  ``min_repeats`` is 2 or more.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("min_repeats and min_words must be 2 or more")
    added = StructType.fromDDL(ADDED)
    kept = [c for c in docs.columns if c not in added.names]
    schema = StructType([docs.schema[c] for c in kept] + added.fields)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("text")
            text, *rest = _collapse(column, min_words, min_repeats)
            text = pc.if_else(column.is_valid(), text.cast(column.type), pa.scalar(None, column.type))
            yield pa.RecordBatch.from_arrays(
                [text if c == "text" else batch.column(c) for c in kept] + rest, schema.names)

    return docs.select(*kept).mapInArrow(collapse, schema)
